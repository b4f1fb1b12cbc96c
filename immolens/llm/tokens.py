"""Token ids of many texts at once, through the tokenizers library.

Splitting a text at white space doesn't change its ids for tokenizers that drop
white space, so each distinct word is encoded once and its ids are reused: in a
large corpus most words have been seen before. The cache lives as long as the
Python worker and starts anew after ``CACHED_WORDS`` words.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa

from immolens.llm.words import SPACED, Words, ranges, split_words

CACHED_WORDS = 2_000_000


def tokenizer_json(path: str | None = None) -> str:
    """Definition of a tokenizer, to send to the executors; by default ``word_bpe_49k.json``
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def distinct_hashes(words: Words) -> tuple[np.ndarray, ...]:
    """The distinct hashes of words in order, a word that has each one, and the place of each word's hash among them."""
    return np.unique(words.hashes(), return_index=True, return_inverse=True)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space."""

    cached_words = CACHED_WORDS

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        whole, word, stop = self._plain(["a.", "a", "."])
        self._stops_apart = whole == word + stop
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the known words, sorted
        self._slots = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _plain(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        found = self._plain(words)
        slots = np.arange(len(words)) + len(self._ends) - 1
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        self._ids = np.concatenate([self._ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._slots = np.insert(self._hashes, at, hashes), np.insert(self._slots, at, slots)

    def _words(self, texts: pa.Array) -> Words:
        """Words of the texts; a full stop or comma after a letter is a word of its own if the tokenizer sees it so."""
        words = split_words(texts, SPACED)
        if not self._stops_apart or not len(words.starts):
            return words
        last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, 0)]
        stop = ((last == 44) | (last == 46)) & (words.ends - words.starts > 1) & (((before | 32) >= 97) & ((before | 32) <= 122))
        pieces = 1 + stop
        starts, ends = np.repeat(words.starts, pieces), np.repeat(words.ends, pieces)
        tail = np.cumsum(pieces)[stop] - 1
        starts[tail] = ends[tail] - 1
        ends[tail - 1] -= 1
        return Words(words.data, starts, ends, np.concatenate([[0], np.cumsum(pieces)])[words.first])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each followed by ``end_id``, and how many each has.
        A null text counts as empty."""
        words = self._words(texts)
        return self.encode_words(words, distinct_hashes(words), end_id)

    def encode_words(self, words: Words, hashes: tuple[np.ndarray, ...], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Same as :meth:`encode`, for texts that are already split, with :func:`distinct_hashes` of their words."""
        if len(self._hashes) > self.cached_words:
            self._forget()
        distinct, first, which = hashes
        at = np.searchsorted(self._hashes, distinct)
        new = np.append(self._hashes, np.uint64(0))[at] != distinct
        new[at == len(self._hashes)] = True
        if new.any():
            data, word = words.data.tobytes(), first[new]
            self._learn([data[a:b].decode() for a, b in zip(words.starts[word].tolist(), words.ends[word].tolist())], distinct[new])
            at += np.cumsum(new) - new  # new words have moved the later ones
        slot = self._slots[at][which]
        sizes = self._ends[slot + 1] - self._ends[slot]
        before = np.concatenate([[0], np.cumsum(sizes)])[words.first]
        ends = before[1:] + np.arange(len(words.first) - 1)
        out = np.full(int(before[-1]) + len(ends), end_id, np.uint32)
        inner = np.ones(len(out), bool)
        inner[ends] = False
        out[inner] = self._ids[ranges(self._ends[slot], sizes)]
        return out, np.diff(ends, prepend=-1)


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, with the words that it has met in earlier tasks."""
    return WordTokenizer(definition)
