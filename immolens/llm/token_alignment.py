"""How the tokens of two tokenizers line up, text by text and over the whole corpus.

Both token sequences of a text cover the same bytes, so aligning them means merging
two sorted lists of token ends. The merge is cut by merge paths: binary searches on
evenly spaced diagonals find how many ends of either list come before each cut. That
gives pieces of equal work that need nothing from each other, however long a text is
or however uneven its tokens. All pieces of a stretch of the corpus advance together,
one numpy step at a time, and emit the pairs of tokens that overlap. Places where
tokens of both lists end together close a group; groups that reach over the border
of two pieces are stitched by counting those places through the stretch.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.tokens import WordTokenizer, distinct_hashes
from immolens.llm.words import SMALL_SLICE_BYTES, Words, list_column, ranges, slices, split_words
from immolens.session import materialize

#: Token ends that each piece of a merge handles.
PIECE_ENDS = 64
#: Distinct pieces of text whose ids a worker remembers.
CACHED_PIECES = 500_000
#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_STRETCH = ("stretch long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
            "groups array<string>, pairs array<long>, holders array<long>, "
            "n_linked array<int>, linked binary, times binary")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def merge_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many values of ``a`` are among the first ``diagonals`` values of both sorted lists merged.
    Of equal values, the one of ``a`` comes first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(middle), bool)
        first[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, ...]:
    """Overlapping tokens of two sequences that cover the same bytes, from their sorted ends.

    Returns the tokens' indices (of a, of b), one pair for each overlap in order of
    place, and the last token (of a, of b) of every group: the places where both end.
    """
    total = len(a_ends) + len(b_ends)
    starts = np.arange(0, total, piece)
    i = merge_cuts(a_ends, b_ends, starts)
    j = starts - i
    a, b = np.append(a_ends, np.iinfo(np.int64).max), np.append(b_ends, np.iinfo(np.int64).max)
    at_a, at_b, both = (np.zeros((piece, len(starts)), t) for t in (np.int64, np.int64, bool))
    for step in range(piece):
        at_a[step], at_b[step] = i, j
        from_a = a[i] <= b[j]
        both[step] = ~from_a & (i > 0) & (a[i - 1] == b[j])
        i, j = np.minimum(i + from_a, len(a_ends)), np.minimum(j + ~from_a, len(b_ends))
    at_a, at_b, both = (x.T.ravel()[:total] for x in (at_a, at_b, both))
    return at_a[~both], at_b[~both], at_a[both] - 1, at_b[both]


def spaced_pieces(texts: pa.Array) -> Words:
    """Texts cut wherever a space follows a printable ASCII character."""
    whole = split_words(texts, np.ones(256, np.uint8))
    if not len(whole.starts):
        return whole
    data = whole.data
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    begins[whole.starts] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(whole.starts, len(data))[whole.first]
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))


class SpacedTokenizer(WordTokenizer):
    """Encodes texts that begin with a space, piece by piece (see :func:`spaced_pieces`), for tokenizers
    whose tokens hold spaces only at their beginning."""

    cached_words = CACHED_PIECES

    def __init__(self, plain: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self._plain = plain
        self.sizes = np.array([len(t) for t in token_bytes], np.int64)
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._forget()

    def tokens(self, pieces: Words, hashes: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        ids, counts = self.encode_words(pieces, hashes, 0)
        inner = np.ones(len(ids), bool)
        inner[np.cumsum(counts) - 1] = False
        return ids[inner].astype(np.int64), counts - 1

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        return self._bytes[ranges(self._starts[ids], self.sizes[ids])]


@functools.lru_cache(maxsize=2)
def byte_level_tokenizer(definition: str) -> SpacedTokenizer:
    """A byte-level tokenizer from its JSON definition. Its ids have to follow the order of its merges."""
    import tiktoken

    # The vocabulary writes printable Latin-1 bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    parts = json.loads(definition)
    special = {t["content"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in parts["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    spelled = dict(zip(ranks.values(), ranks))
    return SpacedTokenizer(lambda words: [encoding.encode_ordinary(w) for w in words],
                           [spelled.get(k, b"") for k in range(max(spelled) + 1)])


@functools.lru_cache(maxsize=2)
def piece_tokenizer(model: bytes) -> SpacedTokenizer:
    """A sentencepiece tokenizer that puts a space before every text, from its model file."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    space = pieces.piece_to_id("▁")
    spelled = [bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k)
               else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]
    # The tokenizer adds the first space itself, but not to an empty text.
    return SpacedTokenizer(lambda words: [ids or [space] for ids in pieces.encode([w[1:] for w in words], num_threads=1)], spelled)


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2``, from the ids, the last tokens of the groups, and their number in each text."""
    ends_a, ends_b = last_a + 1, last_b + 1
    in_a, in_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    ids, comma = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(ends_b - in_b, in_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, in_b)] = b
    comma[ends_a + ends_b - in_b - 1], comma[ends_a + ends_b - 1] = ord("|"), ord(";")
    vocabulary = np.arange(ids.max(initial=0) + 1)
    digits = (np.searchsorted(10 ** np.arange(1, 10), vocabulary, "right") + 1)[ids]
    ends = np.cumsum(digits + 1)
    text = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    text[ends - 1] = comma
    for k in range(int(digits.max(initial=0))):
        there = digits > k
        text[ends[there] - 2 - k] = (vocabulary // 10 ** k % 10 + ord("0")).astype(np.uint8)[ids[there]]
    text = text.tobytes()
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], ends_a + ends_b])[np.concatenate([[0], np.cumsum(groups)])]]
    return [text[x:max(y - 1, x)] for x, y in zip(bounds, bounds[1:])]


def _describe(part: pa.RecordBatch, first: SpacedTokenizer, second: SpacedTokenizer, digest: bool) -> list[pa.Array]:
    """Columns of ``_STRETCH`` after the first one for some texts."""
    texts = pc.fill_null(part["text"].cast(pa.string()), "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    pieces = spaced_pieces(texts)
    hashes = distinct_hashes(pieces)
    (a, n_a), (b, n_b) = first.tokens(pieces, hashes), second.tokens(pieces, hashes)
    sizes, data = pc.binary_length(texts).to_numpy(), pieces.data
    faithful = np.ones(len(texts), bool)
    for tokenizer, ids, counts in ((first, a, n_a), (second, b, n_b)):
        doc = np.repeat(np.arange(len(texts)), counts)
        same = np.bincount(doc, tokenizer.sizes[ids], len(texts)).astype(np.int64) == sizes
        spelled, wanted = tokenizer.spell(ids[same[doc]]), data[np.repeat(same, sizes)]
        wrong = np.repeat(np.flatnonzero(same), sizes[same])[spelled != wanted]
        same[wrong] = False
        faithful &= same
    a, b = a[np.repeat(faithful, n_a)], b[np.repeat(faithful, n_b)]
    n_a, n_b = n_a * faithful, n_b * faithful
    link_a, link_b, last_a, last_b = overlaps(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]))
    doc_of_a = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(doc_of_a[last_a], minlength=len(texts))
    doc = doc_of_a[link_a]
    pairs, which = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
    linked, times = np.unique(doc * len(pairs) + which, return_counts=True)
    doc_of_linked, linked = np.divmod(linked, max(len(pairs), 1))
    groups = _group_texts(a, b, last_a, last_b, n_groups)
    groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups]
    whole = lambda values, kind: list_column(values, [len(values)], kind)
    return [whole(part["doc_id"], pa.int64()), *(whole(v, pa.int64()) for v in (
        n_a, n_b, n_groups, np.bincount(doc, minlength=len(texts)))), whole(groups, pa.string()),
        whole(pairs, pa.int64()), whole(np.bincount(linked, minlength=len(pairs)), pa.int64()),
        whole(np.bincount(doc_of_linked, minlength=len(texts)), pa.int32()),
            *(pa.array([v.astype(np.int32).tobytes()], pa.binary()) for v in (linked, times))]


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each pair of ids of a stretch."""
    for batch in batches:
        for stretch, pairs, holders in zip(batch["stretch"].to_pylist(), batch["pairs"], batch["holders"]):
            for first in range(0, len(pairs), 50_000):
                part = pairs.values[first:first + 50_000]
                place = np.arange(first, first + len(part), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), stretch)), pa.array(place), part, holders.values[first:first + 50_000]],
                    names=["stretch", "place", "pair", "n"])


def align_tokens(docs: DataFrame, byte_level: str | None = None, piece_model: str | None = None,
                 digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece one (B) for each row of ``docs`` (doc_id, text).

    The tokenizers' files are by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names. Both encode the text with a space before it. Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping tokens), and groups: the ids as
    ``a1,a2|b1;a3|b2``, or the SHA-256 of that with ``digest``. Over the whole corpus, a pair's
    count says how many rows hold the two ids linked: count_sum adds up the counts of a row's
    links, and n_best is how many of them have the highest count of their A id.

    Null and empty texts, and texts that a tokenizer doesn't keep to the byte, have no tokens:
    zeros and ''. Repeated rows and null ids count row by row.
    """
    context = docs.sparkSession.sparkContext
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = context.broadcast(f.read())
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = context.broadcast(f.read())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = TaskContext.get().partitionId() << 32
        tokenizers = byte_level_tokenizer(definition.value), piece_tokenizer(model.value)
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            columns = [pa.array([stretch]), *_describe(part, *tokenizers, digest)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _STRETCH.split(", ")])
            stretch += 1

    stretches = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, _STRETCH), "zstd")

    # A pair occurs once in a stretch at most, so neither the counts nor their way back depend on how common it is.
    held = stretches.select("stretch", "pairs", "holders").mapInArrow(_unfold, "stretch long, place int, pair long, n long")
    counts = materialize(held.groupBy("pair").agg(F.sum("n").alias("count")))
    token = F.shiftright("pair", 32).alias("token")
    best = counts.groupBy(token).agg(F.max("count").alias("best"))  # a row for each id of the vocabulary
    known = counts.select("*", token).join(F.broadcast(best), "token").select(
        "pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    answers = held.select("stretch", "place", "pair").join(known, "pair").groupBy("stretch").agg(
        F.collect_list(F.struct("place", "count", "is_best")).alias("answers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].values for name in ("doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups", "n_linked")}
                linked, times = (np.frombuffer(batch[name][k].as_buffer(), np.int32) for name in ("linked", "times"))
                found = batch["answers"][k].values
                n = np.zeros(len(row["doc_ids"]) + 1, np.int64), np.zeros(len(row["doc_ids"]) + 1, np.int64)
                if found is not None:
                    place, count, is_best = (found.field(c).to_numpy(zero_copy_only=False) for c in ("place", "count", "is_best"))
                    order, bounds = np.argsort(place), np.concatenate([[0], np.cumsum(row["n_linked"].to_numpy())])
                    n = [np.concatenate([[0], np.cumsum(values[order][linked] * times)])[bounds] for values in (is_best, count)]
                    n = [np.diff(x) for x in n]
                else:
                    n = [x[:-1] for x in n]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *map(pa.array, n), row["groups"]],
                    names=[c.split()[0] for c in _ALIGNED.split(", ")])

    columns = ["stretch", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups", "n_linked", "linked", "times"]
    return stretches.select(columns).join(answers, "stretch", "left").mapInArrow(add_up, _ALIGNED)


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment figures of every document, with its groups as a digest."""
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), digest=True).withColumnRenamed("groups", "groups_sha256")
