"""Token files, packing and text figures against plain versions, row by row, on small texts made up for the tests."""

from __future__ import annotations

import bisect
import os
import random
import re
import zlib

import numpy as np
import pytest

from immolens.llm import packing, quality_rules, token_files
from immolens.llm.tokens import tokenizer_json

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["house", "Garden.", "naïve,", "3.14", "x--y", "#tag", "don't", "日本語", "a.b.", "...", "<|end|>", "é" * 30]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 90))) for _ in range(40)]
    texts += ["same line\nsame line\n\n \nother", "tab\tand\x0bfeed", "a b c d e " * 3, "word " * 12, "", " \n", None]
    return [*enumerate(texts), (3, texts[3])]  # one row twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def _ids(rows, end_id):
    """Ids of each whole text, straight from the tokenizer."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json())
    return [(i, [*whole.encode(text or "", add_special_tokens=False).ids, end_id]) for i, text in sorted(rows, key=lambda r: r[0])]


@needs_tokenizer
def test_token_files_hold_the_ids_of_whole_texts(spark, docs, rows, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    expected, before = [], 0
    for i, ids in _ids(rows, 2):
        expected.append((before, i, ids))
        before += len(ids)
    assert got == expected


@needs_tokenizer
def test_empty_table_gives_empty_files_and_no_sequences(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert packing.packed_digest(docs.limit(0)).count() == 0


@needs_tokenizer
def test_packed_pieces_are_the_cut_texts(docs, rows):
    capacity = 64
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packing.packed_digest(docs, capacity).collect())
    expected = [(i, k // capacity, k, len(ids[k:k + capacity]), zlib.crc32(np.array(ids[k:k + capacity], "<u4").tobytes()))
                for i, ids in _ids(rows, 1) for k in range(0, len(ids), capacity)]
    assert got == sorted(expected)


def test_as_few_sequences_as_item_by_item_best_fit():
    draw = random.Random(2)
    for _ in range(50):
        lengths = [draw.randrange(1, 101) for _ in range(draw.randrange(1, 400))]
        gaps, opened = [], 0
        for length in sorted(lengths, reverse=True):
            k = bisect.bisect_left(gaps, length)
            if k == len(gaps):
                gap, opened = 100, opened + 1
            else:
                gap = gaps.pop(k)
            bisect.insort(gaps, gap - length)
        counts = {n: lengths.count(n) for n in set(lengths)}
        places = packing.plan_sequences(counts, 100)
        used = set()
        for k, (length, rank, first, _) in enumerate(places.tolist()):
            until = places[k + 1][1] if k + 1 < len(places) and places[k + 1][0] == length else counts[length]
            used.update(range(first, first + until - rank))
        assert len(used) == opened


def test_text_figures_equal_plain_counts(docs, rows):
    got = quality_rules.text_figures(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 5)}))
