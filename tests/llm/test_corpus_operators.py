"""Corpus operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from immolens.llm import (
    decontamination, jaccard_join, line_dedup, packing, preferences, quality_model, quality_rules, substring_dedup,
    token_files, toxicity,
)
from immolens.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, one repeated word, odd texts."""
    draw = random.Random(4)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.randrange(5, 120))] for _ in range(12)]
    texts = []
    for words in base:
        near = list(words)
        near[draw.randrange(len(near))] = "other"
        texts += [" ".join(words), " ".join(words), " ".join(near), " ".join(base[0][:30] + words)]
    texts += [None, "", " \n\t", "one", "A a " * 60, "é" * 5000, "x\ty\x0bz"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns whose names the operators use themselves must do no harm.
    return spark.createDataFrame([(i, t, 1, "n") for i, t in rows] + [(None, "no id", None, None)],
                                 "doc_id long, text string, start int, n string")


def _root(parent, i):
    while parent[i] != i:
        i = parent[i]
    return i


def test_near_duplicates_equal_all_pairs(docs, rows):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, text in rows:
            words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
            sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
        parent = {i: i for i in sets}
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((_root(parent, a), _root(parent, b)))
                    parent[high] = low
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, size, percent).collect()}
        assert got.pop(None)[1] is None
        assert got == {i: (len(s), _root(parent, i)) for i, s in sets.items()}


def test_shingle_sets_take_little_memory():
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(50_000)}" for _ in range(300)) for _ in range(2500)]  # 5 MB of made-up text
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in jaccard_join.described_sets(iter([batch]), 5, 80))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts)
    assert peak < 40e6


def test_groups_keep_repeated_rows_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "x y"), (None, "x y"), (None, "z"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, set(rows) - {(2, "a b c")}))


def test_similarity_links_are_complete(spark):
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(words[k:k + 30]) for k in (0, 1, 2, 3, 4, 0, 9)] + [None, ""]
    sets = [{tuple(t.split()[k:k + 3]) for k in range(28)} if t else set() for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (6, texts[6])], "doc_id long, text string")
    rows, links = jaccard_join.similarity_links(docs, size=3, percent=80)
    near = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a != b and x and 100 * len(x & y) >= 80 * len(x | y)}
    got = {r.doc_id: r for r in rows.collect()}
    assert {i: r.n_links for i, r in got.items()} == {None: 0} | {
        i: sum(a == i for a, _ in near) + (i == 6) for i in range(len(texts))}
    assert sorted((r.a, r.b) for r in links.collect()) == sorted({
        tuple(sorted((got[a].shingle_set, got[b].shingle_set))) for a, b in near if sets[a] != sets[b]})


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 90, 91: 90}


def test_repeated_passages_equal_a_scan(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words, gone = re.findall(WORD, text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.without_repeats(docs).collect()}
    assert got.pop(None) == (2, 0, "no id")
    assert got == expected


@pytest.mark.parametrize("large_bucket", [0, 10_000])
def test_texts_with_one_id_are_told_apart(spark, monkeypatch, large_bucket):
    monkeypatch.setattr(substring_dedup, "LARGE_BUCKET", large_bucket)
    long = [f"w{k}" for k in range(60)]
    rows = [(1, " ".join(long)), (2, " ".join(long)), (2, "short one"), (3, "a b c d"), (2, "short one"), (4, " ".join(["x", *long[7:40], "y"])),
            (5, " ".join(["z", *long[3:33]]))]
    got = [tuple(r)[:3] for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == [(1, 60, 0), (2, 2, 0), (2, 2, 0), (2, 60, 60), (3, 4, 0), (4, 35, 33), (5, 31, 30)]


@pytest.mark.parametrize("block_words", [20, 10_000])
def test_contamination_equals_a_scan(spark, docs, rows, block_words):
    words = {i: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for i, t in rows}
    items = [("a", " ".join(words[0][5:30])), ("b", "one"), ("c", None), ("d", "never seen here")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string"), block_words=block_words)
    phrases = [(item, p[k:k + 13]) for item, t in items if t for p in [t.split()] for k in range(max(len(p) - 12, 1))]
    for r in found.where("doc_id is not null").collect():
        w, hit, held = words[r.doc_id], set(), set()
        for item, phrase in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if w[k:k + len(phrase)] == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    held.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(held))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_phrase_search_allows_for_slop(spark):
    docs = spark.createDataFrame([(1, "red big fox jumps"), (2, "red fox jumps"), (3, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox jumps")], "item_id long, text string")
    hits = lambda slop: {r.doc_id for r in decontamination.contamination(docs, items, slop=slop).where("n_hit > 0").collect()}
    assert hits(0) == {2} and hits(1) == {1, 2}


def test_lines_of_texts_with_one_id_are_told_apart(spark):
    a, b, c = (x * 40 for x in "abc")
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\n{b}"), (2, f"{c}\nonly here"), (2, f"{c}\nonly here"), (3, c)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, f"{a}\n{b}"), (2, ""), (2, f"{c}\nonly here"), (2, f"{c}\nonly here"), (3, "")]


def test_line_dedup_keeps_the_first_holder(spark):
    a, b, c = (x * 40 for x in "abc")
    texts = [f"{a}\n{b}\nshort", f"new\n{a}\n{b}\nshort\n{c}", f"{c}", "short\nother", None, f"{b}\n{a}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[0] == texts[0] and got[1] == f"new\n{c}" and got[2] == "" and got[3] == texts[3] and got[4] is None
    assert got[5] in (a, b)  # out of order: one of both lines can be aligned


def test_lines_are_cut_once_for_all_columns(spark):
    """A second evaluation would keep as many Python workers again in every executor."""
    docs = spark.createDataFrame([(1, "a" * 40, "en", "x", 40), (2, "a" * 40 + "\nnew", "en", "x", 44)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("ArrowEvalPython", plan)) == 1
    assert sorted((r.doc_id, r.text, r.n_chars) for r in cut.collect()) == [(1, "a" * 40, 40), (2, "new", 3)]


def test_describing_runs_takes_little_memory():
    held = [{"at": k, "line": k, "chars": 30} for k in range(20)]
    batch = pa.record_batch({"doc_id": range(5000), "lines": [held] * 5000})
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in line_dedup.described_runs(iter([batch]), 30))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 5000
    assert peak < 5e6


def test_line_dedup_tries_every_earlier_document(spark):
    a, b, c = (x * 40 for x in "abc")
    texts = [f"{c}\n{b}\n{a}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}", f"new\n{b}\n{c}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[2] == "" and got[3] == "new"


def test_line_dedup_judges_blocks_of_short_lines(spark):
    poem = "roses are\nred\nviolets are\nblue\nand so on"
    texts = [f"one\n{poem}", f"two\n{poem}\nend", "red\nviolets are\nother"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "two\nend", 2: texts[2]}


def test_line_dedup_aligns_blocks_that_a_document_repeats():
    # 1 and 2 are a refrain: no line is common to both and unique in each.
    assert line_dedup.patience_matches([3, 1, 2, 4], [5, 1, 2, 6, 1, 2, 7]) == [(1, 4), (2, 5)]


def test_common_subsequence_is_longest():
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        for most_bits in (10, 1000):
            found = line_dedup.common_subsequence(a, b, most_bits)
            assert len(found) == best[-1][-1] and all(a[i] == b[j] for i, j in found)
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))


def _repeated_in(earlier, later, shared):
    """Numbers of the lines in common blocks of 30 characters or more."""
    a, b = ([(k, x) for k, x in enumerate(t) if x in shared] for t in (earlier, later))
    blocks, before = [], None
    for i, j in line_dedup.patience_matches([x for _, x in a], [x for _, x in b]):
        here = a[i][0], b[j][0]
        if before != (here[0] - 1, here[1] - 1):
            blocks.append([])
        blocks[-1].append(here[1])
        before = here
    return {k for block in blocks if sum(len(later[k]) for k in block) >= 30 for k in block}


def test_line_dedup_equals_all_pairs(spark):
    draw = random.Random(7)
    lines = [x * n for x, n in zip("abcdefgh", (30, 40, 30, 14, 16, 10, 2, 29))]
    texts = [[draw.choice([*lines, f"only in {i}"]) for _ in range(draw.randrange(1, 9))] for i in range(120)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        assert got.get(i, []) == sorted(set().union(*(_repeated_in(t, text, lines) for t in texts[:i])))


def test_quality_figures_and_binomial_tail(spark, docs, rows):
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.text_figures(docs.select("doc_id", "text")).collect()}
    for i, text in rows:
        words = re.findall(WORD, text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        assert got[i] == len({j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 5)})
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(3), F.lit(1000), 0.01)).first()[0]
    assert math.isclose(tail, sum(math.comb(1000, k) * 0.01 ** k * 0.99 ** (1000 - k) for k in range(4)), rel_tol=1e-8)


def test_cutoffs_need_enough_labels(spark):
    rows = [(i, " ".join(f"v{i}x{k}" for k in range(20)) + ("".join(f" #{k}##" for k in range(9)) if i % 10 == 0 else ""), "en" if i else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = lambda some: quality_rules.apply_rules(docs, some).where("kept").count()
    assert kept(labels) == 3601  # the document without a language is a stratum without labels
    assert kept(labels.limit(50)) == 4000


def test_wavelet_matrix():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and (matrix.access(np.arange(5000)) == ids).all()
    for token in (0, 17, 299, 400, 9999):
        assert matrix.count(token) == (ids == token).sum() and (matrix.find(token) == np.flatnonzero(ids == token)).all()


def test_packing_keeps_every_token(docs, rows):
    pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    got = packing.packed_digest(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 64
    assert set(got.doc_id.dropna()) == {i for i, _ in rows}


def test_plan_fills_gaps():
    places = packing.plan_sequences({6: 3, 4: 2, 3: 1, 1: 1}, 10)
    assert places[:, 2].max() == 2 and len(places) >= 4


def test_preferences_share_the_prompt(spark):
    # Made-up turns.
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "hello"), (1, "rejected", 1, "assistant", "no"), (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "x")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(
        turns, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2} and got[1].prompt == "<|user|>\nhi\n<|end|>\n" and got[2].prompt == ""
    assert [s.text for s in got[1].chosen if s.trained] == ["hello\n<|end|>\n"]
    assert [s.text for s in got[1].rejected if s.trained] == ["no\n<|end|>\n"]


def test_models_learn_and_score_empty_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices("ab cd ef gh ij kl mn".split(), k=20)) + (" vile ###" if i % 4 == 0 else ""), i % 4 == 0) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t), int(not t)) for i, _, t in rows], "doc_id long, toxic int, quality int")
    scored = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    vectors = quality_model.word_vectors(docs)
    scored = quality_model.quality_scores(scored, vectors, quality_model.train(docs, labels, vectors)).collect()
    assert all(0 <= r.toxicity <= 1 and 0 <= r.quality <= 1 for r in scored)
    right = [(r.toxicity >= 0.3) == (r.doc_id % 4 == 0) and (r.quality >= 0.7) == (r.doc_id % 4 != 0) for r in scored if r.doc_id < 900]
    assert sum(right) >= 0.95 * len(right)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (jaccard_join.near_duplicates(none), substring_dedup.without_repeats(none), line_dedup.without_repeated_lines(none),
                  decontamination.contamination(none, items), toxicity.toxicity_scores(none, toxicity.train(
                      none, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert found.count() == 0
