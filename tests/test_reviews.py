"""Review comments, polarity, word counts, top terms and samples."""

from __future__ import annotations

import math
import re

import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.operators import text
from immolens.plans import reviews as rv


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_comments_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(rv.run_ingest_comments(spark, d).collect(), duck_rows(rv.COMMENTS_SQL, d))


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_word_frequencies_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(rv.run_word_frequencies(spark, d).collect(),
                     duck_rows(rv.WORD_FREQUENCIES_SQL, d))


def brute_polarity(comment: str) -> float:
    toks = re.findall(r"(?:[^\W\d_]|')+", comment.lower())
    scores = []
    for i, t in enumerate(toks):
        if t not in text.LEXICON:
            continue
        prev = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        s = text.LEXICON[t] * text.INTENSIFIERS.get(prev, 1.0)
        if prev in text.NEGATIONS or (prev in text.INTENSIFIERS and prev2 in text.NEGATIONS):
            s *= -0.5
        scores.append(s)
    if not scores:
        return 0.0
    return max(-1.0, min(1.0, sum(scores) / len(scores)))


def test_polarity_matches_brute_force(spark, medium_dir):
    comments = {r.review_id: r.commentaire for r in rv.load_comments(spark, medium_dir).collect()}
    got = {r.review_id: r.polarity for r in rv.run_comment_sentiment(spark, medium_dir).collect()}
    assert set(got) == set(comments)
    nonzero = 0
    for rid, c in comments.items():
        assert math.isclose(got[rid], brute_polarity(c), abs_tol=1e-12), (c, got[rid])
        nonzero += got[rid] != 0
    assert nonzero > 0


def test_polarity_edge_cases(spark):
    # made-up comments for the test
    df = spark.createDataFrame([(1, "good"), (2, "not good"), (3, "table"), (4, None),
                                (5, "Not very GOOD"), (6, "terrible terrible great")],
                               "id int, t string")
    lex = {"good": 0.8, "terrible": -1.0, "great": 0.8}
    got = {r.id: r.p for r in text.with_polarity(df, "t", "p", lex).collect()}
    assert got[1] == 0.8 and got[2] == -0.4 and got[3] == 0.0 and got[4] == 0.0
    assert math.isclose(got[5], 0.8 * 1.3 * -0.5)
    assert math.isclose(got[6], (-1 - 1 + 0.8) / 3)


def test_sentiment_page(spark, medium_dir):
    page = rv.run_comment_sentiment_page(spark, medium_dir).collect()
    ids = sorted(r.review_id for r in rv.load_comments(spark, medium_dir).collect())
    assert [r.review_id for r in page] == ids[100:150]
    assert {r.page_count for r in page} == {math.ceil(len(ids) / 50)}


def test_sample_is_exact_and_stable(spark, medium_dir):
    comments = rv.load_comments(spark, medium_dir)
    a = rv.run_comment_sample(spark, medium_dir).collect()
    b = text.sample_rows(comments.repartition(7), 1000, 42, "review_id").collect()
    assert len(a) == min(1000, comments.count())
    assert sorted(r.review_id for r in a) == sorted(r.review_id for r in b)
    assert len({r.review_id for r in a}) == len(a)
    everything = {(r.review_id, r.commentaire) for r in comments.collect()}
    assert all((r.review_id, r.commentaire) in everything for r in a)
    other = text.sample_rows(comments, 1000, 7, "review_id").collect()
    assert {r.review_id for r in other} != {r.review_id for r in a}


def test_sample_small_input(spark):
    df = spark.createDataFrame([(i, "x") for i in range(5)], "review_id long, commentaire string")
    assert text.sample_rows(df, 1000, 42, "review_id").count() == 5


def test_top_terms(spark, medium_dir):
    terms = rv.run_top_terms(spark, medium_dir).collect()
    assert 0 < len(terms) <= 200
    assert max(t.weight for t in terms) == 1.0
    assert all(0 < t.weight <= 1 for t in terms)
    counts = [t["count"] for t in terms]
    assert counts == sorted(counts, reverse=True)
    words = {r.word: r["count"] for r in rv.run_word_frequencies(spark, medium_dir).collect()}
    top_single = max(words.values())
    assert counts[0] <= top_single or any(" " in t.term for t in terms[:1])


def test_dunning_score_is_high_for_fixed_pairs(spark):
    # made-up comments: "front desk" always together, "room" everywhere
    rows = [(i, "front desk room") for i in range(40)] + [(100 + i, f"room word{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "review_id long, commentaire string")
    terms = {t.term: t["count"] for t in text.top_terms(df, k=10).collect()}
    assert terms.get("front desk") == 40
    assert "front" not in terms and "desk" not in terms


def _brute_top_terms(comments, k=200, threshold=30.0):
    import math as m

    import regex

    stop = set(text.STOP_WORDS)
    docs = []
    for c in comments:
        toks = [re.sub(r"'s$", "", t) for t in regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}_']+", c.lower())]
        docs.append([t for t in toks if not re.fullmatch(r"[0-9]+", t) and t not in stop])
    uni = {}
    pairs = {}
    for toks in docs:
        for t in toks:
            uni[t] = uni.get(t, 0) + 1
        for a, b in zip(toks, toks[1:]):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    n = sum(uni.values())

    promoted = {}
    for (a, b), c12 in pairs.items():
        c1, c2 = uni[a], uni[b]
        table = [(c12, c1 * c2), (c1 - c12, c1 * (n - c2)), (c2 - c12, (n - c1) * c2), (n - c1 - c2 + c12, (n - c1) * (n - c2))]
        score = 2 * sum(o * m.log(o * n / e) for o, e in table if o > 0)
        if score > threshold and a != b:
            promoted[(a, b)] = c12
    singles = dict(uni)
    for (a, b), c12 in promoted.items():
        singles[a] -= c12
        singles[b] -= c12
    singles = {w: c for w, c in singles.items() if c > 0}
    merged = {}
    for w, c in singles.items():
        target = w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in singles else w
        merged[target] = merged.get(target, 0) + c
    terms = list(merged.items()) + [(f"{a} {b}", c) for (a, b), c in promoted.items()]
    terms.sort(key=lambda t: (-t[1], t[0]))
    top = terms[:k]
    return [(t, c, c / top[0][1]) for t, c in top]


def test_top_terms_match_brute_force(spark, medium_dir):
    comments = [r.commentaire for r in rv.load_comments(spark, medium_dir).collect()]
    got = [(r.term, r["count"], r.weight) for r in rv.run_top_terms(spark, medium_dir).collect()]
    exp = _brute_top_terms(comments)
    assert [(t, c) for t, c, _ in got] == [(t, c) for t, c, _ in exp]
    assert all(math.isclose(a[2], b[2]) for a, b in zip(got, exp))
