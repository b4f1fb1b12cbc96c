"""Licence scan against a word-by-word search, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from immolens.llm import license_scan


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _places(words):
    return sorted((k, label) for label, phrase in license_scan.PHRASES for p in [phrase.split()]
                  for k in range(len(words)) if words[k:k + len(p)] == p)


def test_phrases_equal_a_scan(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["mit", "MIT", "license", "apache", "general", "public", "École", "x,"]) for _ in range(draw.randrange(40)))
             for _ in range(80)]
    texts += [None, "", " .. ", "mit", "MIT License" * 3, "mit license " * 900, "Apache-License; GENERAL  public\nlicense", "mİt license"]
    rows = [*enumerate(texts), (None, texts[-2]), (3, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, row int, at int").repartition(3)
    got = sorted(((r.doc_id, r.n_words, sorted((s.start, s.label) for s in r.spans if s.is_phrase))
                  for r in license_scan.scan_licenses(docs).collect()), key=str)
    assert got == sorted(((i, len(_words(t)), _places(_words(t))) for i, t in rows), key=str)


def test_changed_licence_texts_are_found(spark):
    text = next(t for label, t in license_scan.NOTICES if label == "isc").split()
    filler = "words of a story that go on and on".split()
    changed = text[:10] + ["new", "words"] + text[10:20] + text[21:]
    texts = [filler + text + filler, filler * 3 + changed, filler + text[:9] + filler, changed + filler * 9 + text]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end, s.label, s.share == 1) for s in r.spans] for r in license_scan.scan_licenses(docs).collect()}
    n, m = len(filler), len(text)
    assert got == {0: [(n, n + m, "isc", True)], 1: [(3 * n, 3 * n + m + 1, "isc", False)], 2: [],
                   3: [(0, m + 1, "isc", False), (m + 1 + 9 * n, 2 * m + 1 + 9 * n, "isc", True)]}


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_tables(spark, rows):
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_words, r.spans) for r in got] == [(None, 0, [])] * len(rows)


def test_no_python_workers(spark):
    plan = license_scan.scan_licenses(spark.range(3).selectExpr("id doc_id", "'a b' text"))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "ExistingRDD"))
