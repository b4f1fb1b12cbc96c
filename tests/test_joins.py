"""Joins between indicator and dimension tables."""

from __future__ import annotations

from immolens.operators.joins import join_on_label, merge_inner, merge_left, merge_outer


def test_merges(spark):
    a = spark.createDataFrame([("01", 1.0), ("02", 2.0)], "code string, a double")
    b = spark.createDataFrame([("02", 20.0), ("03", 30.0)], "code string, b double")
    assert sorted(r.code for r in merge_outer([a, b], "code").collect()) == ["01", "02", "03"]
    assert [r.code for r in merge_inner([a, b], "code").collect()] == ["02"]
    left = {r.code: r.b for r in merge_left(a, [b], "code").collect()}
    assert left == {"01": None, "02": 20.0}


def test_join_on_label_ignores_case_accents_punctuation(spark):
    # Region names made up for the test.
    rows = spark.createDataFrame([("ÎLES-DU-LEVANT", 7.1), ("Ensemble", 7.4)], "name string, rate double")
    codes = spark.createDataFrame([("01", "Îles du Levant")], "code string, label string")
    out = {r.name: r.code for r in join_on_label(rows, codes, "name", "label").collect()}
    assert out == {"ÎLES-DU-LEVANT": "01", "Ensemble": None}
