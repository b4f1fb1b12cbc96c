"""Stored layouts, database export, Parquet conversion and the quality report."""

from __future__ import annotations


import pytest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quality_checks_catch_planted_faults(spark):
    from immolens.operators import quality
    df = spark.createDataFrame([("01", 1), ("01", None), ("02", 3)], "code string, v long")
    rows = {r.check_name: r for r in quality.indicator_table_checks(df, "t", key="code").collect()}
    assert rows["no_nulls"].observed == 1 and not rows["no_nulls"].passed
    assert rows["unique_key"].observed == 1 and not rows["unique_key"].passed
    assert rows["min_rows"].observed == 3 and not rows["min_rows"].passed
    assert rows["not_empty"].passed
