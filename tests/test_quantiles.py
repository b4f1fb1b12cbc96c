"""Distributed exact quantiles agree with Spark's in-buffer percentile."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from immolens.operators.quantiles import exact_quantiles

PROBS, NAMES = [0.0, 0.25, 0.5, 0.75, 1.0], ["q0", "q1", "q2", "q3", "q4"]


def _rows():
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]        # many ties
    rows += [("hot", rnd.random() * 1e6) for _ in range(2000)]               # continuous
    rows += [("one", 7.0), ("even", 1.0), ("even", 2.0), ("even", 3.0), ("even", 10.0)]
    rows += [("nulls", None), ("nulls", None), (None, 5.0), (None, 1.0), ("mixed", None),
             ("mixed", 4.0)]
    return rows


def _as_dict(df, key="g"):
    return {r[key]: r for r in df.collect()}


def test_distributed_matches_builtin(spark):
    df = spark.createDataFrame(_rows(), "g string, x double").repartition(5)
    fast = _as_dict(exact_quantiles(df, "x", PROBS, NAMES, ["g"], max_group_rows=10 ** 9))
    dist = _as_dict(exact_quantiles(df, "x", PROBS, NAMES, ["g"], max_group_rows=0))
    assert set(fast) == set(dist)
    for g in fast:
        assert fast[g].n == dist[g].n
        for n in NAMES:
            a, b = fast[g][n], dist[g][n]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (g, n, a, b)
    assert (dist["even"].q1, dist["even"].q2, dist["even"].q3) == (1.75, 2.5, 4.75)
    assert dist["nulls"].q2 is None and dist["nulls"].n == 2


@pytest.mark.parametrize("limit", [0, 10 ** 9])
def test_global_quantiles(spark, limit):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None]], "x double")
    (r,) = exact_quantiles(df, F.col("x"), [0.25, 0.5, 0.75], ["a", "b", "c"],
                           max_group_rows=limit).collect()
    assert (r.n, r.a, r.b, r.c) == (5, 1.75, 2.5, 4.75)
    empty = spark.createDataFrame([], "x double")
    (e,) = exact_quantiles(empty, "x", [0.5], ["m"], max_group_rows=limit).collect()
    assert e.m is None and e.n == 0


def test_large_groups_without_exchange_reuse(spark):
    """Ranks must not depend on Spark reading one shuffle twice."""
    df = spark.range(300_000).selectExpr("id % 3 AS g", "CAST(xxhash64(id) % 1000000007 AS DOUBLE) AS x")
    expected = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("x", F.lit(0.5)).alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.g: r.m for r in exact_quantiles(df, "x", [0.5], ["m"], by=["g"], max_group_rows=0).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == expected
