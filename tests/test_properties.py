"""Properties that must hold for any input (Hypothesis)."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolens.functions import merge_text
from immolens.operators import stats
from immolens.operators.quantiles import exact_quantiles
from immolens.plans import market as mk
from immolens.plans import transactions as tx

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0,
                  max_size=40)


@SETTINGS
@given(values, st.integers(1, 12))
def test_histogram_counts_sum_to_n(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = stats.histogram(df, "x", bins).collect()
    n = sum(1 for x in xs if x is not None)
    assert sum(r["count"] for r in rows) == n
    assert len(rows) == (bins if n else 0)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 50)),
                          st.one_of(st.none(), st.integers(-50, 50)),
                          st.integers(-50, 50)), max_size=30))
def test_correlation_matrix_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    m = {(r.col_a, r.col_b): (r.r, r.n) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for (a, b), (r, n) in m.items():
        r2, n2 = m[(b, a)]
        assert n == n2 and ((r is None and r2 is None) or math.isclose(r, r2, abs_tol=1e-12))
        assert r is None or -1 - 1e-9 <= r <= 1 + 1e-9


@SETTINGS
@given(st.integers(0, 60), st.integers(1, 9))
def test_pages_partition_the_input(spark, n, size):
    df = spark.range(n).withColumn("k", (F.col("id") * 7919) % 101)
    expected = [r.id for r in df.orderBy("k", "id").collect()]
    pages = math.ceil(n / size)
    seen = []
    for page in range(1, pages + 2):
        rows = mk.paginate(df, page, size, ["k", "id"]).collect()
        assert all(r.page_count == pages for r in rows)
        seen += [r.id for r in rows]
    assert seen == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))),
                max_size=50),
       st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_distributed_quantiles_equal_builtin(spark, rows, probs):
    df = spark.createDataFrame(rows, "g string, x double")
    names = [f"q{i}" for i in range(len(probs))]
    a = {r.g: r for r in exact_quantiles(df, "x", probs, names, ["g"], max_group_rows=10 ** 9).collect()}
    b = {r.g: r for r in exact_quantiles(df, "x", probs, names, ["g"], max_group_rows=0).collect()}
    assert a.keys() == b.keys()
    for g in a:
        assert a[g].n == b[g].n
        for n in names:
            x, y = a[g][n], b[g][n]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(st.integers(1, 8))
def test_results_ignore_partitioning(spark, small_dir, parts):
    from immolens.sources.landing import SALES, read_landed
    raw = read_landed(spark, small_dir, SALES)
    one = {r.dept: r for r in tx.dept_price_summary(tx.clean_transactions(raw)).collect()}
    many = {r.dept: r for r in tx.dept_price_summary(tx.clean_transactions(raw.repartition(parts))).collect()}
    assert one.keys() == many.keys()
    for d in one:
        assert one[d].nb_transactions == many[d].nb_transactions
        a, b = one[d].prix_m2_moyen, many[d].prix_m2_moyen
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)


@SETTINGS
@given(st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=12)))
def test_merge_text_is_idempotent(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    once = df.select(merge_text("a", "b").alias("m"))
    twice = once.select(merge_text("m", F.lit(None)).alias("m"))
    assert once.first().m == twice.first().m
