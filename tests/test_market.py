"""Market selection, its figures and the indicator analytics against reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_rows
from immolens.operators import stats
from immolens.plans import analytics as an
from immolens.plans import market as mk
from immolens.plans import transactions as tx

CASES = [
    (mk.run_market_kpis, mk.MARKET_KPIS_SQL),
    (mk.run_mean_price_by_dept, mk.MEAN_PRICE_BY_DEPT_SQL),
    (mk.run_dept_price_by_type, mk.DEPT_PRICE_BY_TYPE_SQL),
    (mk.run_price_box_by_type, mk.PRICE_BOX_BY_TYPE_SQL),
    (mk.run_price_vs_population, mk.PRICE_VS_POPULATION_SQL),
    (mk.run_property_type_values, mk.PROPERTY_TYPE_VALUES_SQL),
    (mk.run_price_bounds, mk.PRICE_BOUNDS_SQL),
    (mk.run_dept_summary_page, mk.DEPT_SUMMARY_PAGE_SQL),
    (mk.run_selection_preview, mk.SELECTION_PREVIEW_SQL),
    (mk.run_describe_numeric_sales, mk.DESCRIBE_NUMERIC_SALES_SQL),
    (mk.run_price_histogram_auto, mk.PRICE_HISTOGRAM_AUTO_SQL),
    (an.run_dept_indicator_panel, an.DEPT_INDICATOR_PANEL_SQL),
    (an.run_dept_correlation_matrix, an.DEPT_CORRELATION_MATRIX_SQL),
    (an.run_region_correlation_matrix, an.REGION_CORRELATION_MATRIX_SQL),
    (an.run_income_unemployment_fit, an.INCOME_UNEMPLOYMENT_FIT_SQL),
    (an.run_income_unemployment_fitted_line, an.INCOME_UNEMPLOYMENT_FITTED_LINE_SQL),
    (an.run_dept_indicator_histograms, an.DEPT_INDICATOR_HISTOGRAMS_SQL),
    (an.run_region_price_histogram, an.REGION_PRICE_HISTOGRAM_SQL),
    (an.run_stepped_population_bounds, an.STEPPED_POPULATION_BOUNDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(sql, data_dir), rel=1e-7)


@pytest.mark.parametrize("job", [mk.run_market_selection, mk.run_export_selection_csv])
def test_selection_rows(spark, medium_dir, job):
    got = job(spark, medium_dir).drop("id").collect()
    assert_same_rows(got, duck_rows(mk.MARKET_SELECTION_NO_ID_SQL, medium_dir))


def test_export_is_one_file(spark, small_dir):
    from immolens.session import export_path
    from immolens.sources.tables import list_files
    mk.run_export_selection_csv(spark, small_dir).collect()
    files = [f for f in list_files(spark, export_path(spark, "market_selection")) if f.endswith(".csv")]
    assert len(files) == 1


def _rank_ok(values, q, p):
    """q is a value whose rank span meets ceil(p n) within 1 % of n."""
    n = len(values)
    lo = sum(1 for v in values if v < q) + 1
    hi = sum(1 for v in values if v <= q)
    target = math.ceil(p * n)
    return hi >= lo and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_dept_quantiles(spark, medium_dir):
    got = {r.dept: r for r in mk.run_approx_dept_price_quantiles(spark, medium_dir).collect()}
    priced = mk.market_selection(tx.load_transactions(spark, medium_dir))
    values = {}
    for r in priced.select("dept", "prix_m2").collect():
        values.setdefault(r.dept, []).append(r.prix_m2)
    assert set(got) == set(values)
    for dept, vals in values.items():
        row = got[dept]
        assert row.n == len(vals)
        assert row.p25 <= row.p50 <= row.p75
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(vals, q, p), (dept, p)


def test_approx_box(spark, medium_dir):
    got = mk.run_approx_price_box_by_type(spark, medium_dir).collect()
    sel = mk.market_selection(tx.load_transactions(spark, medium_dir), **mk.YEAR_2024)
    values = {}
    for r in sel.where(F.col("type_local").isNotNull()).select("type_local", "prix_m2").collect():
        values.setdefault(r.type_local, []).append(r.prix_m2)
    assert {r.type_local for r in got} == set(values)
    for row in got:
        vals = values[row.type_local]
        assert row.n == len(vals)
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(vals, q, p)
        iqr = row.q3 - row.q1
        assert row.whisker_low == min(v for v in vals if v >= row.q1 - 1.5 * iqr)
        assert row.whisker_high == max(v for v in vals if v <= row.q3 + 1.5 * iqr)


def test_edge_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    (q,) = stats.quantiles(df, "x", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()
    assert (q.a, q.b, q.c) == (1.75, 2.5, 4.75)
    box = spark.createDataFrame([("t", float(v)) for v in [1, 2, 3, 4, 100]], "k string, x double")
    (b,) = stats.box_stats(box, "x", "k").collect()
    assert (b.q1, b.median, b.q3, b.whisker_low, b.whisker_high) == (2, 3, 4, 1, 4)
    h = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    assert [r["count"] for r in stats.histogram(h, "x", 2).orderBy("bin").collect()] == [1, 2]
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (None, 9.0), (7.0, None)],
                                  "a double, b double")
    m = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(pairs, ["a", "b"]).collect()}
    assert m[("a", "b")].n == 3 and math.isclose(m[("a", "b")].r, 13 / 14)
    const = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "a double, b double")
    m = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(const, ["a", "b"]).collect()}
    assert m[("a", "b")].r is None
    fit = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    (f,) = stats.linear_fit(fit, "x", "y").collect()
    assert (f.slope, f.intercept, f.r2, f.n) == (2.0, 1.0, 1.0, 3)
    sb = spark.createDataFrame([(300000,), (4000000,)], "p long")
    (b,) = stats.stepped_bounds(sb, "p").collect()
    assert (b.borne_min, b.borne_max) == (0, 6000000)


def test_page_past_end_is_empty(spark, small_dir):
    summary = tx.dept_price_summary(tx.load_transactions(spark, small_dir))
    assert mk.summary_page(summary, 1000, 10).count() == 0


def test_far_page_reads_its_own_range(spark):
    rows = spark.range(5000).selectExpr("CASE WHEN id % 5 > 0 THEN id % 50 END AS k", "id", "'text' AS other")
    page = mk.paginate(rows, 90, 50, ["k", "id"])
    expected = sorted(((None if i % 5 == 0 else i % 50, i) for i in range(5000)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.k, r.id) for r in page.collect()] == expected[4450:4500] and page.first().page_count == 100
    first = mk.paginate(rows, 1, 50, ["k", "id"]).collect()
    assert [(r.k, r.id) for r in first] == expected[:50]


@pytest.mark.parametrize("job,sql", [
    (mk.run_price_box_by_type, mk.PRICE_BOX_BY_TYPE_SQL),
    (mk.run_market_kpis, mk.MARKET_KPIS_SQL),
    (mk.run_describe_numeric_sales, mk.DESCRIBE_NUMERIC_SALES_SQL),
    (mk.run_price_histogram_auto, mk.PRICE_HISTOGRAM_AUTO_SQL),
])
def test_distributed_quantiles_end_to_end(spark, medium_dir, job, sql):
    from immolens.operators.quantiles import MAX_GROUP_ROWS_CONF
    from immolens.plans import indicators as ind
    spark.conf.set(MAX_GROUP_ROWS_CONF, "0")
    try:
        assert_same_rows(job(spark, medium_dir).collect(), duck_rows(sql, medium_dir), rel=1e-7)
        assert_same_rows(ind.run_ingest_income(spark, medium_dir).collect(),
                         duck_rows(ind.INCOME_SQL, medium_dir), rel=1e-7)
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)
