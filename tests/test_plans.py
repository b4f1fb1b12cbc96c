"""Physical-plan checks: pruning reaches the scan, Python stays where it is needed."""

from __future__ import annotations

import re

import pytest

from immolens.plans import market as mk
from immolens.plans import regions as reg
from immolens.plans import reviews as rv
from immolens.plans import transactions as tx
from immolens.plans import trends

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_sale_columns(spark, small_dir):
    plan = _plan(tx.dept_price_summary(tx.load_transactions(spark, small_dir)))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    cols = {c.split("#")[0] for c in scans[0].split(",")}
    assert cols == set(tx.SALE_COLUMNS)
    assert "PushedFilters: [IsNotNull(code_postal)]" in plan


@pytest.mark.parametrize("build", [
    lambda s, d: tx.dept_price_summary(tx.load_transactions(s, d)),
    lambda s, d: reg.run_region_price_stats(s, d),
    lambda s, d: mk.run_market_kpis(s, d),
    lambda s, d: rv.run_comment_sentiment(s, d),
    lambda s, d: rv.run_word_frequencies(s, d),
    lambda s, d: trends.run_monthly_dept_price_trend(s, d),
])
def test_no_python_on_executors(spark, small_dir, build):
    assert not PYTHON_NODES.search(_plan(build(spark, small_dir)))


def test_regional_prices_aggregate_before_joining(spark, small_dir):
    df = reg.run_region_price_stats(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    below = optimized[join_at:]
    # The sales side of the join is already grouped by department.
    assert "Aggregate [dept" in below


def test_selection_figures_filter_before_dropping_repeats(spark, small_dir):
    df = mk.run_mean_price_by_dept(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    repeats = optimized.rfind("Aggregate [")
    assert "2024-01-01" in optimized[repeats:] and "2024-01-01" not in optimized[:repeats]
    assert optimized.count("Sort [") == 1  # the result's order; no sort of the sales


def test_dimensions_are_broadcast_at_run_time(spark, small_dir):
    df = reg.run_region_price_stats(spark, small_dir)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
