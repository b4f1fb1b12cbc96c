"""Commune and monthly price views against reference SQL."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.operators.quantiles import MAX_GROUP_ROWS_CONF
from immolens.plans import trends


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("limit", [None, "0"])
def test_commune_summary(spark, request, which, limit):
    d = request.getfixturevalue(which)
    if limit:
        spark.conf.set(MAX_GROUP_ROWS_CONF, limit)
    try:
        got = trends.run_commune_price_summary(spark, d).collect()
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)
    assert_same_rows(got, duck_rows(trends.COMMUNE_PRICE_SUMMARY_SQL, d), rel=1e-7)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_monthly_trend(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(trends.run_monthly_dept_price_trend(spark, d).collect(),
                     duck_rows(trends.MONTHLY_DEPT_PRICE_TREND_SQL, d), rel=1e-7)
