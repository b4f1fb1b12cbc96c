"""Indicator ingests, dimensions and regional roll-ups against reference SQL."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.functions.headers import MissingColumnsError
from immolens.plans import indicators as ind
from immolens.plans import regions as reg

CASES = [
    (ind.run_ingest_population, ind.POPULATION_SQL),
    (ind.run_ingest_income, ind.INCOME_SQL),
    (ind.run_ingest_income_communes_only, ind.INCOME_COMMUNES_ONLY_SQL),
    (ind.run_ingest_poverty, ind.POVERTY_SQL),
    (ind.run_ingest_unemployment, ind.UNEMPLOYMENT_SQL),
    (ind.run_ingest_regions, ind.REGIONS_SQL),
    (ind.run_ingest_communes, ind.COMMUNES_SQL),
    (reg.run_region_price_stats, reg.REGION_PRICE_STATS_SQL),
    (reg.run_indicator_rollup_by_region, reg.INDICATOR_ROLLUP_SQL),
    (reg.run_region_analysis, reg.REGION_ANALYSIS_SQL),
    (reg.run_dept_market_indicators, reg.DEPT_MARKET_INDICATORS_SQL),
    (reg.run_etl_full_refresh, reg.REGION_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(sql, data_dir))


def test_refresh_twice_replaces(spark, small_dir):
    first = reg.run_etl_full_refresh(spark, small_dir).count()
    again = reg.run_etl_full_refresh(spark, small_dir)
    assert again.count() == first
    from immolens.sources.tables import read_table
    assert read_table(spark, "transactions").count() == read_table(spark, "transactions").distinct().count()


def test_income_department_rule(spark):
    # Observations made up for the test.
    raw = spark.createDataFrame(
        [(g, "COM", "MED_SL", "EUR_YR", "F", "2021", "10,0") for g in
         ["1053", "20100", "20200", "2A004", "97411", "75"]],
        "GEO string, GEO_OBJECT string, FILOSOFI_MEASURE string, UNIT_MEASURE string, "
        "CONF_STATUS string, TIME_PERIOD string, OBS_VALUE string")
    codes = sorted(r.code for r in ind.income_by_dept(raw).collect())
    assert codes == sorted(["01", "2A", "2B", "974", "00"])


def test_median_even_count(spark):
    raw = spark.createDataFrame([("01001", v) for v in ["1", "2", "3", "10", "s", None]],
                                "CODGEO string, TP6021 string")
    (row,) = ind.poverty_by_dept(raw).collect()
    assert row.poverty_rate == 2.5


def test_unemployment_missing_header_is_named(spark):
    sheet = spark.createDataFrame([(4, ["Code", "Libellé", "T4_2024"])],
                                  "row_no int, cells array<string>")
    with pytest.raises(MissingColumnsError, match="T1_2025"):
        ind.unemployment_by_dept(sheet)


def test_population_aliases(spark):
    raw = spark.createDataFrame([("1", "650 000"), ("971", "1 000")], "code string, pop_totale string")
    assert sorted(tuple(r) for r in ind.population_by_dept(raw).collect()) == [("01", 650000), ("971", 1000)]
    with pytest.raises(MissingColumnsError):
        ind.population_by_dept(raw.drop("pop_totale"))
