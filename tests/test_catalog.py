"""Statistics catalogue search and regional indicators."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.plans import catalog as cat
from immolens.sources.landing import CATALOG, read_landed


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_search_and_latest_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(cat.run_catalog_search(spark, d).collect(), duck_rows(cat.CATALOG_SEARCH_SQL, d))
    assert_same_rows(cat.run_latest_regional_datasets(spark, d).collect(),
                     duck_rows(cat.LATEST_REGIONAL_DATASETS_SQL, d))


def _brute(rows):
    chosen = {}
    for ind, kw in cat.REGIONAL_KEYWORDS.items():
        cands = [r for r in rows
                 if (kw in (r.title_fr or "").lower() or kw in (r.title_en or "").lower())
                 and "region" in (r.geography or "").lower()]
        best = max(cands, key=lambda r: (r.datasetVersion, r.datasetId))
        chosen[ind] = best
    out = {}
    for ind, row in chosen.items():
        for o in row.observations:
            code = o.REG if len(o.REG) >= 2 else o.REG.rjust(2, "0")
            v = o.OBS_VALUE
            try:
                val = int(v) if ind == "population" else float(v)
            except (TypeError, ValueError):
                val = None
            rec = out.setdefault(code, dict.fromkeys(cat.REGIONAL_KEYWORDS))
            if val is not None:
                rec[ind] = val if rec[ind] is None else max(rec[ind], val)
    return out


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_indicators_from_catalog_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = cat.run_region_indicators_from_catalog(spark, d).collect()
    assert len({r.ingested_at for r in got}) == 1
    exp = _brute(read_landed(spark, d, CATALOG).collect())
    assert {r.code_region for r in got} == set(exp)
    for r in got:
        e = exp[r.code_region]
        assert (r.population, r.taux_chomage, r.income_median, r.poverty_rate) == (
            e["population"], e["taux_chomage"], e["income_median"], e["poverty_rate"])


def test_missing_keyword_fails(spark, small_dir):
    catalog = read_landed(spark, small_dir, CATALOG)
    with pytest.raises(cat.NoMatchingDatasetError, match="logements sociaux"):
        cat.latest_datasets(catalog, {"x": "logements sociaux"})


def test_version_and_id_from_same_row(spark):
    # Catalogue rows made up for the test.
    rows = [("D1", "2020", "Taux X", None, "REGION", []), ("D2", "2021", "taux x", None, "Region", []),
            ("D9", "2019", "Taux X", None, "REGION", [])]
    df = spark.createDataFrame(
        rows, "datasetId string, datasetVersion string, title_fr string, title_en string, "
              "geography string, observations array<struct<REG:string,TIME_PERIOD:string,OBS_VALUE:string>>")
    (r,) = cat.latest_datasets(df, {"x": "taux x"}).collect()
    assert (r.datasetId, r.datasetVersion) == ("D2", "2021")
