"""Statistics catalogue: find datasets, pick the newest version, read its observations.

The catalogue holds one row per dataset version with its observations nested
as an array; observations are exploded only for the chosen versions, which
are found with one aggregation (``max`` of a ``(version, id)`` struct, so the
id and the version always come from the same row).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import pad_code, parse_decimal, parse_integer, stamp_ingestion
from immolens.sources.landing import CATALOG, read_landed
from immolens.sources.tables import write_table

REGION_INDICATORS_TABLE = "region_indicators"

# Regional indicators and the title keyword that finds their datasets.
REGIONAL_KEYWORDS = {
    "population": "population légale",
    "taux_chomage": "taux de chômage",
    "income_median": "revenu disponible médian",
    "poverty_rate": "taux de pauvreté",
}


class NoMatchingDatasetError(LookupError):
    """No catalogue row matches an indicator's keyword at the wanted level."""


def title_matches(catalog: DataFrame, keyword: str) -> Column:
    """True when ``keyword`` occurs, ignoring case, in any column whose lower-cased
    name contains ``title``; a NULL title never matches. Accents still count."""
    kw = keyword.lower()
    titles = [c for c in catalog.columns if "title" in c.lower()]
    if not titles:
        return F.lit(False)
    hits = [F.coalesce(F.lower(F.col(f"`{c}`")).contains(kw), F.lit(False)) for c in titles]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def search_catalog(catalog: DataFrame, keyword: str, level: str) -> DataFrame:
    """Catalogue rows whose title holds ``keyword`` and whose geography holds
    ``level``, both ignoring case."""
    geo = F.coalesce(F.lower(F.col("geography")).contains(level.lower()), F.lit(False))
    return catalog.where(title_matches(catalog, keyword) & geo)


def latest_datasets(catalog: DataFrame, keywords: Mapping[str, str] = REGIONAL_KEYWORDS,
                    level: str = "region", check: bool = True) -> DataFrame:
    """Per indicator, the id and version of its newest matching dataset (greatest
    version as text, ties to the greatest id). With ``check``, an indicator
    without candidates is an error naming its keyword."""
    tagged = None
    for indicator, keyword in keywords.items():
        part = search_catalog(catalog, keyword, level).select(
            F.lit(indicator).alias("indicator"), "datasetId", "datasetVersion")
        tagged = part if tagged is None else tagged.unionByName(part)
    best = tagged.groupBy("indicator").agg(
        F.max(F.struct("datasetVersion", "datasetId")).alias("best"))
    chosen = best.select("indicator", F.col("best.datasetId").alias("datasetId"),
                         F.col("best.datasetVersion").alias("datasetVersion"))
    if check:
        found = {r.indicator for r in chosen.select("indicator").collect()}
        missing = [keywords[i] for i in keywords if i not in found]
        if missing:
            raise NoMatchingDatasetError(
                f"no {level} dataset matches: {', '.join(repr(m) for m in missing)}")
    return chosen


def indicators_from_catalog(catalog: DataFrame, keywords: Mapping[str, str] = REGIONAL_KEYWORDS,
                            level: str = "region") -> DataFrame:
    """One row per area code found in any chosen dataset, one column per indicator
    (NULL where that dataset has no value for the code)."""
    chosen = latest_datasets(catalog, keywords, level)
    regional = catalog.where(F.lower(F.col("geography")).contains(level.lower()))
    obs = (regional.join(chosen, on=["datasetId", "datasetVersion"], how="inner")
           .dropDuplicates(["indicator"])
           .select("indicator", F.explode("observations").alias("o"))
           .select("indicator", pad_code(F.col("o.REG"), 2).alias("code_region"),
                   F.col("o.OBS_VALUE").alias("raw")))
    cols = []
    for indicator in keywords:
        parsed = (parse_integer("raw") if indicator == "population"
                  else parse_decimal("raw"))
        value = F.max(F.when(F.col("indicator") == indicator, parsed))
        cols.append(value.alias(indicator))
    return obs.groupBy("code_region").agg(*cols)


def run_catalog_search(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Regional datasets about the unemployment rate."""
    hits = search_catalog(read_landed(spark, landing_dir, CATALOG), "taux de chômage", "region")
    return hits.select("datasetId", "datasetVersion", "geography", "title_fr")


def run_latest_regional_datasets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest regional dataset per indicator."""
    return latest_datasets(read_landed(spark, landing_dir, CATALOG))


def run_region_indicators_from_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Four regional indicators from the catalogue, stamped with one load time and
    stored as table ``region_indicators``."""
    wide = indicators_from_catalog(read_landed(spark, landing_dir, CATALOG))
    out = stamp_ingestion(wide.select("code_region", "population", "taux_chomage",
                                      "income_median", "poverty_rate"))
    return write_table(out, REGION_INDICATORS_TABLE)


# -- reference SQL (DuckDB dialect) ---------------------------------------------

def _match_sql(keyword: str, level: str) -> str:
    return (f"(coalesce(contains(lower(title_fr), '{keyword}'), false) "
            f"OR coalesce(contains(lower(title_en), '{keyword}'), false)) "
            f"AND coalesce(contains(lower(geography), '{level}'), false)")


# Regional datasets about the unemployment rate.
CATALOG_SEARCH_SQL = f"""
SELECT datasetId, datasetVersion, geography, title_fr FROM stat_datasets
WHERE {_match_sql('taux de chômage', 'region')}
"""

# Newest regional dataset per indicator.
LATEST_REGIONAL_DATASETS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{ind}' AS indicator, datasetId, datasetVersion FROM stat_datasets
    WHERE {_match_sql(kw, 'region')} ORDER BY datasetVersion DESC, datasetId DESC LIMIT 1)"""
    for ind, kw in REGIONAL_KEYWORDS.items())
