"""Department indicators straight from the statistics office's text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import pad_code, require_columns
from immolens.plans import indicators as ind
from immolens.session import hadoop_path
from immolens.sources import landing
from immolens.sources.delimited import scan_any_delimiter, scan_sheet_export
from immolens.sources.tables import write_table

#: Files that a refresh reads, with the columns that they must have.
FILES = {
    landing.POPULATION: ["DEP", "PTOT"],
    landing.INCOME: ["GEO", "GEO_OBJECT", "FILOSOFI_MEASURE", "UNIT_MEASURE", "CONF_STATUS", "TIME_PERIOD", "OBS_VALUE"],
    landing.COMMUNE_COMPARE: ["CODGEO", "TP6021"],
    landing.DEPT_REGION_MAP: ["num_dep", "num_reg"],
}


def published_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A headed text file, semicolon- or comma-separated, with empty fields as NULL."""
    raw = scan_any_delimiter(spark, f"{folder}/{name}.csv", multiline=True)
    require_columns(raw, FILES[name])
    return raw.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns))


def departments_to_regions(raw: DataFrame) -> DataFrame:
    """Department and region codes, both padded to two digits; departments without a region are left out."""
    return raw.where(F.col("num_reg").isNotNull()).select(
        pad_code("num_dep", 2).alias("code"), pad_code("num_reg", 2).alias("code_region"))


def refresh_indicator_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the tables ``population``, ``income``, ``poverty``, ``unemployment`` and ``dept_region`` from
    the text files in ``folder`` (``dept_population.csv`` and so on), and return all their rows as
    (table_name, code, label, value).

    Nothing is stored unless every file is there and has its columns: the error names what is missing.
    """
    absent = [name for name in [*FILES, landing.JOBLESS_SHEET] for path, files in [hadoop_path(spark, f"{folder}/{name}.csv")]
              if not files.exists(path)]
    if absent:
        raise FileNotFoundError(f"missing in {folder}: {', '.join(f'{name}.csv' for name in absent)}")
    files = {name: published_file(spark, folder, name) for name in FILES}
    rebuilt = {
        ind.POPULATION_TABLE: (ind.population_by_dept(files[landing.POPULATION]), None, "population"),
        ind.INCOME_TABLE: (ind.income_by_dept(files[landing.INCOME]), None, "income_median"),
        ind.POVERTY_TABLE: (ind.poverty_by_dept(files[landing.COMMUNE_COMPARE]), None, "poverty_rate"),
        ind.UNEMPLOYMENT_TABLE: (ind.unemployment_by_dept(scan_sheet_export(spark, f"{folder}/{landing.JOBLESS_SHEET}.csv")),
                                 "libelle", "taux_chomage"),
        "dept_region": (departments_to_regions(files[landing.DEPT_REGION_MAP]), "code_region", None),
    }
    rows = None
    for table, (df, label, value) in rebuilt.items():
        part = write_table(df, table).select(
            F.lit(table).alias("table_name"), "code", (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
