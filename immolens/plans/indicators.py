"""Official statistics per department: population, income, poverty, unemployment,
plus the region and commune dimensions.

Indicator files are small next to the sales, but the commune-level ones grow
with the number of communes; every step is a Spark aggregation and nothing is
collected except the four-cell header row of the unemployment sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import (
    dept_from_commune,
    pad_code,
    parse_decimal,
    parse_integer,
    select_required,
)
from immolens.functions.headers import MissingColumnsError
from immolens.operators.filters import filter_observations, filter_valid_codes
from immolens.operators.quantiles import exact_quantiles
from immolens.session import export_path
from immolens.sources.delimited import write_csv
from immolens.sources.landing import (
    COMMUNE_COMPARE,
    COMMUNES,
    INCOME,
    JOBLESS_SHEET,
    POPULATION,
    REGIONS,
    read_landed,
)
from immolens.sources.tables import write_table

POPULATION_TABLE = "population"
INCOME_TABLE = "income"
POVERTY_TABLE = "poverty"
UNEMPLOYMENT_TABLE = "unemployment"
REGIONS_TABLE = "regions"
COMMUNES_TABLE = "communes"


# -- population ---------------------------------------------------------------

def population_by_dept(raw: DataFrame) -> DataFrame:
    """One row per input row: ``code`` (DEP, or a column named code) padded to 2,
    ``population`` (PTOT, pop_totale or population) with all white space removed."""
    df = select_required(raw, {"code": ("DEP", "code"),
                               "population": ("PTOT", "pop_totale", "population")})
    return df.select(pad_code("code", 2).alias("code"),
                     parse_integer("population").alias("population"))


# -- income -------------------------------------------------------------------

def income_by_dept(raw: DataFrame, year: str = "2021", communes_only: bool = False) -> DataFrame:
    """Department median of local median standards of living for ``year``.

    Observations are kept for measure MED_SL in EUR_YR, status F (free) and a
    non-empty value. Each area code maps to its department by the commune rule
    (padded to 5; ``97``/``98`` give three characters, ``20`` gives 2A/2B).
    With ``communes_only``, only commune rows (GEO_OBJECT COM, a 5-character
    padded code) count, so department and group rows cannot leak in.
    """
    obs = filter_observations(raw, "MED_SL", "EUR_YR", "F", year)
    if communes_only:
        obs = obs.where((F.col("GEO_OBJECT") == "COM") & (F.length(pad_code("GEO", 5)) == 5))
    values = obs.select(dept_from_commune("GEO").alias("code"),
                        parse_decimal("OBS_VALUE").alias("value"))
    # The observations are a plain scan of a small landed table: re-reading it
    # for the size check is cheaper than writing it out first.
    return exact_quantiles(values, "value", [0.5], ["income_median"], ["code"],
                           input_materialized=True).drop("n")


# -- poverty ------------------------------------------------------------------

def poverty_by_dept(raw: DataFrame) -> DataFrame:
    """Department median of commune poverty rates; secret and missing values
    (``s``, ``nd``, empty) are ignored. The department is the first two
    characters of the commune code as stored."""
    rates = raw.select(F.substring("CODGEO", 1, 2).alias("code"),
                       parse_decimal("TP6021").alias("rate")).where(F.col("rate").isNotNull())
    return exact_quantiles(rates, "rate", [0.5], ["poverty_rate"], ["code"],
                           input_materialized=True).drop("n")


# -- unemployment -------------------------------------------------------------

def sheet_header(sheet: DataFrame, header_row: int) -> list[str | None]:
    """The header cells of a sheet (one small row, read while planning)."""
    row = sheet.where(F.col("row_no") == header_row).select("cells").first()
    return list(row[0]) if row and row[0] is not None else []


def unemployment_by_dept(sheet: DataFrame, quarter: str = "T1_2025",
                         header_row: int = 4) -> DataFrame:
    """One quarter's unemployment rate per department from a sheet export.

    ``sheet`` holds ``(row_no, cells)``; row ``header_row`` is the header and
    later rows are data, read by cell position. Codes are padded to 2 and only
    department codes kept (regions ``R11``, the national row and notes go);
    rates that are not numbers become NULL and the row stays.
    """
    header = sheet_header(sheet, header_row)
    wanted = ["Code", "Libellé", quarter]
    missing = [h for h in wanted if h not in header]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    pos = {h: header.index(h) + 1 for h in wanted}

    def cell(h):
        return F.try_element_at("cells", F.lit(pos[h]))

    rows = sheet.where(F.col("row_no") > header_row).select(
        pad_code(cell("Code"), 2).alias("code"),
        cell("Libellé").alias("libelle"),
        parse_decimal(cell(quarter)).alias("taux_chomage"),
    )
    return filter_valid_codes(rows, "code")


# -- dimensions ---------------------------------------------------------------

def regions_dimension(raw: DataFrame) -> DataFrame:
    """Region codes and names exactly as stored."""
    return select_required(raw, {"code_region": "code", "nom_region": "libelle"})


def communes_dimension(raw: DataFrame) -> DataFrame:
    """Commune code, name, department and region exactly as stored, one row per
    input row (delegated and associated communes included)."""
    return select_required(raw, {"code_commune": "code", "nom_commune": "libelle",
                                 "code_departement": ("DEP", "code_departement"),
                                 "code_region": "code_region"})


# -- jobs -----------------------------------------------------------------------

def load_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    return population_by_dept(read_landed(spark, landing_dir, POPULATION))


def load_income(spark: SparkSession, landing_dir: str, year: str = "2021") -> DataFrame:
    return income_by_dept(read_landed(spark, landing_dir, INCOME), year)


def load_poverty(spark: SparkSession, landing_dir: str) -> DataFrame:
    return poverty_by_dept(read_landed(spark, landing_dir, COMMUNE_COMPARE))


def load_unemployment(spark: SparkSession, landing_dir: str,
                      quarter: str = "T1_2025") -> DataFrame:
    return unemployment_by_dept(read_landed(spark, landing_dir, JOBLESS_SHEET), quarter)


def _store_with_csv(df: DataFrame, name: str) -> DataFrame:
    stored = write_table(df, name)
    write_csv(stored, export_path(df.sparkSession, name))
    return stored


def run_ingest_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Population per department, stored as table and CSV ``population``."""
    return _store_with_csv(load_population(spark, landing_dir), POPULATION_TABLE)


def run_ingest_income(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department income level for 2021, stored as table and CSV ``income``."""
    return _store_with_csv(load_income(spark, landing_dir), INCOME_TABLE)


def run_ingest_income_communes_only(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department income level from commune rows only."""
    return income_by_dept(read_landed(spark, landing_dir, INCOME), "2021", communes_only=True)


def run_ingest_poverty(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department poverty rate, stored as table and CSV ``poverty``."""
    return _store_with_csv(load_poverty(spark, landing_dir), POVERTY_TABLE)


def run_ingest_unemployment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First-quarter 2025 unemployment per department, stored as table and CSV."""
    return _store_with_csv(load_unemployment(spark, landing_dir), UNEMPLOYMENT_TABLE)


def run_ingest_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Region dimension, stored as table ``regions``."""
    return write_table(regions_dimension(read_landed(spark, landing_dir, REGIONS)), REGIONS_TABLE)


def run_ingest_communes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Commune dimension, stored as table ``communes``."""
    return write_table(communes_dimension(read_landed(spark, landing_dir, COMMUNES)),
                       COMMUNES_TABLE)


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# Population per department.
POPULATION_SQL = r"""
SELECT CASE WHEN length(DEP) >= 2 THEN DEP ELSE lpad(DEP, 2, '0') END AS code,
       TRY_CAST(regexp_replace(PTOT, '[\s\x{00A0}\x{202F}]', '', 'g') AS BIGINT) AS population
FROM dept_population
"""

# Department median of 2021 local median standards of living.
INCOME_SQL = r"""
SELECT CASE WHEN g LIKE '97%' OR g LIKE '98%' THEN substr(g, 1, 3)
            WHEN g LIKE '20%' THEN CASE WHEN substr(g, 3, 1) IN ('0', '1') THEN '2A' ELSE '2B' END
            ELSE substr(g, 1, 2) END AS code,
       median(v) AS income_median
FROM (
    SELECT CASE WHEN length(GEO) >= 5 THEN GEO ELSE lpad(GEO, 5, '0') END AS g,
           TRY_CAST(replace(regexp_replace(OBS_VALUE, '[\s\x{00A0}\x{202F}]', '', 'g'), ',', '.')
                    AS DOUBLE) AS v,
           GEO_OBJECT
    FROM income_obs
    WHERE FILOSOFI_MEASURE = 'MED_SL' AND UNIT_MEASURE = 'EUR_YR' AND CONF_STATUS = 'F'
      AND TIME_PERIOD = '2021' AND OBS_VALUE IS NOT NULL AND OBS_VALUE <> ''
) obs
GROUP BY 1
"""

# Department median of 2021 local median standards of living, commune rows only.
INCOME_COMMUNES_ONLY_SQL = INCOME_SQL.replace(
    ") obs\n", ") obs\nWHERE GEO_OBJECT = 'COM' AND length(g) = 5\n")

# Department median of commune poverty rates.
POVERTY_SQL = r"""
SELECT code, median(rate) AS poverty_rate
FROM (
    SELECT substr(CODGEO, 1, 2) AS code,
           TRY_CAST(replace(regexp_replace(TP6021, '[\s\x{00A0}\x{202F}]', '', 'g'), ',', '.')
                    AS DOUBLE) AS rate
    FROM commune_compare
) r
WHERE rate IS NOT NULL
GROUP BY 1
"""

# First-quarter 2025 unemployment per department from the sheet export.
UNEMPLOYMENT_SQL = r"""
SELECT code, libelle, taux_chomage FROM (
    SELECT CASE WHEN length(c) >= 2 THEN c ELSE lpad(c, 2, '0') END AS code,
           l AS libelle,
           TRY_CAST(replace(regexp_replace(q, '[\s\x{00A0}\x{202F}]', '', 'g'), ',', '.')
                    AS DOUBLE) AS taux_chomage
    FROM (
        SELECT s.cells[p.pc] AS c, s.cells[p.pl] AS l, s.cells[p.pq] AS q
        FROM jobless_sheet s,
             (SELECT list_position(cells, 'Code') AS pc, list_position(cells, 'Libellé') AS pl,
                     list_position(cells, 'T1_2025') AS pq
              FROM jobless_sheet WHERE row_no = 4) p
        WHERE s.row_no > 4
    ) x
) y
WHERE regexp_full_match(code, '[0-9]{2}|[0-9]{1,2}[AB]')
"""

# Region dimension.
REGIONS_SQL = "SELECT code AS code_region, libelle AS nom_region FROM regions_ref"

# Commune dimension.
COMMUNES_SQL = """
SELECT code AS code_commune, libelle AS nom_commune, DEP AS code_departement, code_region
FROM communes_ref
"""
