"""Relationships between indicators: panels, correlations, regression, histograms.

The inputs are department and region tables (about a hundred and twenty
rows), but every figure is still a single Spark aggregation over them, so the
same code serves finer grains such as communes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.operators import stats
from immolens.operators.filters import filter_range
from immolens.operators.joins import merge_inner
from immolens.plans import indicators as ind
from immolens.plans import regions as reg
from immolens.plans import transactions as tx

PANEL_COLUMNS = ("taux_chomage", "income_median", "population", "poverty_rate")
REGION_COLUMNS = ("prix_m2_moyen", "population", "income", "unemployment", "poverty")


def indicator_panel(unemployment: DataFrame, income: DataFrame, population: DataFrame,
                    poverty: DataFrame, lo: float | None = None,
                    hi: float | None = None) -> DataFrame:
    """Departments present in all four indicators, with the unemployment rate
    limited to ``[lo, hi]`` before the match (NULL rates drop out)."""
    u = filter_range(unemployment.select("code", "taux_chomage"), "taux_chomage", lo, hi)
    return merge_inner([u, income.select("code", "income_median"),
                        population.select("code", "population"),
                        poverty.select("code", "poverty_rate")], "code").select(
        "code", *PANEL_COLUMNS)


def fit_pairs(unemployment: DataFrame, income: DataFrame) -> DataFrame:
    """(income_median, taux_chomage) per department with a rate in [0, 100]."""
    u = unemployment.where(F.col("taux_chomage").between(0, 100)).select("code", "taux_chomage")
    return u.join(income.select("code", "income_median"), on="code", how="inner")


def _panel(spark: SparkSession, landing_dir: str, lo: float, hi: float) -> DataFrame:
    return indicator_panel(ind.load_unemployment(spark, landing_dir),
                           ind.load_income(spark, landing_dir),
                           ind.load_population(spark, landing_dir),
                           ind.load_poverty(spark, landing_dir), lo, hi)


def _region_analysis(spark: SparkSession, landing_dir: str) -> DataFrame:
    pop, inc, unemp, pov = (ind.load_population(spark, landing_dir),
                            ind.load_income(spark, landing_dir),
                            ind.load_unemployment(spark, landing_dir),
                            ind.load_poverty(spark, landing_dir))
    return reg.region_analysis(tx.load_sale_lines(spark, landing_dir),
                               reg.load_mapping(spark, landing_dir), pop, inc, unemp, pov)


def run_dept_indicator_panel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Departments with all four indicators and 6 % to 11 % unemployment."""
    return _panel(spark, landing_dir, 6.0, 11.0)


def run_dept_correlation_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pearson correlations between the four department indicators."""
    return stats.correlation_matrix(_panel(spark, landing_dir, 0.0, 100.0), PANEL_COLUMNS)


def run_region_correlation_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pearson correlations between regional price and indicators; absent columns
    are skipped."""
    regions = _region_analysis(spark, landing_dir)
    present = [c for c in REGION_COLUMNS if c in regions.columns]
    return stats.correlation_matrix(regions, present)


def run_income_unemployment_fit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Least-squares line of unemployment rate on median income across departments."""
    pairs = fit_pairs(ind.load_unemployment(spark, landing_dir), ind.load_income(spark, landing_dir))
    return stats.linear_fit(pairs, "income_median", "taux_chomage")


def run_income_unemployment_fitted_line(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fitted line at 100 evenly spaced incomes."""
    pairs = fit_pairs(ind.load_unemployment(spark, landing_dir), ind.load_income(spark, landing_dir))
    return stats.fitted_line(pairs, "income_median", "taux_chomage", 100)


def run_dept_indicator_histograms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Thirty-bin histograms of department population and poverty rate."""
    long = (ind.load_population(spark, landing_dir)
            .select(F.lit("population").alias("indicator"),
                    F.col("population").cast("double").alias("value"))
            .unionByName(ind.load_poverty(spark, landing_dir)
                         .select(F.lit("poverty_rate").alias("indicator"),
                                 F.col("poverty_rate").alias("value"))))
    return stats.histogram(long, "value", 30, by="indicator")


def run_region_price_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Twenty-bin histogram of regional mean price per m²."""
    return stats.histogram(_region_analysis(spark, landing_dir), "prix_m2_moyen", 20)


def run_stepped_population_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Regional population range rounded outward to steps of two million."""
    return stats.stepped_bounds(_region_analysis(spark, landing_dir), "population", 2_000_000)


# -- reference SQL (DuckDB dialect) ---------------------------------------------

_INDICATORS = "WITH " + reg.INDICATOR_CTES


def _panel_sql(lo: float, hi: float) -> str:
    return f""",
panel AS (
    SELECT u.code, u.taux_chomage, i.income_median, p.population, v.poverty_rate
    FROM unemp u JOIN inc i ON i.code = u.code JOIN pop p ON p.code = u.code
         JOIN pov v ON v.code = u.code
    WHERE u.taux_chomage >= {lo} AND u.taux_chomage <= {hi}
)
"""


def _corr_sql(cols, source: str) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
                f"AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
                f"THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
                f"sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * "
                f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS r, "
                f"regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS n FROM {source}")
    return "\nUNION ALL\n".join(parts)


# Departments with all four indicators and 6 % to 11 % unemployment.
DEPT_INDICATOR_PANEL_SQL = _INDICATORS + _panel_sql(6.0, 11.0) + "SELECT * FROM panel"

# Correlations between the four department indicators.
DEPT_CORRELATION_MATRIX_SQL = (_INDICATORS + _panel_sql(0.0, 100.0)
                               + _corr_sql(PANEL_COLUMNS, "panel"))

_REGION_ANALYSIS_CTE = (
    tx.CLEAN_SALES_SQL + "," + reg.MAPPING_CTE + "," + reg.REGION_PRICES_CTE + ","
    + reg.INDICATOR_CTES + "," + reg.ROLLUP_CTE + """,
ra AS (
    SELECT p.code_region, p.nb_transactions, p.prix_m2_moyen, r.population, r.income,
           r.unemployment, r.poverty
    FROM region_prices p LEFT JOIN rollup r ON p.code_region = r.code_region
)
""")

# Correlations between regional price and indicators.
REGION_CORRELATION_MATRIX_SQL = _REGION_ANALYSIS_CTE + _corr_sql(REGION_COLUMNS, "ra")

# Regional population range in steps of two million.
STEPPED_POPULATION_BOUNDS_SQL = _REGION_ANALYSIS_CTE + """
SELECT CAST(floor(min(population) / 2000000) * 2000000 AS BIGINT) AS borne_min,
       CAST((floor(max(population) / 2000000) + 1) * 2000000 AS BIGINT) AS borne_max
FROM ra
"""

_PAIRS = """,
pairs AS (
    SELECT i.income_median AS x, u.taux_chomage AS y
    FROM unemp u JOIN inc i ON i.code = u.code
    WHERE u.taux_chomage BETWEEN 0 AND 100 AND i.income_median IS NOT NULL
)
"""

# Least-squares fit of unemployment on income.
INCOME_UNEMPLOYMENT_FIT_SQL = _INDICATORS + _PAIRS + """,
s AS (SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt
      FROM pairs),
f AS (SELECT n, sxx, syy, n >= 2 AND sxx > 0 AS ok,
             CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
             CASE WHEN n >= 2 AND sxx > 0 THEN icpt END AS intercept,
             CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
      FROM s)
SELECT slope, intercept, r, r * r AS r2, CAST(n AS BIGINT) AS n,
       CASE WHEN ok AND n >= 3 THEN sqrt((1 - r * r) * syy / sxx / (n - 2)) END AS stderr
FROM f
"""

# The fitted line at 100 evenly spaced incomes.
INCOME_UNEMPLOYMENT_FITTED_LINE_SQL = _INDICATORS + _PAIRS + """,
s AS (SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_slope(y, x) AS slope,
             regr_intercept(y, x) AS icpt, min(x) AS mn, max(x) AS mx FROM pairs)
SELECT CAST(i AS INTEGER) AS point,
       CASE WHEN i = 99 THEN mx ELSE mn + i * (mx - mn) / 99 END AS x,
       icpt + slope * (CASE WHEN i = 99 THEN mx ELSE mn + i * (mx - mn) / 99 END) AS y
FROM s, range(0, 100) t(i)
WHERE n >= 2 AND sxx > 0
"""


def _histogram_sql(values_sql: str, bins: int, grouped: bool) -> str:
    g = "g" if grouped else "NULL"
    sel = "b.g AS indicator, " if grouped else ""
    return f"""
v AS ({values_sql}),
bd AS (SELECT {g} AS g, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
       FROM v GROUP BY 1),
e AS (SELECT bd.g, CAST(k AS INTEGER) AS bin, lo + (k - 1) * ((hi - lo) / {bins}) AS bin_lo,
             CASE WHEN k = {bins} THEN hi ELSE lo + k * ((hi - lo) / {bins}) END AS bin_hi
      FROM bd, range(1, {bins + 1}) r(k))
SELECT {sel}b.bin, b.bin_lo, b.bin_hi,
       (SELECT count(*) FROM v WHERE {'v.g = b.g AND ' if grouped else ''}v.x >= b.bin_lo
            AND (v.x < b.bin_hi OR (b.bin = {bins} AND v.x <= b.bin_hi))) AS count
FROM e b
"""


# Thirty-bin histograms of department population and poverty rate.
DEPT_INDICATOR_HISTOGRAMS_SQL = _INDICATORS + "," + _histogram_sql(
    "SELECT 'population' AS g, CAST(population AS DOUBLE) AS x FROM pop WHERE population IS NOT NULL "
    "UNION ALL SELECT 'poverty_rate', poverty_rate FROM pov WHERE poverty_rate IS NOT NULL",
    30, True)

# Twenty-bin histogram of regional mean price per m².
REGION_PRICE_HISTOGRAM_SQL = _REGION_ANALYSIS_CTE + "," + _histogram_sql(
    "SELECT prix_m2_moyen AS x FROM ra WHERE prix_m2_moyen IS NOT NULL", 20, False)
