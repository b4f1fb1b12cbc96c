"""Regional and department-level summaries joining sales and indicators.

Sales are never joined row by row to the region mapping: they are first
aggregated per department (count, sum and count of prices, combined map-side),
which leaves about a hundred rows whatever the size of the sales table; only
those rows meet the mapping. Regional means are then exact ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import pad_code
from immolens.functions.headers import column_by_fragment
from immolens.operators.joins import attach_region, merge_left
from immolens.plans import indicators as ind
from immolens.plans import transactions as tx
from immolens.sources.landing import DEPT_REGION_MAP, read_landed
from immolens.sources.tables import read_table, write_table

REGION_ANALYSIS_TABLE = "region_analysis"


def dept_region_mapping(raw: DataFrame) -> DataFrame:
    """``(code_dep, code_region)`` from a department-to-region file.

    The department is the first column whose lower-cased name contains
    ``dep`` and the region the first containing ``reg``; both are padded to
    2 characters and rows without a region are dropped.
    """
    dep = column_by_fragment(raw, "dep")
    reg = column_by_fragment(raw, "reg")
    return (raw.select(pad_code(F.col(f"`{dep}`"), 2).alias("code_dep"),
                       pad_code(F.col(f"`{reg}`"), 2).alias("code_region"))
            .where(F.col("code_region").isNotNull()))


def dept_price_partials(transactions: DataFrame) -> DataFrame:
    """Per department: lines with a positive area, and sum and count of their prices."""
    priced = tx.with_unit_price(transactions)
    return priced.groupBy("dept").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("prix_m2").alias("price_sum"),
        F.count("prix_m2").alias("price_count"),
    )


def region_price_stats(transactions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sales count and mean price per m² per region, from sale lines (not from
    department means). Lines whose department has no region do not count; a
    region without lines is absent."""
    per_dept = attach_region(dept_price_partials(transactions), mapping, key="dept")
    return per_dept.groupBy("code_region").agg(
        F.sum("lines").alias("nb_transactions"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("prix_m2_moyen"),
    )


def rollup_indicators(population: DataFrame, income: DataFrame, unemployment: DataFrame,
                      poverty: DataFrame, mapping: DataFrame) -> DataFrame:
    """Department indicators rolled up to regions, unweighted.

    Population is summed, income is the exact median of department medians,
    unemployment and poverty are plain means. NULL values are ignored and a
    region without any value for an indicator gets NULL. A region appears
    when at least one of its departments is found in any indicator.
    """
    long = (population.select("code", "population")
            .unionByName(income.select("code", F.col("income_median").alias("income")),
                         allowMissingColumns=True)
            .unionByName(unemployment.select("code", F.col("taux_chomage").alias("unemployment")),
                         allowMissingColumns=True)
            .unionByName(poverty.select("code", F.col("poverty_rate").alias("poverty")),
                         allowMissingColumns=True))
    matched = attach_region(long, mapping, key="code")
    return matched.groupBy("code_region").agg(
        F.sum("population").cast("bigint").alias("population"),
        F.median("income").alias("income"),
        F.avg("unemployment").alias("unemployment"),
        F.avg("poverty").alias("poverty"),
    )


def region_analysis(transactions: DataFrame, mapping: DataFrame, population: DataFrame,
                    income: DataFrame, unemployment: DataFrame, poverty: DataFrame) -> DataFrame:
    """Prices and the four indicators per region; regions without sales are absent."""
    prices = region_price_stats(transactions, mapping)
    rolled = rollup_indicators(population, income, unemployment, poverty, mapping)
    return merge_left(prices, [rolled], "code_region").select(
        "code_region", "nb_transactions", "prix_m2_moyen", "population", "income",
        "unemployment", "poverty")


def dept_market_indicators(summary: DataFrame, population: DataFrame, income: DataFrame,
                           unemployment: DataFrame, poverty: DataFrame) -> DataFrame:
    """Department summary rows widened with the four indicators matched on the
    exact code (codes are not harmonised, so ``20`` and ``97`` rarely match)."""
    others = [
        population.select(F.col("code").alias("dept"), "population"),
        income.select(F.col("code").alias("dept"), "income_median"),
        unemployment.select(F.col("code").alias("dept"), "taux_chomage"),
        poverty.select(F.col("code").alias("dept"), "poverty_rate"),
    ]
    return merge_left(summary, others, "dept").select(
        "dept", "nb_transactions", "prix_m2_moyen", "population", "income_median",
        "taux_chomage", "poverty_rate")


# -- jobs -----------------------------------------------------------------------

def load_mapping(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dept_region_mapping(read_landed(spark, landing_dir, DEPT_REGION_MAP))


def _indicators(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, ...]:
    return (ind.load_population(spark, landing_dir), ind.load_income(spark, landing_dir),
            ind.load_unemployment(spark, landing_dir), ind.load_poverty(spark, landing_dir))


def run_region_price_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales count and mean price per m² per region."""
    return region_price_stats(tx.load_sale_lines(spark, landing_dir),
                              load_mapping(spark, landing_dir))


def run_indicator_rollup_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department indicators rolled up to regions."""
    return rollup_indicators(*_indicators(spark, landing_dir), load_mapping(spark, landing_dir))


def run_region_analysis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Prices and indicators per region, stored as table ``region_analysis``."""
    pop, inc, unemp, pov = _indicators(spark, landing_dir)
    df = region_analysis(tx.load_sale_lines(spark, landing_dir),
                         load_mapping(spark, landing_dir), pop, inc, unemp, pov)
    return write_table(df, REGION_ANALYSIS_TABLE)


def run_dept_market_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department sales figures next to the four indicators."""
    pop, inc, unemp, pov = _indicators(spark, landing_dir)
    summary = tx.dept_price_summary(tx.load_sale_lines(spark, landing_dir))
    return dept_market_indicators(summary, pop, inc, unemp, pov)


def run_etl_full_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole batch refresh, in order: sales, population, income, poverty and
    unemployment ingests, then the department and regional summaries, each
    replacing its stored table. An ingest failure stops the refresh before
    any summary is rebuilt. Returns the regional table.
    """
    transactions = tx.run_ingest_transactions(spark, landing_dir)
    population = ind.run_ingest_population(spark, landing_dir)
    income = ind.run_ingest_income(spark, landing_dir)
    poverty = ind.run_ingest_poverty(spark, landing_dir)
    unemployment = ind.run_ingest_unemployment(spark, landing_dir)
    write_table(tx.dept_price_summary(transactions), tx.DEPT_SUMMARY_TABLE)
    df = region_analysis(transactions, load_mapping(spark, landing_dir), population, income,
                         unemployment, poverty)
    write_table(df, REGION_ANALYSIS_TABLE)
    return read_table(spark, REGION_ANALYSIS_TABLE)


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# Department-to-region mapping, as CTE ``mapping``.
MAPPING_CTE = """
mapping AS (
    SELECT CASE WHEN length(num_dep) >= 2 THEN num_dep ELSE lpad(num_dep, 2, '0') END AS code_dep,
           CASE WHEN length(num_reg) >= 2 THEN num_reg ELSE lpad(num_reg, 2, '0') END AS code_region
    FROM dept_region_map
    WHERE num_reg IS NOT NULL
)"""

# The four department indicators as CTEs ``pop``, ``inc``, ``unemp``, ``pov``.
INDICATOR_CTES = (
    f"pop AS ({ind.POPULATION_SQL}), inc AS ({ind.INCOME_SQL}), "
    f"unemp AS ({ind.UNEMPLOYMENT_SQL}), pov AS ({ind.POVERTY_SQL})"
)

# Region prices from sale lines, as CTE ``region_prices``.
REGION_PRICES_CTE = """
region_prices AS (
    SELECT m.code_region, count(*) AS nb_transactions,
           avg(CAST(s.valeur_fonciere AS DOUBLE) / CAST(s.surface_reelle_bati AS DOUBLE))
               AS prix_m2_moyen
    FROM clean_sales s JOIN mapping m ON substr(s.code_postal, 1, 2) = m.code_dep
    WHERE s.surface_reelle_bati > 0
    GROUP BY 1
)"""

# Indicators rolled up to regions, as CTE ``rollup``.
ROLLUP_CTE = """
rollup AS (
    SELECT m.code_region, CAST(sum(population) AS BIGINT) AS population,
           median(income) AS income, avg(unemployment) AS unemployment, avg(poverty) AS poverty
    FROM (
        SELECT code, population, NULL::DOUBLE AS income, NULL::DOUBLE AS unemployment,
               NULL::DOUBLE AS poverty FROM pop
        UNION ALL SELECT code, NULL, income_median, NULL, NULL FROM inc
        UNION ALL SELECT code, NULL, NULL, taux_chomage, NULL FROM unemp
        UNION ALL SELECT code, NULL, NULL, NULL, poverty_rate FROM pov
    ) l JOIN mapping m ON l.code = m.code_dep
    GROUP BY 1
)"""

# Sales count and mean price per m² per region.
REGION_PRICE_STATS_SQL = (tx.CLEAN_SALES_SQL + "," + MAPPING_CTE + "," + REGION_PRICES_CTE
                          + "\nSELECT * FROM region_prices")

# Department indicators rolled up to regions.
INDICATOR_ROLLUP_SQL = ("WITH " + INDICATOR_CTES + "," + MAPPING_CTE + "," + ROLLUP_CTE
                        + "\nSELECT * FROM rollup")

# Prices and indicators per region.
REGION_ANALYSIS_SQL = (
    tx.CLEAN_SALES_SQL + "," + MAPPING_CTE + "," + REGION_PRICES_CTE + "," + INDICATOR_CTES
    + "," + ROLLUP_CTE + """
SELECT p.code_region, p.nb_transactions, p.prix_m2_moyen, r.population, r.income,
       r.unemployment, r.poverty
FROM region_prices p LEFT JOIN rollup r ON p.code_region = r.code_region
""")

# Department sales figures next to the four indicators.
DEPT_MARKET_INDICATORS_SQL = (
    tx.CLEAN_SALES_SQL + "," + INDICATOR_CTES + """,
summary AS (
    SELECT substr(code_postal, 1, 2) AS dept, count(*) AS nb_transactions,
           avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE))
               AS prix_m2_moyen
    FROM clean_sales WHERE surface_reelle_bati > 0 GROUP BY 1
)
SELECT s.dept, s.nb_transactions, s.prix_m2_moyen, pop.population, inc.income_median,
       unemp.taux_chomage, pov.poverty_rate
FROM summary s
LEFT JOIN pop ON pop.code = s.dept
LEFT JOIN inc ON inc.code = s.dept
LEFT JOIN unemp ON unemp.code = s.dept
LEFT JOIN pov ON pov.code = s.dept
""")
