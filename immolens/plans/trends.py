"""Finer-grained price views: communes and months.

Both aggregate the sales first (map-side combined), so the hot commune that
holds a large share of the lines is a single pre-aggregated row per task
before the shuffle; the exact commune median switches to the distributed rank
selection when one commune grows past the in-buffer limit. The monthly change
is a window over the small (department, month) table, never over sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.functions.dates import month_key
from immolens.operators.quantiles import exact_quantiles
from immolens.plans import transactions as tx
from immolens.session import materialize


def commune_price_summary(transactions: DataFrame) -> DataFrame:
    """Per (dept, code_postal, commune): sales with a positive area, the mean and the
    exact median price per m² (NULL values ignored)."""
    keys = ["dept", "code_postal", "commune"]
    priced = materialize(tx.with_unit_price(transactions).select(*keys, "prix_m2"))
    means = priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_transactions"),
                                      F.avg("prix_m2").alias("prix_m2_moyen"))
    medians = exact_quantiles(priced, "prix_m2", [0.5], ["prix_m2_median"], keys,
                              input_materialized=True).drop("n")
    cond = F.lit(True)
    renamed = medians.select(*[F.col(k).alias(f"__m_{k}") for k in keys], "prix_m2_median")
    for k in keys:
        cond &= F.col(k).eqNullSafe(F.col(f"__m_{k}"))
    return means.join(renamed, cond, "left").select(*keys, "nb_transactions", "prix_m2_moyen",
                                                    "prix_m2_median")


def monthly_dept_price_trend(transactions: DataFrame) -> DataFrame:
    """Per department and sale month: sales with a positive area, mean price per m²,
    and its change from the department's previous month with sales (NULL for
    its first month)."""
    priced = tx.with_unit_price(transactions).withColumn("sale_month", month_key("date_mutation"))
    monthly = priced.groupBy("dept", "sale_month").agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.avg("prix_m2").alias("prix_m2_moyen"))
    w = Window.partitionBy("dept").orderBy("sale_month")
    return monthly.withColumn("variation", F.col("prix_m2_moyen") - F.lag("prix_m2_moyen").over(w))


def run_commune_price_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales count, mean and median price per m² per commune."""
    return commune_price_summary(tx.load_sale_lines(spark, landing_dir))


def run_monthly_dept_price_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly mean price per m² per department with its month-over-month change."""
    return monthly_dept_price_trend(tx.load_sale_lines(spark, landing_dir))


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# Sales count, mean and median price per m² per commune.
COMMUNE_PRICE_SUMMARY_SQL = tx.CLEAN_SALES_SQL + """
SELECT substr(code_postal, 1, 2) AS dept, code_postal, commune, count(*) AS nb_transactions,
       avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS prix_m2_moyen,
       median(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS prix_m2_median
FROM clean_sales WHERE surface_reelle_bati > 0
GROUP BY 1, 2, 3
"""

# Monthly mean price per m² per department with its month-over-month change.
MONTHLY_DEPT_PRICE_TREND_SQL = tx.CLEAN_SALES_SQL + """,
monthly AS (
    SELECT substr(code_postal, 1, 2) AS dept, strftime(date_mutation, '%Y-%m') AS sale_month,
           count(*) AS nb_transactions,
           avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS prix_m2_moyen
    FROM clean_sales WHERE surface_reelle_bati > 0 GROUP BY 1, 2
)
SELECT dept, sale_month, nb_transactions, prix_m2_moyen,
       prix_m2_moyen - lag(prix_m2_moyen) OVER (PARTITION BY dept ORDER BY sale_month) AS variation
FROM monthly
"""
