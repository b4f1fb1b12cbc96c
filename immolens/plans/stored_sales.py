"""Work on the stored sales: corrected editions, and analysts' questions in SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.plans import indicators as ind
from immolens.plans import transactions as tx
from immolens.sources.tables import query_stored, write_table

#: Sales, mean price per m² and sales per 1,000 inhabitants by department and property type.
#: Values: start, end (dates), least and most (m²), depts (a list of codes).
SALES_ACTIVITY = """
WITH sales AS (
    SELECT substr(code_postal, 1, 2) AS dept, type_local,
           CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE) AS prix_m2
    FROM {transactions}
    WHERE sale_month BETWEEN date_format(:start, 'yyyy-MM') AND date_format(:end, 'yyyy-MM')
      AND date_mutation BETWEEN :start AND :end
      AND surface_reelle_bati BETWEEN :least AND :most
      AND array_contains(:depts, substr(code_postal, 1, 2))
),
inhabitants AS (SELECT code, sum(population) AS n FROM {population} GROUP BY code),
activity AS (
    SELECT dept, type_local, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen FROM sales GROUP BY dept, type_local
)
SELECT dept, type_local, nb_transactions, prix_m2_moyen,
       CAST(1000 * nb_transactions AS DOUBLE) / nullif(n, 0) AS ventes_pour_1000
FROM activity LEFT JOIN inhabitants ON dept = code
"""

#: The same from the raw tables, for 2024, homes of 20 to 150 m² and five departments (DuckDB dialect).
SALES_ACTIVITY_SQL = tx.CLEAN_SALES_SQL + ", inhabitants AS (SELECT code, sum(population) AS n FROM (" + ind.POPULATION_SQL + """) p GROUP BY code)
SELECT dept, type_local, nb, mean, 1000.0 * nb / nullif(n, 0) FROM (
    SELECT substr(code_postal, 1, 2) AS dept, type_local, count(*) AS nb,
           avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS mean
    FROM clean_sales
    WHERE date_mutation BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND surface_reelle_bati BETWEEN 20 AND 150
      AND substr(code_postal, 1, 2) IN ('06', '13', '33', '59', '75')
    GROUP BY 1, 2
) s LEFT JOIN inhabitants ON dept = code
"""


def sales_activity(spark: SparkSession, start: dt.date, end: dt.date, least: float, most: float, depts: list[str]) -> DataFrame:
    """Answer :data:`SALES_ACTIVITY` from the stored tables ``transactions`` and ``population``."""
    return query_stored(spark, SALES_ACTIVITY, [tx.TRANSACTIONS_TABLE, ind.POPULATION_TABLE],
                        {"start": start, "end": end, "least": least, "most": most, "depts": depts})


def run_stored_sales_sql(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed sales and population, then ask for 2024's activity in five large departments."""
    tx.store_transactions(tx.load_transactions(spark, landing_dir))
    write_table(ind.load_population(spark, landing_dir), ind.POPULATION_TABLE)
    return sales_activity(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31), 20, 150, ["06", "13", "33", "59", "75"])


def load_sales_edition(raw: DataFrame) -> DataFrame:
    """Load a corrected edition of the sales file into the stored ``transactions`` and return all stored lines.

    A month in which the edition has a clean line then holds the edition's lines only; the
    files of the other months aren't touched. New ids follow the highest stored one.
    """
    highest = tx.stored_transactions(raw.sparkSession).select(F.max("id")).first()[0]
    lines = tx.clean_transactions(raw)
    return tx.store_transactions(lines.withColumn("id", F.col("id") + F.lit(0 if highest is None else highest + 1)), "replace_partitions")
