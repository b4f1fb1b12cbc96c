"""Sales: from the raw sales file to clean typed sale lines and department prices.

The ingest is one lazy plan: scan (only the eight needed columns reach the
reader), normalise, parse the date, drop repeated lines, drop lines without a
date, value or postal code, type the rest. Deduplication is the only shuffle;
it aggregates map-side first, so a line repeated many times is collapsed
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import (
    normalize_headers,
    parse_day_first,
    parse_decimal,
    parse_whole_number,
    postal_code,
    require_columns,
    unit_price,
)
from immolens.functions.dates import month_key
from immolens.sources.delimited import scan_delimited, write_csv
from immolens.sources.landing import SALES, read_landed
from immolens.sources.tables import read_table, write_table
from immolens.session import export_path

#: The eight sale-line columns kept from the raw file, in stored order.
SALE_COLUMNS = (
    "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal", "commune",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales",
)

TRANSACTIONS_TABLE = "transactions"
#: How the stored sale lines are partitioned.
MONTHLY = ("sale_month",)
DEPT_SUMMARY_TABLE = "spark_dept_analysis"

# Reference SQL (DuckDB dialect) for the clean sale lines, without the id,
# as a CTE named ``clean_sales`` that the other reference queries build on.
CLEAN_SALES_SQL = r"""
WITH parsed AS (
    SELECT CAST(COALESCE(
               try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'),
               try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')) AS DATE)
               AS date_mutation,
           nature_mutation, valeur_fonciere, code_postal, commune, type_local,
           surface_reelle_bati, nombre_pieces_principales
    FROM mutation_lines
),
distinct_lines AS (SELECT DISTINCT * FROM parsed),
clean_sales AS (
    SELECT date_mutation, nature_mutation,
           TRY_CAST(replace(regexp_replace(valeur_fonciere, '\s', '', 'g'), ',', '.') AS DECIMAL(12,2))
               AS valeur_fonciere,
           CASE WHEN length(regexp_replace(code_postal, '\.0$', '')) >= 5
                THEN regexp_replace(code_postal, '\.0$', '')
                ELSE lpad(regexp_replace(code_postal, '\.0$', ''), 5, '0') END AS code_postal,
           commune, type_local,
           TRY_CAST(replace(regexp_replace(surface_reelle_bati, '\s', '', 'g'), ',', '.') AS DECIMAL(10,2))
               AS surface_reelle_bati,
           CASE WHEN TRY_CAST(nombre_pieces_principales AS DOUBLE)
                     = floor(TRY_CAST(nombre_pieces_principales AS DOUBLE))
                THEN CAST(TRY_CAST(nombre_pieces_principales AS DOUBLE) AS INTEGER) END
               AS nombre_pieces_principales
    FROM distinct_lines
    WHERE date_mutation IS NOT NULL
      AND TRY_CAST(replace(regexp_replace(valeur_fonciere, '\s', '', 'g'), ',', '.') AS DECIMAL(12,2)) IS NOT NULL
      AND code_postal IS NOT NULL
)
"""

# Reference SQL for the department summary.
DEPT_PRICE_SUMMARY_SQL = CLEAN_SALES_SQL + """
SELECT substr(code_postal, 1, 2) AS dept,
       count(*) AS nb_transactions,
       avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS prix_m2_moyen
FROM clean_sales
WHERE surface_reelle_bati > 0
GROUP BY 1
ORDER BY 1
"""


def sale_keys(raw: DataFrame) -> DataFrame:
    """The eight sale columns of a raw sales file: headers normalised (the job
    fails naming any missing column), the date parsed day-first or ISO, the
    other columns still raw text. Two lines are repeats when these agree."""
    df = normalize_headers(raw)
    require_columns(df, SALE_COLUMNS)
    return df.select(parse_day_first("date_mutation").alias("date_mutation"),
                     *[F.col(c) for c in SALE_COLUMNS[1:]])


def typed_sale_lines(keys: DataFrame) -> DataFrame:
    """Drop lines without a date, a value or a postal code, then type them: value
    and area lose white space and read a decimal comma, the postal code regains
    its leading zeros, rooms become a whole number."""
    typed = keys.select(
        F.col("date_mutation"),
        F.col("nature_mutation"),
        parse_decimal("valeur_fonciere", to="decimal(12,2)").alias("valeur_fonciere"),
        postal_code("code_postal").alias("code_postal"),
        F.col("commune"),
        F.col("type_local"),
        parse_decimal("surface_reelle_bati", to="decimal(10,2)").alias("surface_reelle_bati"),
        parse_whole_number("nombre_pieces_principales").alias("nombre_pieces_principales"),
    )
    return typed.where(F.col("date_mutation").isNotNull()
                       & F.col("valeur_fonciere").isNotNull()
                       & F.col("code_postal").isNotNull())


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean, distinct, typed sale lines with a date, a value and a postal code.

    Lines equal in all eight sale columns (:func:`sale_keys`) are kept once,
    then :func:`typed_sale_lines` applies. ``id`` is a distinct 64-bit integer
    per line, the same each time the plan is computed with the same settings.
    """
    lines = typed_sale_lines(sale_keys(raw).dropDuplicates())
    # Sorting each deduplicated partition by its key fixes the row order, so a
    # recomputed partition (a lost executor, a second action) gets the same ids.
    ordered = lines.sortWithinPartitions(*SALE_COLUMNS)
    return ordered.select(F.monotonically_increasing_id().alias("id"), *SALE_COLUMNS)


def with_unit_price(df: DataFrame) -> DataFrame:
    """Keep lines with a positive built area and add ``prix_m2`` (value / area as
    doubles; a NULL value gives a NULL price) and ``dept`` (first two characters
    of the padded postal code)."""
    return (df.where(F.col("surface_reelle_bati") > 0)
            .withColumn("prix_m2", unit_price("valeur_fonciere", "surface_reelle_bati"))
            .withColumn("dept", F.substring("code_postal", 1, 2)))


def dept_price_stats(priced: DataFrame, key: str = "dept") -> DataFrame:
    """Lines and mean price per m² per department, in text order of the code.

    ``nb_transactions`` counts every line, a NULL price included;
    ``prix_m2_moyen`` averages the per-line prices (not total value over
    total area). Partial aggregation keeps the shuffle to one row per
    department per task, whatever the skew between departments.
    """
    return (priced.groupBy(key)
            .agg(F.count(F.lit(1)).alias("nb_transactions"),
                 F.avg("prix_m2").alias("prix_m2_moyen"))
            .orderBy(key))


def load_sale_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean sale lines without ids (lazy), for figures that need none: ids cost a sort of every line."""
    return typed_sale_lines(sale_keys(read_landed(spark, landing_dir, SALES)).dropDuplicates())


def load_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean sale lines straight from the landed raw sales file (lazy)."""
    return clean_transactions(read_landed(spark, landing_dir, SALES))


def store_transactions(transactions: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Store clean sale lines as table ``transactions``, in a folder for each month of sale, and return the
    stored rows. ``mode`` ``replace_partitions`` replaces only the months that occur."""
    return write_table(gathered_by_month(transactions), TRANSACTIONS_TABLE, mode, MONTHLY).drop(*MONTHLY)


def gathered_by_month(transactions: DataFrame) -> DataFrame:
    """Sale lines with ``sale_month``, each month in few partitions of a good size, and a busy month in several.

    The lines are shuffled with the month as a date, which takes less room than text."""
    month = transactions.withColumn("__month", F.trunc("date_mutation", "month"))
    return with_sale_month(month.hint("rebalance", "__month").drop("__month"))


def with_sale_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("sale_month", month_key("date_mutation"))


def stored_transactions(spark: SparkSession) -> DataFrame:
    """The stored sale lines with ``sale_month``; filters on it or on the date of sale skip other months' files."""
    return read_table(spark, TRANSACTIONS_TABLE)


def run_ingest_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the cleaned sale lines as table ``transactions`` (replacing an earlier
    load) and as a headed UTF-8 CSV export; return the stored rows."""
    stored = store_transactions(load_transactions(spark, landing_dir))
    write_csv(stored, export_path(spark, TRANSACTIONS_TABLE))
    return stored


def ingest_sales_file(spark: SparkSession, path: str, sep: str = "|",
                      encoding: str = "UTF-8") -> DataFrame:
    """Ingest the original delimited sales file(s) at ``path`` (pipe-separated by
    default, headers as published, e.g. ``Valeur fonciere``): read every column
    as text, clean with :func:`clean_transactions`, store as table
    ``transactions`` and return the stored rows."""
    raw = scan_delimited(spark, path, sep=sep, encoding=encoding)
    return store_transactions(clean_transactions(raw))


def dept_price_summary(transactions: DataFrame) -> DataFrame:
    """Department summary from clean sale lines."""
    return dept_price_stats(with_unit_price(transactions))


def run_dept_price_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flagship: sales count and mean price per m² per department, stored as
    table ``spark_dept_analysis`` and returned in department order."""
    stored = write_table(dept_price_summary(load_sale_lines(spark, landing_dir)),
                         DEPT_SUMMARY_TABLE)
    return stored.orderBy("dept")
