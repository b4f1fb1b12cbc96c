"""Sales lines that the ingest leaves out, each with its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.functions import normalize_headers, parse_day_first, parse_decimal, postal_code, require_columns
from immolens.plans.transactions import SALE_COLUMNS
from immolens.sources.landing import SALES, read_landed
from immolens.sources.tables import write_table

REJECTED_TABLE = "rejected_sale_lines"
#: Copies of one line that a single task writes out at a time.
COPIES_AT_ONCE = 100_000


def rejected_sale_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that :func:`immolens.plans.transactions.clean_transactions` doesn't carry over.

    ``motifs`` names the columns without a usable value, or says ``repetition`` for the further
    copies of a line that is kept. Of lines that differ only in how they write the date, the first
    in binary text order is the one kept. Copies are counted before they are shuffled, so a line
    that makes up much of the file is one row on the way.
    """
    lines = normalize_headers(raw)
    require_columns(lines, SALE_COLUMNS)
    unusable = {"date_mutation": parse_day_first("date_mutation"), "valeur_fonciere": parse_decimal("valeur_fonciere", to="decimal(12,2)"),
                "code_postal": postal_code("code_postal")}
    lines = lines.select(*SALE_COLUMNS, unusable["date_mutation"].alias("__day"), F.array_compact(F.array(
        *(F.when(value.isNull(), F.lit(name)) for name, value in unusable.items()))).alias("motifs"))
    faulty = lines.where(F.size("motifs") > 0).select(*SALE_COLUMNS, "motifs")
    counted = lines.where(F.size("motifs") == 0).groupBy("__day", *SALE_COLUMNS).agg(F.count("*").alias("__n"))
    spelling = F.row_number().over(Window.partitionBy("__day", *SALE_COLUMNS[1:]).orderBy("date_mutation"))
    further = counted.withColumn("__n", F.col("__n") - (spelling == 1).cast("int")).where("__n > 0")
    blocks = further.withColumn("__block", F.explode(F.sequence(F.lit(0), F.col("__n") - 1, F.lit(COPIES_AT_ONCE)))).repartition("__block", *SALE_COLUMNS)
    copies = blocks.withColumn("__copy", F.explode(F.sequence("__block", F.least(F.col("__n"), F.col("__block") + COPIES_AT_ONCE) - 1)))
    return faulty.unionByName(copies.select(*SALE_COLUMNS, F.array(F.lit("repetition")).alias("motifs")))


def run_rejected_sale_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Put the lines that the ingest leaves out into table ``rejected_sale_lines``, in place of earlier ones."""
    return write_table(rejected_sale_lines(read_landed(spark, landing_dir, SALES)), REJECTED_TABLE)


# Rejected lines with their reasons (DuckDB dialect).
REJECTED_SALE_LINES_SQL = r"""
WITH lines AS (
    SELECT date_mutation, nature_mutation, valeur_fonciere, code_postal, commune, type_local,
           surface_reelle_bati, nombre_pieces_principales,
           CAST(COALESCE(try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'),
                         try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')) AS DATE) AS jour,
           TRY_CAST(replace(regexp_replace(valeur_fonciere, '\s', '', 'g'), ',', '.') AS DECIMAL(12,2)) AS valeur
    FROM mutation_lines
),
judged AS (
    SELECT *, list_filter([CASE WHEN jour IS NULL THEN 'date_mutation' END,
                           CASE WHEN valeur IS NULL THEN 'valeur_fonciere' END,
                           CASE WHEN code_postal IS NULL THEN 'code_postal' END], lambda x: x IS NOT NULL) AS motifs,
           row_number() OVER (PARTITION BY jour, nature_mutation, valeur_fonciere, code_postal, commune, type_local,
               surface_reelle_bati, nombre_pieces_principales ORDER BY date_mutation) AS copy
    FROM lines
)
SELECT date_mutation, nature_mutation, valeur_fonciere, code_postal, commune, type_local, surface_reelle_bati,
       nombre_pieces_principales, CASE WHEN len(motifs) > 0 THEN motifs ELSE ['repetition'] END AS motifs
FROM judged WHERE len(motifs) > 0 OR copy > 1
"""
