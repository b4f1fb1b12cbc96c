"""Data-quality checks returning ``(table_name, check_name, observed, passed)`` rows.

Each table is scanned once for its row count and NULL counts (one
aggregation); key uniqueness is one more aggregation over the key. The
result is a handful of rows, assembled with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, check_name string, observed bigint, passed boolean"


def _row(df: DataFrame, table: str, check: str, observed, passed) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     observed.cast("bigint").alias("observed"), passed.alias("passed"))


def _rows(stats: DataFrame, table: str, checks: list[tuple[str, object, object]]) -> DataFrame:
    """One report row per ``(check, observed, passed)`` from a one-row frame, in a
    single pass over it."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                        observed.cast("bigint").alias("observed"), passed.alias("passed"))
               for check, observed, passed in checks]
    return stats.select(F.inline(F.array(*structs)))


def table_checks(df: DataFrame, table: str, null_columns: Sequence[str],
                 min_rows: int | None = None, not_empty: bool = True) -> DataFrame:
    """not_empty, min_rows and no_nulls (NULL cells over ``null_columns``) of one table."""
    nulls = [F.count_if(F.col(c).isNull()) for c in null_columns]
    total_nulls = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    stats = df.agg(F.count(F.lit(1)).alias("n"), total_nulls.alias("nulls"))
    checks = []
    if not_empty:
        checks.append(("not_empty", F.col("n"), F.col("n") > 0))
    if min_rows is not None:
        checks.append(("min_rows", F.col("n"), F.col("n") >= min_rows))
    checks.append(("no_nulls", F.col("nulls"), F.col("nulls") == 0))
    return _rows(stats, table, checks)


def unique_key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """unique_key: the number of key values that occur more than once."""
    dup = (df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
           .agg(F.count_if(F.col("c") > 1).alias("d")))
    return _row(dup, table, "unique_key", F.col("d"), F.col("d") == 0)


def indicator_table_checks(df: DataFrame, table: str, min_rows: int = 95,
                           key: str | None = None, exclude: Sequence[str] = ("code",)) -> DataFrame:
    """not_empty, min_rows, no_nulls outside ``exclude``, and unique_key on ``key``."""
    columns = [c for c in df.columns if c not in exclude]
    if key:
        return keyed_table_checks(df, table, columns, key, min_rows)
    return table_checks(df, table, columns, min_rows)


def keyed_table_checks(df: DataFrame, table: str, null_columns: Sequence[str], key: str,
                       min_rows: int | None = None) -> DataFrame:
    """not_empty, optional min_rows, no_nulls and unique_key in one pass.

    Rows are grouped by ``key`` once, carrying their NULL-cell counts, so the
    size, missing-value and uniqueness figures come from one scan of the table
    and one shuffle of small ``(key, rows, nulls)`` tuples.
    """
    nulls = [F.when(F.col(c).isNull(), 1).otherwise(0) for c in null_columns]
    cell_nulls = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"), F.sum(cell_nulls).alias("z"))
    stats = per_key.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
                        F.coalesce(F.sum("z"), F.lit(0)).alias("nulls"),
                        F.count_if(F.col("c") > 1).alias("dup"))
    checks = [("not_empty", F.col("n"), F.col("n") > 0)]
    if min_rows is not None:
        checks.append(("min_rows", F.col("n"), F.col("n") >= min_rows))
    checks.append(("no_nulls", F.col("nulls"), F.col("nulls") == 0))
    checks.append(("unique_key", F.col("dup"), F.col("dup") == 0))
    return _rows(stats, table, checks)
