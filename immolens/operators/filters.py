"""Row filters and simple groupings shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.functions.codes import is_dept_code


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that are not NULL in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def filter_observations(df: DataFrame, measure: str, unit: str, status: str, period: str,
                        value: str = "OBS_VALUE") -> DataFrame:
    """Statistical observations of one measure, unit, confidentiality status and
    period, with a non-empty value; comparisons are exact."""
    return df.where((F.col("FILOSOFI_MEASURE") == measure) & (F.col("UNIT_MEASURE") == unit)
                    & (F.col("CONF_STATUS") == status) & (F.col("TIME_PERIOD") == str(period))
                    & F.col(value).isNotNull() & (F.col(value) != ""))


def filter_valid_codes(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is a department code: two digits, or one or two digits
    then A or B (footers, regions and three-character codes drop out)."""
    return df.where(is_dept_code(col))


def filter_range(df: DataFrame, col: str, lo: float | None = None,
                 hi: float | None = None) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (an omitted bound is open); NULLs drop out."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond &= F.col(col) >= F.lit(lo)
    if hi is not None:
        cond &= F.col(col) <= F.lit(hi)
    return df.where(cond)


def count_by(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per key, in key order (combined map-side); with no key, the total."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(*keys) if keys else counted
