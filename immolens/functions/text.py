"""Text clean-up for reviews, listings and load stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolens.functions.util import as_col, remove_white_space, strip_white_space


def trim_all(c) -> Column:
    """Trim every kind of Unicode white space (tabs and no-break spaces too)."""
    return strip_white_space(c)


def merge_text(first, second) -> Column:
    """Join two text parts: NULL counts as empty, each part is trimmed, the two
    are joined by one space and the result is trimmed again."""
    a = trim_all(F.coalesce(as_col(first), F.lit("")))
    b = trim_all(F.coalesce(as_col(second), F.lit("")))
    return trim_all(F.concat_ws(" ", a, b))


def clean_price_text(c) -> Column:
    """Advert price text without the euro sign and without any white space."""
    return remove_white_space(F.translate(as_col(c), "€", ""))


def clean_area_text(c) -> Column:
    """Advert area text without ``m²``, trimmed."""
    return trim_all(F.regexp_replace(as_col(c), "m²", ""))


def stamp_ingestion(df: DataFrame, at: datetime | None = None,
                    name: str = "ingested_at") -> DataFrame:
    """Add one load time, the same on every row (the query start time by default)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, stamp)
