"""Dates as written in the sales files: day first, sometimes ISO."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolens.functions.util import as_col, strip_white_space


def parse_day_first(c) -> Column:
    """Day-first ``d/M/yyyy`` or ISO ``yyyy-MM-dd``; surrounding white space is
    ignored and anything else (``31/02/2024``, empty text) gives NULL."""
    text = strip_white_space(c)
    return F.coalesce(F.try_to_date(text, "d/M/yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def month_key(c) -> Column:
    """Year and month of a date as ``yyyy-MM`` text, the partition key of stored sales."""
    return F.date_format(as_col(c), "yyyy-MM")
