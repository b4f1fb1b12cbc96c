"""Number parsing for text landed from French statistics and sales files.

Every parser returns NULL for text that is not a number instead of raising
(ANSI casts would fail the whole job on one bad cell); ``strict=True`` turns a
bad value into an error instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolens.functions.util import as_col, remove_white_space

_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _guarded(text: Column, pattern: str, to: str, strict: bool, what: Column) -> Column:
    ok = text.rlike(pattern)
    parsed = F.when(ok, text.try_cast(to))
    if not strict:
        return parsed
    return F.when(
        what.isNull() | (text == "") | ok,
        parsed,
    ).otherwise(F.raise_error(F.concat(F.lit("not a number: "), what)).cast(to))


def parse_decimal(c, strict: bool = False, to: str = "double") -> Column:
    """Remove white space, read a decimal comma as a point, cast to ``to``.

    ``1 234,50`` gives 1234.5; ``s``, ``nd``, empty text and ``NaN`` give NULL.
    """
    raw = as_col(c)
    text = F.translate(remove_white_space(raw), ",", ".")
    return _guarded(text, _DECIMAL, to, strict, raw)


def parse_integer(c, strict: bool = False) -> Column:
    """Remove thousands spaces (any Unicode white space) and cast to a long."""
    raw = as_col(c)
    text = remove_white_space(raw)
    return _guarded(text, _INTEGER, "bigint", strict, raw)


def parse_whole_number(c) -> Column:
    """A whole number as int: ``3`` and ``3.0`` give 3; ``3.5`` and text give NULL."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def scrub_number(c) -> Column:
    """Lenient number from displayed text: comma to point, then keep only digits,
    point and minus; empty gives NULL. ``12,5 %`` gives 12.5, ``8 991 062`` gives
    8991062."""
    text = F.regexp_replace(F.regexp_replace(as_col(c), ",", "."), r"[^0-9.\-]", "")
    return F.when(text.rlike(r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), text.try_cast("double"))


def round_price(c) -> Column:
    """Round to a whole number with ties to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(as_col(c), 0).cast("bigint")


def unit_price(value, area) -> Column:
    """Price per square metre as a double; NULL when either side is NULL or the area is 0."""
    return F.try_divide(as_col(value).cast("double"), as_col(area).cast("double"))
