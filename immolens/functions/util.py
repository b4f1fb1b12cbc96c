"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


# Unicode White_Space code points (the Unicode character database's PropList):
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. French sources use U+00A0 and U+202F as thousands
# separators. Used with translate/trim, which are far cheaper than regexes.
WHITE_SPACE = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [" ", "\x85", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)] + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_white_space(c) -> Column:
    """Trim every Unicode white-space character from both ends."""
    return F.trim(as_col(c), F.lit(WHITE_SPACE))


def remove_white_space(c) -> Column:
    """Delete every Unicode white-space character."""
    return F.translate(as_col(c), WHITE_SPACE, "")
