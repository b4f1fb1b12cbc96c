"""Area codes and name keys.

French area codes are text: ``01`` and ``1`` must meet, Corsica uses ``2A``
and ``2B``, overseas departments have three characters (``971``). These
expressions normalise codes without ever shortening them.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolens.functions.util import as_col


def pad_code(c, width: int) -> Column:
    """Left-pad with zeros to ``width``; a longer code is kept whole (``971`` stays)."""
    col = as_col(c)
    return F.lpad(col, F.greatest(F.length(col), F.lit(width)), "0")


def strip_float_suffix(c) -> Column:
    """Remove a trailing ``.0`` left by a numeric round trip (``1000.0`` gives ``1000``)."""
    return F.regexp_replace(as_col(c), r"\.0$", "")


def postal_code(c) -> Column:
    """Postal code as five characters: trailing ``.0`` removed, zeros restored."""
    return pad_code(strip_float_suffix(c), 5)


def dept_from_prefix(c) -> Column:
    """Department as the first two characters of a padded postal code.

    ``1000.0`` gives ``01``; Corsica gives ``20`` and overseas ``97``.
    """
    return F.substring(postal_code(c), 1, 2)


def dept_from_commune(c) -> Column:
    """Department of a commune code.

    The code is padded to 5. Codes starting ``97`` or ``98`` give three
    characters; codes starting ``20`` give ``2A`` when the third character is a
    digit below 2 and ``2B`` otherwise; any other code gives two characters.
    """
    code = pad_code(c, 5)
    third = F.substring(code, 3, 1)
    return (
        F.when(code.startswith("97") | code.startswith("98"), F.substring(code, 1, 3))
        .when(code.startswith("20"),
              F.when(third.rlike("^[01]$"), F.lit("2A")).otherwise(F.lit("2B")))
        .otherwise(F.substring(code, 1, 2))
    )


def is_dept_code(c) -> Column:
    """Two digits, or one or two digits followed by A or B (``01``, ``2A``)."""
    return as_col(c).rlike(r"^([0-9]{2}|[0-9]{1,2}[AB])$")


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Accented Latin letters and their unaccented base letter.

    Built from Unicode's compatibility decomposition (NFKD) over the Latin
    blocks, so the map follows the standard rather than a hand-made list.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFKD", ch) if ord(x) < 128)
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c) -> Column:
    """Replace accented Latin letters by their base letter (``Île`` gives ``Ile``)."""
    src, dst = _accent_map()
    return F.translate(as_col(c), src, dst)


def slug(c) -> Column:
    """Name key: accents removed, lower-cased, only letters a-z kept.

    ``Île-de-France`` gives ``iledefrance``; digits and punctuation go too.
    """
    return F.regexp_replace(F.lower(strip_accents(c)), "[^a-z]", "")


def ascii_name(name: str) -> str:
    """NFKD-decompose a column name and drop what is not ASCII."""
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
