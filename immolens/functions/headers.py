"""Column-name handling for raw files whose headers vary between releases.

All of this runs while the plan is built: it looks at ``df.columns`` only and
never at the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.functions.codes import ascii_name


class MissingColumnsError(ValueError):
    """A raw file lacks columns a job needs; the message names them."""


def normalize_name(name: str) -> str:
    """Trim, lower-case, spaces to underscores, accents and other non-ASCII removed.

    `` Valeur foncière `` gives ``valeur_fonciere``.
    """
    return ascii_name(name.strip().lower().replace(" ", "_"))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; two columns that end up
    with the same name are an error rather than a silent overwrite."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail naming every listed column that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def first_present(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first candidate column present in ``df``; fail naming all of them."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnsError(f"missing required columns: none of {', '.join(candidates)}")


def select_required(df: DataFrame, aliases: Mapping[str, Sequence[str] | str]) -> DataFrame:
    """Project and rename: each output name takes the first of its aliases that is
    present. Fails naming the output columns for which no alias exists."""
    picked, missing = [], []
    for out, names in aliases.items():
        names = [names] if isinstance(names, str) else list(names)
        found = next((n for n in names if n in df.columns), None)
        if found is None:
            missing.append(out if names == [out] else f"{out} ({' or '.join(names)})")
        else:
            picked.append(F.col(f"`{found}`").alias(out))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df.select(*picked)


def column_by_fragment(df: DataFrame, fragment: str) -> str:
    """The first column whose lower-cased name contains ``fragment``."""
    for name in df.columns:
        if fragment in name.lower():
            return name
    raise MissingColumnsError(f"no column name contains {fragment!r}")


def select_by_fragment(df: DataFrame, fragments: Mapping[str, str]) -> DataFrame:
    """Project ``{output: fragment}``: each output is the first column whose
    lower-cased name contains the fragment (``dep``, ``reg``)."""
    return df.select(*[F.col(f"`{column_by_fragment(df, frag)}`").alias(out)
                       for out, frag in fragments.items()])
