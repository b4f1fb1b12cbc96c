"""Reference SQL in DuckDB, and comparison of its rows with Spark's."""

from __future__ import annotations

import math
import os


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run reference SQL in DuckDB over the landed tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else "")
                 for x in row)


def assert_same_rows(spark_rows, duck, rel=1e-9, ordered=False):
    """Compare rows as multisets (or in order), doubles to a relative tolerance."""
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    exp = [tuple(_norm(v) for v in r) for r in duck]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
