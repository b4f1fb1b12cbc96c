"""Key joins between facts, indicators and dimensions.

No broadcast hint is placed on a side whose size is not bounded by
construction: the planner broadcasts a small scanned table from its file size,
and adaptive execution converts a join to a broadcast when the runtime size
of a side falls under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
Beyond that threshold the join stays a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.functions.codes import slug


def attach_region(df: DataFrame, mapping: DataFrame, key: str = "dept",
                  map_key: str = "code_dep", region: str = "code_region") -> DataFrame:
    """Add the region of each row's department; rows whose department has no
    region are dropped (an inner join on a mapping without NULL regions)."""
    m = mapping.where(F.col(region).isNotNull()).select(
        F.col(map_key).alias("__map_key"), F.col(region))
    return df.join(m, df[key] == m["__map_key"], "inner").drop("__map_key")


def merge_left(base: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Widen ``base`` with the other frames' columns; the base decides which keys exist."""
    return reduce(lambda acc, o: acc.join(o, on=key, how="left"), others, base)


def merge_outer(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer merge: every key found in any frame, missing values NULL."""
    return reduce(lambda acc, o: acc.join(o, on=key, how="full"), frames[1:], frames[0])


def merge_inner(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Keys present in every frame."""
    return reduce(lambda acc, o: acc.join(o, on=key, how="inner"), frames[1:], frames[0])


def join_on_label(df: DataFrame, lookup: DataFrame, label: str, lookup_label: str,
                  how: str = "left") -> DataFrame:
    """Join on names compared by :func:`slug` (accents, case and punctuation ignored)."""
    left = df.withColumn("__slug", slug(label))
    right = lookup.withColumn("__slug", slug(lookup_label)).drop(lookup_label)
    return left.join(right, on="__slug", how=how).drop("__slug")


def attach_to_geometry(shapes: DataFrame, metrics: DataFrame, key: str = "code") -> DataFrame:
    """Keep every shape; metric columns are NULL where the shape's code has none."""
    return shapes.join(metrics, on=key, how="left")
