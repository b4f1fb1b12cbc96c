"""Exact quantiles that scale to groups of any size.

Spark's ``percentile`` aggregate is exact but keeps every distinct value of a
group in one buffer, merged in one task: fine for department indicators,
not for one property type or one department holding a third of all sales.
:func:`exact_quantiles` checks the largest group first and, beyond
``max_group_rows`` values, switches to a distributed rank selection:

1. count rows per (group, value) -- partial aggregation collapses repeats;
2. range-partition by (group, value), so a large group spans many tasks;
3. running counts per (partition, group) give each value's rank inside its
   partition, and a prefix sum over the small per-partition totals turns
   them into ranks inside the group;
4. the ranks at ``floor`` and ``ceil`` of ``p * (n - 1)`` are looked up
   (a join with a tiny target table) and interpolated linearly, exactly as
   ``percentile`` does.

No step holds a whole group in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolens.session import materialize

#: Session option: largest group (non-NULL values) for Spark's in-buffer percentile.
MAX_GROUP_ROWS_CONF = "immolens.quantiles.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 5_000_000


def _max_group_rows(df: DataFrame, override: int | None) -> int:
    if override is not None:
        return override
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def _builtin(df: DataFrame, by: list[str], probs, names) -> DataFrame:
    arr = F.percentile(F.col("__x"), F.array(*[F.lit(float(p)) for p in probs]))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               *[arr.getItem(i).alias(n) for i, n in enumerate(names)])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                    how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond &= F.col(k).eqNullSafe(F.col(f"__r_{k}"))
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _distributed(values: DataFrame, by: list[str], probs, names) -> DataFrame:
    spark = values.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    # Written once: read twice below, and a second run could draw other range borders.
    ranged = materialize(counts.repartitionByRange(parts, *by, "__x")
                         .withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", *by).orderBy("__x").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("__before", F.coalesce(F.sum("__c").over(local), F.lit(0)))
    totals = ranged.groupBy("__pid", *by).agg(F.sum("__c").alias("__t"))
    prior = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(prior), F.lit(0)))
    sizes = totals.groupBy(*by).agg(F.sum("__t").alias("__n"))
    spans = (_join_null_safe(ranked, offsets.select("__pid", *by, "__off"), ["__pid", *by])
             .select(*by, "__x", (F.col("__off") + F.col("__before")).alias("__start"),
                     (F.col("__off") + F.col("__before") + F.col("__c") - 1).alias("__end")))
    targets = sizes.select(*by, F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), (F.lit(float(p)) * (F.col("__n") - 1)).alias("pos"))
        for p, n in zip(probs, names)])).alias("t")).select(
        *by, F.col("t.name").alias("__name"), F.col("t.pos").alias("__pos"))
    ends = targets.select(*by, "__name", "__pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.floor("__pos").alias("k")),
        F.struct(F.lit("hi").alias("side"), F.ceil("__pos").alias("k")))).alias("e"))
    ends = ends.select(*[F.col(b).alias(f"__t_{b}") for b in by], "__name", "__pos",
                       F.col("e.side").alias("__side"), F.col("e.k").alias("__k"))
    cond = (F.col("__start") <= F.col("__k")) & (F.col("__k") <= F.col("__end"))
    for b in by:
        cond &= F.col(b).eqNullSafe(F.col(f"__t_{b}"))
    if not by:
        # Without groups there are exactly two target ranks per quantile.
        ends = F.broadcast(ends)
    hits = spans.join(ends, cond, "inner").select(*by, "__name", "__pos", "__side", "__x")
    per_name = hits.groupBy(*by, "__name", "__pos").agg(
        F.max(F.when(F.col("__side") == "lo", F.col("__x"))).alias("__lo"),
        F.max(F.when(F.col("__side") == "hi", F.col("__x"))).alias("__hi"))
    frac = F.col("__pos") - F.floor("__pos")
    value = F.when(frac == 0, F.col("__lo")).otherwise(
        (1 - frac) * F.col("__lo") + frac * F.col("__hi"))
    wide = per_name.groupBy(*by).agg(*[F.max(F.when(F.col("__name") == n, value)).alias(n)
                                       for n in names])
    return wide


def exact_quantiles(df: DataFrame, value, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), max_group_rows: int | None = None,
                    input_materialized: bool = False) -> DataFrame:
    """Exact linearly interpolated quantiles (position ``p * (n - 1)``) of
    ``value`` per group, NULLs ignored. Returns ``by...``, ``n`` (the group's
    rows, NULL values included) and one column per name; a group whose values
    are all NULL gets NULL quantiles.

    The in-buffer aggregate is used while the largest group has at most
    ``max_group_rows`` values (session option ``immolens.quantiles.maxGroupRows``),
    the distributed rank selection beyond. The narrow input (keys and value)
    is materialised once for the size check and the selection, unless the
    caller says ``df`` already is.
    """
    by = list(by)
    x = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, x.cast("double").alias("__x"))
    if not input_materialized:
        base = materialize(base)
    limit = _max_group_rows(df, max_group_rows)
    largest = base.groupBy(*by).agg(F.count("__x").alias("m")).agg(F.max("m")).first()[0] or 0
    if largest <= limit:
        return _builtin(base, by, probs, names)
    found = _distributed(base.where(F.col("__x").isNotNull()), by, probs, names)
    if not by:
        rows = base.select(F.count(F.lit(1))).scalar()
        return found.select(rows.alias("n"), *names)
    groups = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    found = found.select(*[F.col(b).alias(f"__q_{b}") for b in by], *names)
    cond = F.lit(True)
    for b in by:
        cond &= F.col(b).eqNullSafe(F.col(f"__q_{b}"))
    return groups.join(found, cond, how="left").select(*by, "n", *names)
