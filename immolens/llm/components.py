"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b: long) can reach: node, root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    step keeps the components, and no node's neighbours are gathered in one place:
    minima are aggregated before the shuffle. The number of rounds grows with the
    logarithm of a component's size.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = materialize(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(lowest.select("a", "low")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.countDistinct("a")).first()
        if now == before or now[0] == 0:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
