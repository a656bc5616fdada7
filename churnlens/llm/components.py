"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Links per id
    are pre-aggregated to a minimum before the shuffle, the number of links never
    grows, and chains shorten geometrically.  Null ends and self-links are ignored.
    """
    checkpoint_root(links.sparkSession)

    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = edges.join(least, "a")
        if larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                least.select("a", F.col("low").alias("b")))
        return moved.filter("a != b")

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = to_smallest(to_smallest(edges, larger=True), larger=False).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots.select("id", F.col("id").alias("root")))
