"""Connected components of a large graph, given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .writes import materialize

MAX_ROUNDS = 50


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Alternates two steps until nothing changes. The large-star step hangs every larger
    neighbour of an id on the smallest id around it, the small-star step does so for the
    smaller neighbours. Both only need a minimum per id, so a hub's links are never gathered in
    one place, and the number of rounds grows with the logarithm of the longest chain. Each
    round is cut with a checkpoint in the session's checkpoint folder.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def hang(edges: DataFrame) -> DataFrame:
        """Link every b, and a itself, to the smallest id among a and its b's."""
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = edges.join(lowest, "a")
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b"))

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where(F.col("a") != F.col("b")).distinct())
    state = None
    for _ in range(MAX_ROUNDS):
        large = hang(both_ways(edges)).where(F.col("a") > F.col("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a") \
            .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                      F.struct("a", F.col("low").alias("b")))).alias("e")) \
            .select("e.*").where(F.col("a") > F.col("b"))
        edges = materialize(small.distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"links did not settle in {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
