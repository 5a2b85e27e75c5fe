"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kept(links: DataFrame) -> DataFrame:
    """Computed once and written to the shared checkpoint folder, so no later step repeats it."""
    return links.checkpoint()


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links, to see whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest reachable id.

    Alternates two steps until nothing changes. Each node hands its larger neighbours, then its
    smaller ones, to the smallest id it knows. The number of links never grows, a node of any
    degree is handled by sums over rows, and the number of rounds grows with the logarithm of
    the longest path. Links with a null end, and from an id to itself, connect nothing.
    """
    ends = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
    current = _kept(links.where("a <> b").select(*ends).distinct())
    state = _state(current)
    while True:
        both = current.union(current.select(F.col("high").alias("low"), F.col("low").alias("high")))
        both = both.toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        down = larger.toDF("other", "node")
        lowest = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = (down.join(lowest, "node")
                 .select(F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("other").alias("high")),
                                           F.struct(F.col("least").alias("low"), F.col("node").alias("high")))).alias("link"))
                 .select("link.*").where("low <> high").distinct())
        current = _kept(moved)
        following = _state(current)
        if following == state:
            break
        state = following
    return (current.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .union(current.select("low", "low").distinct()))
