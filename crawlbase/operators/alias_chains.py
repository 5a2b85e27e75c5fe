"""Following redirects and canonical pointers to the very end, however long the chains are.

All chains are followed at once by doubling: every URL knows the id it reaches after some steps, and
one join with the same table doubles the steps. A chain of a million aliases thus takes twenty
joins. Chains that run in circles are found by what no longer changes:

* if a round finishes no chain, no unfinished chain has an end. A chain with an end further away
  would pass through an id whose end the round had just reached;
* if a round leaves the set of ids reached from the circular chains as large as it was, these ids
  are the circles themselves;
* if a round lowers no id's smallest id ahead, every id of a circle knows the smallest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlbase.state import CrawlState


def next_ids(state: CrawlState) -> DataFrame:
    """``(id, at)``: the redirect target of every URL that has one, else its canonical.

    A pointer to itself counts as none. Where dirty data repeats an id, the smallest target counts.
    """
    redirects = (state.redirects.filter("source_url_id != destination_url_id")
                 .groupBy(F.col("source_url_id").alias("id")).agg(F.min("destination_url_id").alias("target")))
    canonicals = F.when(F.col("canonical_url_id") != F.col("id"), F.col("canonical_url_id"))
    return (state.urls.filter("id is not null").groupBy("id").agg(F.min(canonicals).alias("canonical"))
            .join(redirects, "id", "left").select("id", F.coalesce("target", "canonical").alias("at")).filter("at is not null"))


def _start(pointers: DataFrame) -> DataFrame:
    """``(id, at, hops, low, moved)``: one step from each id, with the smallest id on the way before ``at``."""
    return pointers.select("id", "at", F.lit(1).cast("long").alias("hops"), F.col("id").alias("low"),
                           F.lit(True).alias("moved")).checkpoint(eager=True)


def _double(steps: DataFrame) -> DataFrame:
    """Every id goes on by as many steps as the id it has reached; ``moved`` tells whether there were any."""
    ahead = steps.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("hops").alias("_hops"), F.col("low").alias("_low"))
    return (steps.join(ahead, "at", "left")
            .select("id", F.coalesce("_at", "at").alias("at"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                    F.least("low", "_low").alias("low"), F.col("_at").isNotNull().alias("moved")).checkpoint(eager=True))


def _follow(steps: DataFrame) -> DataFrame:
    """``steps`` taken to the end of every chain that has one; the others are still ``moved``."""
    unfinished = None
    while True:
        steps = _double(steps)
        left = steps.filter("moved").count()
        if left in (0, unfinished):
            return steps
        unfinished = left


def _circles(steps: DataFrame) -> DataFrame:
    """The ids on circles, from chains that all run into one."""
    reached = steps.select("at").distinct().count()
    while True:
        steps = _double(steps)
        now = steps.select("at").distinct().count()
        if now == reached:
            break
        reached = now
    return steps.select(F.col("at").alias("id")).distinct()


def _smallest(circle: DataFrame) -> DataFrame:
    """``(id, low)``: the smallest id on the circle of each id, from the pointers along the circles."""
    steps, total = _start(circle), None
    while True:
        steps = _double(steps)
        now = steps.agg(F.sum(F.col("low").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return steps.select("id", "low")
        total = now


def alias_chain_ends(state: CrawlState) -> DataFrame:
    """``(url_id, end_id, hops, circular)`` for every URL row.

    ``end_id`` is the last id of the chain and ``hops`` the number of steps to it. If the chain never
    ends, ``end_id`` is the smallest id on the circle it runs into, and ``hops`` counts the steps to
    the first id on the circle.
    """
    pointers = next_ids(state).checkpoint(eager=True)
    followed = _follow(_start(pointers))
    ends = followed.filter("not moved").select("id", F.col("at").alias("end_id"), "hops", F.lit(False).alias("circular"))
    endless = followed.filter("moved").select("id")
    if not endless.isEmpty():
        endless = pointers.join(endless, "id", "left_semi").checkpoint(eager=True)
        circles = _circles(_start(endless)).checkpoint(eager=True)
        low = _smallest(endless.join(circles, "id", "left_semi")).checkpoint(eager=True)
        ways = _follow(_start(endless.join(circles, "id", "left_anti"))).select("id", "at", "hops")
        ways = ways.unionByName(circles.select("id", F.col("id").alias("at"), F.lit(0).cast("long").alias("hops")))
        ends = ends.unionByName(ways.join(low.select(F.col("id").alias("at"), F.col("low").alias("end_id")), "at")
                                .select("id", "end_id", "hops", F.lit(True).alias("circular")))
    return state.urls.select("id").join(ends, "id", "left").select(
        F.col("id").alias("url_id"), F.coalesce("end_id", "id").alias("end_id"), F.coalesce("hops", F.lit(0)).alias("hops"),
        F.coalesce("circular", F.lit(False)).alias("circular"))
