"""PageRank over the resolved link graph, in its node-dropping form.

Every run starts cold at ``1/N`` for each of the ``N`` URLs (aliases and
never-crawled URLs count). A step keeps only the destinations of edges whose
source is in the current vector, with rank ``(1-d)/N + d * sum(rank/out)``,
and the result replaces the vector, so URLs that no walk of the current length
reaches drop out. Dangling mass is not redistributed and nothing is normalised.
The delta is the L1 distance over ids present in both vectors; it is NULL when
none is shared, and NULL stops the loop. The step at which the loop stops
decides which URLs have rows, so a fixed number of steps is not equivalent.

Each step is one shuffle of per-destination partial sums (a popular
destination is absorbed by map-side partial aggregation) plus, when the rank
vector's partitioning differs from the edges', a shuffle of the vector. The
edges, with each source's ``1/out`` weight already joined on, are computed once
and hash-partitioned by source; each new vector is checkpointed to the shared
checkpoint folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import List, Optional, Tuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from crawlbase.functions.rules import significant
from crawlbase.operators.graph import outgoing_links, resolved_links
from crawlbase.session import checkpoint_root
from crawlbase.state import CrawlState

DAMPING = 0.85
EPSILON = 0.0001
MAX_ITERATIONS = 100


@dataclass
class PageRankRun:
    """The final vector and how the run went.

    ``delta`` is 1.0 when no step ran and ``None`` when the last step shared no
    id with the vector before it. ``trace`` holds one
    ``(iteration, delta, ranked, rank_sum)`` tuple per step taken.
    """

    ranks: DataFrame
    n_urls: int
    iterations: int
    delta: Optional[float]
    trace: List[Tuple[int, Optional[float], int, Optional[float]]]


# A source with more resolved edges than this is spread over ``SALTS`` tasks.
HOT_DEGREE = 100_000
SALTS = 32


def weighted_edges(state: CrawlState) -> DataFrame:
    """``(src, dst, weight, outbound)``: resolved edges with ``weight = 1/out(source)``."""
    resolved = resolved_links(state)
    return (resolved.join(outgoing_links(resolved), "source_url_id")
            .select(F.col("source_url_id").alias("src"), F.col("destination_url_id").alias("dst"),
                    (F.lit(1.0) / F.col("outbound_count")).alias("weight"),
                    F.col("outbound_count").alias("outbound")))


def split_hot(edges: DataFrame, hot_degree: int = HOT_DEGREE, salts: int = SALTS) -> tuple:
    """``(ordinary, hot)``: the edges of ordinary sources, and those of sources with very many.

    Hot edges get a ``salt`` from their destination, which spreads one source over ``salts``
    partitions. Many aliases folded into one canonical URL can make such a source.
    """
    salt = F.pmod(F.xxhash64("dst"), F.lit(salts)).cast("int")
    return (edges.filter(F.col("outbound") <= hot_degree).drop("outbound"),
            edges.filter(F.col("outbound") > hot_degree).drop("outbound").withColumn("salt", salt))


def pagerank_init(urls: DataFrame, n: int) -> DataFrame:
    """Every URL at ``1/N``; ``N`` counts all URLs, aliases and uncrawled ones included."""
    return urls.select(F.col("id").alias("url_id"), F.lit(1.0 / n).alias("rank"))


def pagerank_step(ranks: DataFrame, edges: DataFrame, n: int, d: float,
                  hot: Optional[DataFrame] = None, salts: int = SALTS) -> DataFrame:
    """One node-dropping step: rank of every destination reached from ``ranks``.

    Ordinary edges join by source alone, as they are partitioned. The ranks of ``hot`` sources
    are replicated once per salt.
    """
    def parts(joined: DataFrame) -> DataFrame:
        return (joined.groupBy(F.col("dst").alias("url_id"))
                .agg(F.sum(F.col("rank") * F.col("weight")).alias("s")))

    sums = parts(ranks.join(edges, ranks.url_id == edges.src))
    if hot is not None:
        sources = hot.select(F.col("src").alias("url_id")).distinct()
        spread = (ranks.join(sources, "url_id", "left_semi")
                  .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
        found = parts(spread.join(hot, (spread.url_id == hot.src) & (spread.salt == hot.salt)))
        sums = sums.unionByName(found).groupBy("url_id").agg(F.sum("s").alias("s"))
    return sums.select("url_id", (F.lit((1.0 - d) / n) + F.lit(d) * F.col("s")).alias("rank"))


def pagerank_delta(new: DataFrame, old: DataFrame) -> Optional[float]:
    """L1 distance over the ids present in both vectors; ``None`` when none is shared."""
    return step_statistics(new, old)[0]


def step_statistics(new: DataFrame, old: DataFrame) -> Tuple[Optional[float], int, Optional[float]]:
    """``(delta, ranked, rank_sum)`` of ``new`` against ``old``, in one job."""
    joined = (new.select("url_id", F.col("rank").alias("r_new"))
              .join(old.select("url_id", F.col("rank").alias("r_old")), "url_id", "full_outer"))
    row = joined.agg(
        F.sum(F.abs(F.col("r_new") - F.col("r_old"))).alias("delta"),
        F.count("r_new").alias("ranked"),
        F.sum("r_new").alias("rank_sum"),
    ).first()
    return row["delta"], int(row["ranked"]), row["rank_sum"]


def pagerank(state: CrawlState, d: float = DAMPING, epsilon: float = EPSILON,
             max_iterations: int = MAX_ITERATIONS, checkpoint_every: int = 4,
             hot_degree: int = HOT_DEGREE) -> PageRankRun:
    """Run PageRank to convergence, the iteration cap, or an empty step.

    Each step is one job: the new vector is cached and the statistics that
    decide whether to go on (delta, size, sum) are computed from it, which also
    fills the cache. Every ``checkpoint_every`` steps the vector is written to
    the shared checkpoint folder, so lineage (and recomputation after a lost
    executor) never spans more than that many steps.
    """
    spark: SparkSession = state.urls.sparkSession
    checkpoint_root(spark)
    n = state.urls.count()
    empty = spark.createDataFrame([], "url_id long, rank double")
    if n == 0:
        return PageRankRun(empty, 0, 0, 1.0, [])
    # Written once to the shared folder (cutting the resolution's lineage), then
    # hash-partitioned by source and cached: a cached table keeps its
    # partitioning, so no step shuffles the edges again; only the rank vector
    # and the per-destination partial sums move.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges, hot = split_hot(weighted_edges(state).checkpoint(eager=True), hot_degree)
    edges = edges.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    edges.count()
    hot = hot.repartition(parts, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    hot_edges = hot if hot.count() else None
    current = pagerank_init(state.urls, n).checkpoint(eager=True)
    delta: Optional[float] = 1.0
    iterations = 0
    trace = []
    cached = []
    while delta is not None and delta >= epsilon and iterations < max_iterations:
        new = pagerank_step(current, edges, n, d, hot_edges)
        if (iterations + 1) % checkpoint_every == 0:
            new = new.checkpoint(eager=True)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(new)
        delta, ranked, rank_sum = step_statistics(new, current)
        iterations += 1
        trace.append((iterations, delta, ranked, rank_sum))
        current = new
        if (iterations % checkpoint_every) == 0:
            for df in cached:
                df.unpersist()
            cached = []
    final = current.checkpoint(eager=True) if cached else current
    for df in cached:
        df.unpersist()
    edges.unpersist()
    hot.unpersist()
    return PageRankRun(final, n, iterations, delta, trace)


def trace_frame(spark: SparkSession, run: PageRankRun) -> DataFrame:
    """The run's step-by-step trace as a DataFrame (at most ``max_iterations`` rows)."""
    rows = [Row(iteration=i, delta=dl, ranked=rk, rank_sum=rs) for i, dl, rk, rs in run.trace]
    return spark.createDataFrame(rows, "iteration int, delta double, ranked long, rank_sum double")


def run_statistics(spark: SparkSession, run: PageRankRun) -> DataFrame:
    """One row summarising the run: size, steps, delta, vector size, sum and top URL."""
    top = run.ranks.orderBy(F.desc(rank_key()), F.asc("url_id")).limit(1).collect()
    if run.trace:
        ranked, rank_sum = run.trace[-1][2], run.trace[-1][3]
    else:
        agg = run.ranks.agg(F.count("*"), F.sum("rank")).first()
        ranked, rank_sum = int(agg[0]), agg[1]
    row = Row(n_urls=run.n_urls, iterations=run.iterations, delta=run.delta, ranked=ranked,
              rank_sum=rank_sum, top_url_id=top[0]["url_id"] if top else None,
              top_rank=top[0]["rank"] if top else None)
    return spark.createDataFrame(
        [row], "n_urls long, iterations int, delta double, ranked long, rank_sum double, "
               "top_url_id long, top_rank double")


def rank_key():
    """Rank for ordering, without the differences that the order of summation makes."""
    return significant(F.col("rank"))


def top_ranked(ranks: DataFrame, urls: DataFrame, k: int = 10,
               min_rank: Optional[float] = None) -> DataFrame:
    """The ``k`` best ranks (ties by smaller id) with their URL, position 1 first.

    The top-k is taken per partition first and merged (TakeOrderedAndProject),
    so only ``k`` rows per partition move; that bounded result is broadcast to
    look up URL strings.
    """
    r = ranks if min_rank is None else ranks.filter(F.col("rank") >= F.lit(min_rank))
    best = r.orderBy(F.desc(rank_key()), F.asc("url_id")).limit(k)
    w = Window.orderBy(F.desc(rank_key()), F.asc("url_id"))
    best = best.withColumn("position", F.row_number().over(w).cast("int"))
    names = urls.select(F.col("id").alias("url_id"), "url")
    found = names.join(F.broadcast(best.select("url_id")), "url_id", "left_semi")
    return best.join(found, "url_id", "left").select("position", "url_id", "url", "rank")
