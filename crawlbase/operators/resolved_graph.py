"""The resolved link graph, kept up to date by the edges that a change of the state affects.

Several links can resolve to one edge, so the stored graph counts the links behind each edge. It is
a folder of layers, one per update, which hold by how much the counts changed; an edge exists while
its counts add up to more than 0. A change affects a link that was added or removed, and any link
one of whose ends now resolves to another URL because a redirect or canonical pointer changed. Only
affected links are resolved again, and only their edges are looked up in the stored graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from crawlbase.operators.graph import resolution_map
from crawlbase.sources.tables import read_table
from crawlbase.state import CrawlState

ENDS = ["source_url_id", "destination_url_id"]
EDGES = T.StructType([*[T.StructField(end, T.LongType()) for end in ENDS],
                      T.StructField("n", T.LongType()), T.StructField("layer", T.LongType())])


def _edge_counts(links: DataFrame, ids: DataFrame, version: str) -> DataFrame:
    """``ENDS`` and ``n`` of the edges that ``links`` (``ENDS`` and their number ``n``) resolve to.

    ``ids`` holds what each id counts as, in columns ``source_<version>`` and ``destination_<version>``;
    other ids count as themselves.
    """
    for end in ("source", "destination"):
        own = ids.select(F.col("url_id").alias(f"{end}_url_id"), F.col(f"{end}_{version}").alias(f"_{end}"))
        links = links.join(own, f"{end}_url_id", "left")
    return (links.select(F.coalesce("_source", "source_url_id").alias("source_url_id"),
                         F.coalesce("_destination", "destination_url_id").alias("destination_url_id"), "n")
            .groupBy(*ENDS).agg(F.sum("n").alias("n")))


def _resolutions(state: CrawlState, version: str) -> DataFrame:
    return resolution_map(state.urls, state.redirects).select(
        "url_id", F.col("as_source_id").alias(f"source_{version}"), F.col("as_destination_id").alias(f"destination_{version}"))


def edge_changes(before: CrawlState, after: CrawlState) -> DataFrame:
    """``ENDS`` and ``n``: by how much the number of links behind each resolved edge changes."""
    ids = _resolutions(before, "old").join(_resolutions(after, "new"), "url_id", "full_outer")
    # An id that a state doesn't know counts there as itself.
    ids = ids.select("url_id", *[F.coalesce(name, "url_id").alias(name) for name in ids.columns[1:]]).checkpoint(eager=True)
    links = (before.links.select(*ENDS, F.lit(1).alias("old"), F.lit(0).alias("new"))
             .unionByName(after.links.select(*ENDS, F.lit(0).alias("old"), F.lit(1).alias("new")))
             .groupBy(*ENDS).agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    affected = F.col("old") != F.col("new")
    for end in ("source", "destination"):
        moved = (ids.filter(F.col(f"{end}_old") != F.col(f"{end}_new"))
                 .select(F.col("url_id").alias(f"{end}_url_id"), F.lit(True).alias(f"_{end}_moved")))
        links = links.join(moved, f"{end}_url_id", "left")
        affected = affected | F.col(f"_{end}_moved").isNotNull()
    links = links.filter(affected).select(*ENDS, "old", "new").checkpoint(eager=True)
    gone = _edge_counts(links.select(*ENDS, (-F.col("old")).alias("n")), ids, "old")
    come = _edge_counts(links.select(*ENDS, F.col("new").alias("n")), ids, "new")
    return gone.unionByName(come).groupBy(*ENDS).agg(F.sum("n").alias("n")).filter("n != 0")


class ResolvedGraph:
    """The graph stored in ``folder``, a folder of its own that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _layers(self, last: int) -> DataFrame:
        return read_table(self.spark, self.folder, EDGES).filter(F.col("layer") <= last)

    def _write(self, counts: DataFrame, layer: int) -> None:
        counts.write.mode("overwrite").parquet(f"{self.folder}/layer={layer}")

    def create(self, state: CrawlState) -> None:
        """Store the resolved graph of ``state`` as layer 0."""
        links = state.links.select(*ENDS, F.lit(1).alias("n"))
        self._write(_edge_counts(links, _resolutions(state, "new"), "new"), 0)

    def update(self, before: CrawlState, after: CrawlState, layer: int) -> None:
        """Store what changes from ``before``, the state of the layers so far, to ``after``.

        ``layer`` is the next number; an update that failed is repeated with the same one.
        """
        self._write(edge_changes(before, after), layer)

    def edges(self, last: int) -> DataFrame:
        """The distinct resolved edges after layer ``last``."""
        return self._layers(last).groupBy(*ENDS).agg(F.sum("n").alias("n")).filter("n > 0").select(*ENDS)

    def changes(self, layer: int) -> DataFrame:
        """``ENDS`` and ``change``: the edges that a layer ``added`` or ``removed``."""
        changed = self._layers(layer).filter(F.col("layer") == layer).select(*ENDS)
        counts = (self._layers(layer).join(changed, ENDS, "left_semi").groupBy(*ENDS)
                  .agg(F.sum("n").alias("new"), F.sum(F.when(F.col("layer") < layer, F.col("n")).otherwise(0)).alias("old")))
        return (counts.filter((F.col("old") > 0) != (F.col("new") > 0))
                .select(*ENDS, F.when(F.col("new") > 0, "added").otherwise("removed").alias("change")))


def named_changes(changes: DataFrame, old_urls: DataFrame, new_urls: DataFrame) -> DataFrame:
    """``changes`` with each end as its URL, or as its id where the URL table lacks it.

    An edge is the same if its ends have the same URLs, so one between URLs that were deleted and
    came back under new ids has not changed.
    """
    def named(rows: DataFrame, urls: DataFrame) -> DataFrame:
        for end in ("source", "destination"):
            names = urls.select(F.col("id").alias(f"{end}_url_id"), F.col("url").alias(f"{end}_url"))
            rows = (rows.join(names, f"{end}_url_id", "left")
                    .withColumn(f"{end}_missing_id", F.when(F.col(f"{end}_url").isNull(), F.col(f"{end}_url_id"))))
        return rows

    key = ["source_url", "source_missing_id", "destination_url", "destination_missing_id"]
    both = (named(changes.filter("change = 'removed'"), old_urls).withColumn("sign", F.lit(-1))
            .unionByName(named(changes.filter("change = 'added'"), new_urls).withColumn("sign", F.lit(1))))
    return (both.groupBy(*key).agg(F.sum("sign").alias("sign")).filter("sign != 0")
            .select(*key, F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change")))
