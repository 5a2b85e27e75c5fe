"""Purging URLs that keep failing, with the rows that depend on them.

A purge deletes URLs together with their page, their rank, every link and
redirect at either end, and sets other URLs' canonical pointers to them to
NULL (the cascade a relational store's foreign keys would apply). Each
dependent table is cut with one anti-join per referencing column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlbase.functions.joins import left_join_optional
from crawlbase.schema import PURGE_THRESHOLD
from crawlbase.sources.tables import written
from crawlbase.state import CrawlState


def cascade_delete(state: CrawlState, ids: DataFrame) -> CrawlState:
    """Remove URLs ``ids`` (column ``id``) and every row that refers to them.

    The next unused id is settled before anything goes, so no purged id is given out again. The
    ids are written once, as every table is cut with them.
    """
    next_id = state.resolve_next_id()
    dead = written(ids.select("id").filter(F.col("id").isNotNull()).distinct(), "deleted")

    def drop(df, col):
        return df.join(dead.withColumnRenamed("id", col), col, "left_anti").select(df.columns)

    links = drop(drop(state.links, "source_url_id"), "destination_url_id")
    redirects = drop(drop(state.redirects, "source_url_id"), "destination_url_id")
    urls = detach_canonical(drop(state.urls, "id"), dead)
    return state.with_tables(urls=urls, links=links, redirects=redirects,
                             pages=drop(state.pages, "url_id"), ranks=drop(state.ranks, "url_id"),
                             next_id=next_id)


def detach_canonical(urls: DataFrame, dead: DataFrame) -> DataFrame:
    """Aliases of deleted URLs survive with a NULL canonical pointer."""
    gone = dead.select(F.col("id").alias("canonical_url_id"), F.lit(True).alias("_gone"))
    cols = urls.columns
    return (left_join_optional(urls, gone, "canonical_url_id", dealt_by="id")
            .withColumn("canonical_url_id",
                        F.when(F.col("_gone"), F.lit(None).cast("long"))
                        .otherwise(F.col("canonical_url_id")))
            .select(cols))


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per reported URL: the counter it ends at and the highest counter reached.

    Reports apply by ``reported_at``, ties by the smaller counter first, so the
    last one is the maximum of ``(reported_at, failed_tries)``. Identical rows
    act as one, which the maximum already ignores. The aggregate combines
    map-side, so a URL reported very often still costs one row per partition.
    """
    return (reports.filter(F.col("url").isNotNull() & F.col("failed_tries").isNotNull())
            .groupBy("url").agg(
                F.max(F.struct("reported_at", "failed_tries")).alias("last"),
                F.max("failed_tries").alias("peak"))
            .select("url", F.col("last.failed_tries").alias("reported_tries"), "peak"))


def purge_failed_urls(state: CrawlState, reports: DataFrame,
                      threshold: int = PURGE_THRESHOLD) -> CrawlState:
    """Apply ``(url, failed_tries, reported_at)`` reports, purging URLs that reach the threshold.

    Reports for URLs that are not stored do nothing. Because the URL is present
    until its first report at or over the threshold, it is deleted exactly when
    some report names it with such a value; a survivor takes its last reported
    value. URLs already over the threshold with no report stay: only an update
    purges.
    """
    updates = latest_reports(reports)
    joined = state.urls.join(updates, "url", "left")
    dead = joined.filter(F.col("peak") >= threshold).select("id")
    urls = joined.withColumn(
        "failed_tries", F.coalesce(F.col("reported_tries"), F.col("failed_tries")).cast("short")
    ).select(state.urls.columns)
    return cascade_delete(state.with_tables(urls=urls), dead)
