"""The ingest of one batch as separate steps, in the order a relational store runs them.

Each step takes the state and one deduplicated batch (``dedupe_batch``) and
returns the next state; ``now`` is the batch's clock value. Applying them in
order gives the same tables (compared by URL) as the fused
``crawlbase.operators.ingest``, which merges many batches at once and is what
production jobs use. New ids differ between the two: each step numbers its own
new URLs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from crawlbase.functions.ids import number_new_urls
from crawlbase.functions.rules import redirect_type_int
from crawlbase.operators.batches import PAGE_FIELDS, with_reason
from crawlbase.state import CrawlState


class BatchRefused(ValueError):
    """The batch holds an invalid record; nothing was applied."""


def dedupe_batch(rows: DataFrame) -> DataFrame:
    """One whole record per url: the lowest ``batch_pos``, redirect type as an integer."""
    w = Window.partitionBy("url").orderBy("batch_pos")
    return (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
            .withColumn("redirect_type", redirect_type_int(F.col("redirect_type").cast("string"))))


def _ids(state: CrawlState) -> DataFrame:
    return state.urls.select("url", "id")


def assign_url_ids(state: CrawlState, urls: DataFrame, now: dt.datetime) -> CrawlState:
    """Register the unseen URLs of ``urls`` (column ``url``) with new ids and column defaults."""
    start = state.resolve_next_id()
    unseen = (urls.select("url").filter(F.col("url").isNotNull()).distinct()
              .join(state.urls.select("url"), "url", "left_anti")
              .select("url", F.lit(now).cast("timestamp_ntz").alias("first_at"),
                      F.lit(0).cast("long").alias("first_batch"))).checkpoint(eager=True)
    new = number_new_urls(unseen, start).select(
        "id", "url", F.lit(0).cast("short").alias("failed_tries"),
        F.lit(None).cast("timestamp_ntz").alias("last_crawled_at"), F.lit(False).alias("queued"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("long").alias("canonical_url_id")).checkpoint(eager=True)
    return state.with_tables(urls=state.urls.unionByName(new), next_id=start + new.count())


def _mark(state: CrawlState, urls: DataFrame, now: dt.datetime) -> CrawlState:
    hit = urls.select("url").filter(F.col("url").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    u = state.urls.join(hit, "url", "left")
    on = F.coalesce(F.col("_hit"), F.lit(False))
    return state.with_tables(urls=u.select(
        "id", "url",
        F.when(on, F.lit(0).cast("short")).otherwise(F.col("failed_tries")).alias("failed_tries"),
        F.when(on, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("last_crawled_at"))
        .alias("last_crawled_at"),
        F.when(on, F.lit(False)).otherwise(F.col("queued")).alias("queued"),
        "created_at", "canonical_url_id"))


def upsert_crawled_urls(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Insert fetched URLs; new or known, reset their counter and queue flag and stamp the crawl."""
    return _mark(assign_url_ids(state, batch.select("url"), now), batch.select("url"), now)


def register_old_urls(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Insert the non-NULL ``old_url`` values that are unknown."""
    return assign_url_ids(state, batch.select(F.col("old_url").alias("url")), now)


def upsert_redirects(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Record ``old_url -> url`` when both it and a type are set and the URLs differ.

    One per source (lowest ``batch_pos``); an existing redirect takes the new
    target and type and keeps its ``created_at``.
    """
    ids = _ids(state)
    cand = (batch.filter(F.col("old_url").isNotNull() & F.col("redirect_type").isNotNull()
                         & (F.col("old_url") != F.col("url")))
            .groupBy("old_url").agg(F.min(F.struct("batch_pos", "url", "redirect_type")).alias("c"))
            .select(F.col("old_url"), F.col("c.url").alias("url"),
                    F.col("c.redirect_type").alias("redirect_type")))
    new = (cand.join(ids.select(F.col("url").alias("old_url"), F.col("id").alias("source_url_id")),
                     "old_url")
           .join(ids.select("url", F.col("id").alias("destination_url_id")), "url")
           .select("source_url_id", "destination_url_id", "redirect_type"))
    old = state.redirects.select("source_url_id", F.col("created_at").alias("_old_created"))
    written = new.join(old, "source_url_id", "left").select(
        "source_url_id", "destination_url_id", "redirect_type",
        F.coalesce("_old_created", F.lit(now).cast("timestamp_ntz")).alias("created_at"))
    kept = state.redirects.join(new.select("source_url_id"), "source_url_id", "left_anti") \
        .select(state.redirects.columns)
    return state.with_tables(redirects=kept.unionByName(written))


def clear_redirects(state: CrawlState, batch: DataFrame) -> CrawlState:
    """Delete the redirect leaving every url fetched with no redirect type."""
    gone = (batch.filter(F.col("redirect_type").isNull()).select("url")
            .join(_ids(state), "url").select(F.col("id").alias("source_url_id")))
    return state.with_tables(redirects=state.redirects.join(gone, "source_url_id", "left_anti")
                             .select(state.redirects.columns))


def register_canonical_urls(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Insert the non-NULL ``canonical_url`` values that are unknown."""
    return assign_url_ids(state, batch.select(F.col("canonical_url").alias("url")), now)


def _set_pointer(state: CrawlState, batch: DataFrame, declared_only: bool) -> CrawlState:
    ids = _ids(state)
    rows = batch.filter(F.col("canonical_url").isNotNull() if declared_only
                        else F.col("canonical_url").isNull())
    pointers = (rows.select("url", "canonical_url")
                .join(ids.select(F.col("url").alias("canonical_url"), F.col("id").alias("_target")),
                      "canonical_url", "left")
                .select("url", "_target", F.lit(True).alias("_hit")))
    u = state.urls.join(pointers, "url", "left")
    return state.with_tables(urls=u.withColumn(
        "canonical_url_id", F.when(F.col("_hit"), F.col("_target"))
        .otherwise(F.col("canonical_url_id"))).select(state.urls.columns))


def set_canonical(state: CrawlState, batch: DataFrame) -> CrawlState:
    """Point each fetched URL that declares a canonical at it (itself allowed)."""
    return _set_pointer(state, batch, declared_only=True)


def clear_canonical(state: CrawlState, batch: DataFrame) -> CrawlState:
    """NULL the pointer of each fetched URL that declares no canonical."""
    return _set_pointer(state, batch, declared_only=False)


def delete_outlinks(state: CrawlState, batch: DataFrame) -> CrawlState:
    """Drop every stored edge leaving a fetched URL, even if it now has no links."""
    src = batch.select("url").join(_ids(state), "url").select(F.col("id").alias("source_url_id"))
    return state.with_tables(links=state.links.join(src, "source_url_id", "left_anti")
                             .select(state.links.columns))


def discover_link_urls(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Insert unknown link targets as uncrawled URLs."""
    return assign_url_ids(state, batch.select(F.explode("links").alias("url")), now)


def insert_links(state: CrawlState, batch: DataFrame) -> CrawlState:
    """Add the distinct ``(id(url), id(link))`` edges not stored yet; self-links stay."""
    ids = _ids(state)
    edges = (batch.select("url", F.explode(F.array_distinct("links")).alias("link"))
             .join(ids.select("url", F.col("id").alias("source_url_id")), "url")
             .join(ids.select(F.col("url").alias("link"), F.col("id").alias("destination_url_id")),
                   "link")
             .select("source_url_id", "destination_url_id").distinct())
    new = edges.join(state.links, ["source_url_id", "destination_url_id"], "left_anti")
    return state.with_tables(links=state.links.unionByName(new))


def upsert_pages(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Store content under the canonical id, else the URL's own; one per id.

    An existing page gets the five fields overwritten, NULLs included, and keeps
    its ``created_at``.
    """
    fields = ["title", "description", "content", "metadata", "icon"]
    ids = _ids(state)
    writes = (batch.select(F.coalesce("canonical_url", "url").alias("target"), "batch_pos", *fields)
              .join(ids.select(F.col("url").alias("target"), F.col("id").alias("url_id")), "target")
              .groupBy("url_id").agg(F.min(F.struct("batch_pos", *fields)).alias("w"))
              .select("url_id", *[F.col(f"w.{f}").alias(f) for f in fields]))
    old = state.pages.select("url_id", F.col("created_at").alias("_old_created"))
    written = writes.join(old, "url_id", "left").select(
        "url_id", *fields[:4],
        F.coalesce("_old_created", F.lit(now).cast("timestamp_ntz")).alias("created_at"), "icon")
    kept = state.pages.join(writes.select("url_id"), "url_id", "left_anti").select(state.pages.columns)
    return state.with_tables(pages=kept.unionByName(written))


def mark_crawled(state: CrawlState, batch: DataFrame, now: dt.datetime) -> CrawlState:
    """Apply the crawl reset to the union of url, old_url and canonical_url."""
    touched = batch.select(F.explode(F.array("url", "old_url", "canonical_url")).alias("url"))
    return _mark(state, touched, now)


def ingest_batch(state: CrawlState, rows: DataFrame, now: dt.datetime, on_invalid: str = "fail"):
    """All steps for one batch, all or nothing; the rank table is left alone.

    With ``on_invalid="fail"`` an invalid record raises ``BatchRefused``; with
    ``"quarantine"`` the result is ``(state, rejects)``, where ``rejects`` are
    the records that break a rule (empty when the batch applied).
    """
    checked = with_reason(rows)
    rejects = checked.filter(F.col("reason").isNotNull()).select("batch_pos", "url", "reason")
    bad = rejects.limit(1).count() > 0
    if bad and on_invalid == "fail":
        raise BatchRefused("the batch holds an invalid record")
    if not bad:
        b = dedupe_batch(rows.select("batch_pos", "url", *PAGE_FIELDS)).checkpoint(eager=True)
        state = upsert_crawled_urls(state, b, now)
        state = register_old_urls(state, b, now)
        state = upsert_redirects(state, b, now)
        state = clear_redirects(state, b)
        state = register_canonical_urls(state, b, now)
        state = set_canonical(state, b)
        state = clear_canonical(state, b)
        state = delete_outlinks(state, b)
        state = discover_link_urls(state, b, now)
        state = insert_links(state, b)
        state = upsert_pages(state, b, now)
        state = mark_crawled(state, b, now)
    return (state, rejects) if on_invalid == "quarantine" else state
