"""Merging crawl batches into the state, many batches in one set of jobs.

Applying batches one after another is equivalent to a last-writer-wins merge
per key, because every change a batch makes is keyed (by URL, by link source,
by redirect source or by page target) and ordered by ``(submitted_at,
batch_id)``:

* ``urls``: every URL a winner mentions (its url, old_url, canonical_url and
  links) exists from its first mention on, with ``created_at`` = that batch's
  time. url, old_url and canonical_url count as crawled: failed_tries 0,
  queued false, last_crawled_at = the last such batch. A fetched url's
  canonical pointer is the one its last fetch declares (itself allowed) or none.
* ``links``: a fetched url's outlinks are replaced on every fetch, so the
  stored ones are those of its last fetch; URLs never fetched keep theirs.
* ``redirects``: per source the last batch decides; a fetch with no redirect
  type deletes after the same batch's upsert; ``created_at`` is kept from the
  first upsert since the last deletion.
* ``pages``: content goes to the canonical URL when declared, else the url;
  the last batch's winner overwrites all fields, NULLs included; ``created_at``
  is kept once the page exists.

Each of these is a grouped aggregate over the batch's winners (maximum of an
``(order, ...)`` struct), which combines map-side, so a URL that fills a tenth
of all records is no hot spot. The winners and the newly numbered URLs are
checkpointed once, since every table reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlbase.functions.ids import number_new_urls
from crawlbase.functions.joins import left_join_optional
from crawlbase.operators.batches import PAGE_TEXT, applied_winners, with_page_text
from crawlbase.state import CrawlState

def order_key():
    """Application order of a batch: its clock value, then its id."""
    return F.struct("submitted_at", "batch_id")


def ingest_records(state: CrawlState, records: DataFrame) -> CrawlState:
    """Apply every valid batch of ``records`` in order; refused batches change nothing."""
    return ingest_winners(state, applied_winners(records), records)


def ingest_winners(state: CrawlState, w: DataFrame, records: DataFrame) -> CrawlState:
    """Apply winners ``w`` (one row per batch and url, from applied batches only) of ``records``."""
    w = w.withColumn("ord", order_key()).checkpoint(eager=True)
    start = state.resolve_next_id()
    changes = url_changes(w).checkpoint(eager=True)
    url_ids, new_count = register_urls(state, changes, start)
    urls = merge_urls(state, changes, url_ids)
    links = merge_links(state, w, url_ids)
    redirects = merge_redirects(state, w, url_ids)
    pages = merge_pages(state, w, url_ids, records)
    return state.with_tables(urls=urls, links=links, redirects=redirects, pages=pages,
                             next_id=start + new_count)


def mentions(w: DataFrame) -> DataFrame:
    """``(url, ord, touched, fetched, canonical_url)``: every URL a winner names."""
    fetched = w.select("url", "ord", F.lit(True).alias("touched"), F.lit(True).alias("fetched"),
                       "canonical_url")
    none = F.lit(None).cast("string")
    old = w.filter(F.col("old_url").isNotNull()).select(
        F.col("old_url").alias("url"), "ord", F.lit(True).alias("touched"),
        F.lit(False).alias("fetched"), none.alias("canonical_url"))
    canon = w.filter(F.col("canonical_url").isNotNull()).select(
        F.col("canonical_url").alias("url"), "ord", F.lit(True).alias("touched"),
        F.lit(False).alias("fetched"), none.alias("canonical_url"))
    linked = (w.select(F.explode(F.array_distinct("links")).alias("url"), "ord")
              .filter(F.col("url").isNotNull())
              .select("url", "ord", F.lit(False).alias("touched"), F.lit(False).alias("fetched"),
                      none.alias("canonical_url")))
    return fetched.unionByName(old).unionByName(canon).unionByName(linked)


def url_changes(w: DataFrame) -> DataFrame:
    """Per mentioned URL: first mention, last crawl-like mention, last fetch's canonical."""
    m = mentions(w)
    return m.groupBy("url").agg(
        F.min("ord").alias("first"),
        F.max(F.when(F.col("touched"), F.col("ord"))).alias("last_touch"),
        F.max(F.when(F.col("fetched"), F.struct(F.col("ord"), F.col("canonical_url"))))
        .alias("last_fetch"))


def register_urls(state: CrawlState, changes: DataFrame, start: int):
    """``(url, id)`` for every URL of the new state, and how many ids were handed out.

    Known URLs keep their ids; each unseen URL gets the next id in the order
    of its first batch (see ``number_new_urls``).
    """
    unseen = (changes.join(state.urls.select("url"), "url", "left_anti")
              .select("url", F.col("first.submitted_at").alias("first_at"),
                      F.col("first.batch_id").alias("first_batch"))
              .checkpoint(eager=True))
    new = number_new_urls(unseen, start).select("url", "id").join(
        unseen.select("url", F.col("first_at").alias("created_at")), "url").checkpoint(eager=True)
    count = new.count()
    ids = state.urls.select("url", "id").unionByName(new.select("url", "id"))
    return (ids, new), count


def merge_urls(state: CrawlState, changes: DataFrame, url_ids) -> DataFrame:
    ids, new = url_ids
    fresh = new.select("id", "url", F.lit(0).cast("short").alias("failed_tries"),
                       F.lit(None).cast("timestamp_ntz").alias("last_crawled_at"),
                       F.lit(False).alias("queued"), "created_at",
                       F.lit(None).cast("long").alias("canonical_url_id"))
    every = state.urls.unionByName(fresh)
    changes = changes.select(
        "url", F.col("last_touch.submitted_at").alias("touched_at"),
        F.col("last_fetch").isNotNull().alias("fetched"),
        F.col("last_fetch.canonical_url").alias("declared"))
    canon_ids = ids.select(F.col("url").alias("declared"), F.col("id").alias("declared_id"))
    changes = left_join_optional(changes, canon_ids, "declared", dealt_by="url")
    touched = F.col("touched_at").isNotNull()
    return (every.join(changes, "url", "left").select(
        "id", "url",
        F.when(touched, F.lit(0).cast("short")).otherwise(F.col("failed_tries")).alias("failed_tries"),
        F.when(touched, F.col("touched_at")).otherwise(F.col("last_crawled_at")).alias("last_crawled_at"),
        F.when(touched, F.lit(False)).otherwise(F.col("queued")).alias("queued"),
        "created_at",
        F.when(F.coalesce(F.col("fetched"), F.lit(False)), F.col("declared_id"))
        .otherwise(F.col("canonical_url_id")).alias("canonical_url_id")))


def merge_links(state: CrawlState, w: DataFrame, url_ids) -> DataFrame:
    ids, _ = url_ids
    last = (w.groupBy("url").agg(F.max(F.struct("ord", "links")).alias("last"))
            .select("url", F.col("last.links").alias("links")))
    sources = last.join(ids, "url").select(F.col("id").alias("source_url_id"), "links")
    added = (sources.select("source_url_id", F.explode(F.array_distinct("links")).alias("url"))
             .filter(F.col("url").isNotNull())
             .join(ids, "url")
             .select("source_url_id", F.col("id").alias("destination_url_id")))
    kept = (state.links.join(sources.select("source_url_id"), "source_url_id", "left_anti")
            .select(state.links.columns))
    return kept.unionByName(added)


def merge_redirects(state: CrawlState, w: DataFrame, url_ids) -> DataFrame:
    ids, _ = url_ids
    sets = (w.filter(F.col("old_url").isNotNull() & F.col("redirect_type").isNotNull()
                     & (F.col("old_url") != F.col("url")))
            .select(F.col("old_url").alias("source"), "ord", F.lit(False).alias("deletes"),
                    (-F.col("batch_pos")).alias("neg_pos"), F.col("url").alias("target"),
                    "redirect_type"))
    deletes = (w.filter(F.col("redirect_type").isNull())
               .select(F.col("url").alias("source"), "ord", F.lit(True).alias("deletes"),
                       F.lit(0).cast("long").alias("neg_pos"),
                       F.lit(None).cast("string").alias("target"),
                       F.lit(None).cast("int").alias("redirect_type")))
    events = sets.unionByName(deletes)
    # In one batch a delete follows the upsert, and the lowest batch_pos upsert
    # per source wins: both fall out of the struct ordering.
    last = events.groupBy("source").agg(
        F.max(F.struct("ord", "deletes", "neg_pos", "target", "redirect_type")).alias("last"),
        F.max(F.when(F.col("deletes"), F.col("ord"))).alias("last_delete"))
    since = (sets.join(last.select("source", "last_delete"), "source")
             .filter(F.col("last_delete").isNull() | (F.col("ord") > F.col("last_delete")))
             .groupBy("source").agg(F.min("ord").alias("first_set")))
    src_ids = ids.select(F.col("url").alias("source"), F.col("id").alias("source_url_id"))
    dst_ids = ids.select(F.col("url").alias("target"), F.col("id").alias("destination_url_id"))
    affected = last.join(src_ids, "source")
    old = state.redirects.select("source_url_id", F.col("created_at").alias("old_created_at"))
    current = (affected.filter(~F.col("last.deletes"))
               .join(since, "source", "left")
               .join(old, "source_url_id", "left")
               .select("source_url_id", F.col("last.target").alias("target"),
                       F.col("last.redirect_type").alias("redirect_type"),
                       F.when(F.col("last_delete").isNull() & F.col("old_created_at").isNotNull(),
                              F.col("old_created_at"))
                       .otherwise(F.col("first_set.submitted_at")).alias("created_at"))
               .join(dst_ids, "target")
               .select("source_url_id", "destination_url_id", "redirect_type", "created_at"))
    kept = (state.redirects.join(affected.select("source_url_id"), "source_url_id", "left_anti")
            .select(state.redirects.columns))
    return kept.unionByName(current)


def merge_pages(state: CrawlState, w: DataFrame, url_ids, records: DataFrame) -> DataFrame:
    ids, _ = url_ids
    # The last write of each page is found without its text, which is joined at the end.
    writes = w.select(F.coalesce("canonical_url", "url").alias("target"), "ord",
                      (-F.col("batch_pos")).alias("neg_pos"), F.col("url").alias("source"))
    last = writes.groupBy("target").agg(
        F.max(F.struct("ord", "neg_pos", "source")).alias("last"),
        F.min("ord").alias("first"))
    targets = (last.join(ids.select(F.col("url").alias("target"), F.col("id").alias("url_id")),
                         "target"))
    old = state.pages.select("url_id", F.col("created_at").alias("old_created_at"))
    written = (targets.join(old, "url_id", "left").select(
        "url_id", F.col("last.source").alias("url"), "last.ord.*", (-F.col("last.neg_pos")).alias("batch_pos"),
        F.coalesce("old_created_at", F.col("first.submitted_at")).alias("created_at")))
    written = with_page_text(written, records).select("url_id", *PAGE_TEXT[:4], "created_at", "icon")
    kept = state.pages.join(targets.select("url_id"), "url_id", "left_anti").select(state.pages.columns)
    return kept.unionByName(written)
