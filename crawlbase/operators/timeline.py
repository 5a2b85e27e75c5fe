"""Replaying fetched batches and failure reports together, in time order.

Events are ordered by ``(time, kind, tie)``: batches (kind 0, by ``batch_id``)
before reports (kind 1, by smaller ``failed_tries``) at equal times. A batch
creates every URL it mentions that is absent and marks its url, old_url and
canonical_url crawled; a report sets the counter of a present URL and, at the
threshold, deletes it with its page, links, redirects and canonical pointers.
A URL deleted and mentioned again returns with a new id.

The replay is computed, not looped. One window pass over each URL's own
events (mentions and reports, one row per URL and event) decides which reports
find the URL present, which of them delete it, and splits its history into
*incarnations*, each with its own id. Everything else is keyed by
incarnation id: a link, redirect, page or pointer survives exactly when the
incarnations it joins are alive at the end. That holds because a deleted
incarnation never returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from crawlbase.functions.ids import number_new_urls
from crawlbase.operators.batches import PAGE_TEXT, applied_winners, with_page_text
from crawlbase.operators.purge import detach_canonical
from crawlbase.schema import PURGE_THRESHOLD
from crawlbase.sources.tables import written
from crawlbase.state import CrawlState

BATCH, REPORT = 0, 1


def batch_event(submitted_at="submitted_at", batch_id="batch_id"):
    return F.struct(F.col(submitted_at).alias("time"), F.lit(BATCH).alias("kind"),
                    F.col(batch_id).cast("long").alias("tie"))


def stored_event():
    """The moment before all events, at which the stored rows were there."""
    return F.struct(F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("time"),
                    F.lit(-1).alias("kind"), F.lit(0).cast("long").alias("tie"))


@dataclass(frozen=True)
class Lives:
    """The incarnations of all URLs that some event names, and what each event meant to them.

    ``winners`` are the records that count, with their event ``E``; ``events`` has one row per URL
    and event; ``incs`` one per incarnation, with its id; ``at_batch`` the id that each URL of a
    batch had at that batch, and whether a record names it (``touched``) or only links to it.
    ``created`` ids were given out, from ``first_id`` on.
    """

    winners: DataFrame
    events: DataFrame
    incs: DataFrame
    at_batch: DataFrame
    first_id: int
    created: int

    def ids(self, url_col: str, id_col: str, linked: bool = False) -> DataFrame:
        """``(url_col, E, id_col)``: the id that each URL of a batch had at that batch.

        URLs that a batch only links to are most of all, and come only if ``linked``.
        """
        rows = self.at_batch if linked else self.at_batch.filter("touched")
        return rows.select(F.col("url").alias(url_col), "E", F.col("id").alias(id_col))

    def resolve(self, df: DataFrame, url_col: str, id_col: str, linked: bool = False) -> DataFrame:
        """``df`` with the id that the URL in ``url_col`` had at the row's batch ``E``, as ``ids`` has them."""
        return df.join(self.ids(url_col, id_col, linked), [url_col, "E"])

    def deaths(self) -> DataFrame:
        """``(id, url, death)``: the event that deleted each purged incarnation."""
        return (self.events.filter("kills").join(self.incs.select("url", "inc", "id"), ["url", "inc"])
                .select("id", "url", F.col("E").alias("death")))


def trace_lives(state: CrawlState, records: DataFrame, reports: DataFrame,
                threshold: int = PURGE_THRESHOLD) -> Lives:
    """Which events create, change and delete which incarnation of each URL."""
    w = (applied_winners(records).withColumn("E", batch_event())
         .checkpoint(eager=True))
    snap = state.urls

    # --- one row per URL and event -------------------------------------------------
    none = F.lit(None).cast("string")
    mentions = (w.select("url", "E", F.lit(True).alias("touched"), F.lit(True).alias("fetched"))
                .unionByName(w.filter(F.col("old_url").isNotNull()).select(
                    F.col("old_url").alias("url"), "E", F.lit(True).alias("touched"),
                    F.lit(False).alias("fetched")))
                .unionByName(w.filter(F.col("canonical_url").isNotNull()).select(
                    F.col("canonical_url").alias("url"), "E", F.lit(True).alias("touched"),
                    F.lit(False).alias("fetched")))
                .unionByName(w.select(F.explode(F.array_distinct("links")).alias("url"), "E")
                             .filter(F.col("url").isNotNull())
                             .select("url", "E", F.lit(False).alias("touched"),
                                     F.lit(False).alias("fetched")))
                .groupBy("url", "E").agg(F.max("touched").alias("touched"),
                                         F.max("fetched").alias("fetched"))
                .withColumn("v", F.lit(None).cast("short")))
    rep = (reports.filter(F.col("url").isNotNull() & F.col("failed_tries").isNotNull())
           .select("url", "failed_tries", "reported_at").distinct()
           .select("url", F.struct(F.col("reported_at").alias("time"), F.lit(REPORT).alias("kind"),
                                   F.col("failed_tries").cast("long").alias("tie")).alias("E"),
                   F.lit(False).alias("touched"), F.lit(False).alias("fetched"),
                   F.col("failed_tries").alias("v")))
    # Written once, since both ways of following a URL read the events, some of them several times.
    in_snap = snap.select("url", F.lit(True).alias("in_snap"))
    doomed = rep.filter(F.col("v") >= threshold).select("url", F.lit(True).alias("doomed")).distinct()
    events = written(
        mentions.unionByName(rep).withColumn("is_mention", F.col("v").isNull())
        .join(in_snap, "url", "left").join(doomed, "url", "left")
        .withColumns({flag: F.coalesce(flag, F.lit(False)) for flag in ("in_snap", "doomed")}), "url-events")

    # --- presence and incarnations, per URL ------------------------------------------
    # Only URLs that some report could delete need the ordered pass; every other
    # URL has one incarnation (the stored one, or the one its first mention
    # creates) and is handled with aggregates. A hub mentioned in every batch
    # thus never reaches a window unless it is actually being purged.
    ev_w = events.filter("doomed").drop("doomed")
    ev_a = events.filter("not doomed").drop("doomed")

    ev_w = _presence_scan(ev_w, threshold)

    first = ev_a.filter("is_mention").groupBy("url").agg(F.min("E").alias("_first"))
    ev_a = ev_a.join(first, "url", "left")
    seen = F.col("_first").isNotNull() & (F.col("_first") <= F.col("E"))
    ev_a = (ev_a.withColumn("present_before", F.col("in_snap") | (F.col("_first") < F.col("E")))
            .withColumn("present_before", F.coalesce("present_before", F.lit(False)))
            .withColumn("creates", F.col("is_mention") & ~F.col("in_snap")
                        & (F.col("E") == F.col("_first")))
            .withColumn("kills", F.lit(False))
            .withColumn("applies", ~F.col("is_mention") & F.col("present_before"))
            .withColumn("inc", F.when(F.col("in_snap"), F.lit(0))
                        .otherwise(F.when(seen, F.lit(1)).otherwise(F.lit(0))).cast("long"))
            .drop("_first"))
    ev = written(ev_w.unionByName(ev_a), "events")

    # --- incarnations: id, fate and URL-row fields -------------------------------------
    inc_agg = written(ev.groupBy("url", "inc").agg(
        F.max("in_snap").alias("in_snap"),
        F.min(F.when(F.col("creates"), F.col("E"))).alias("born"),
        F.max(F.when(F.col("kills"), F.lit(True))).alias("killed"),
        F.max(F.when(F.col("touched") | F.col("applies"),
                     F.struct(F.col("E"), F.when(F.col("applies"), F.col("v"))
                              .otherwise(F.lit(0).cast("short")).alias("tries")))).alias("last_set"),
        F.max(F.when(F.col("touched"), F.col("E"))).alias("last_touch"),
        F.max(F.when(F.col("fetched"), F.col("E"))).alias("last_fetch")), "lives")
    start = state.resolve_next_id()
    newborn = inc_agg.filter(F.col("inc") > 0).select(
        "url", F.col("born.time").alias("first_at"), F.col("born.tie").alias("first_batch"), "inc")
    numbered = written(number_new_urls(newborn.select("url", "first_at", "first_batch"), start)
                        .join(newborn, ["url", "first_at", "first_batch"]).select("url", "inc", "id"), "new-ids")
    snap_ids = snap.select("url", F.lit(0).alias("inc"), F.col("id").alias("snap_id"))
    incs = (inc_agg.join(numbered, ["url", "inc"], "left").join(snap_ids, ["url", "inc"], "left")
            .withColumn("id", F.coalesce("id", "snap_id"))
            .withColumn("alive", F.col("killed").isNull())
            .filter(F.col("id").isNotNull())  # reports before a URL's first mention
            .checkpoint(eager=True))
    n_new = numbered.count()
    # Each batch event of a URL maps to the incarnation current at that batch.
    at_batch = written(ev.filter("is_mention").join(incs.select("url", "inc", "id"), ["url", "inc"])
                        .select("url", "E", "id", "touched"), "mentions")
    return Lives(w, ev, incs, at_batch, start, n_new)


def redirect_changes(lives: Lives) -> DataFrame:
    """Per source and batch, the redirect that the batch leaves it: one that is set, or none (``deletes``)."""
    w = lives.winners
    sets = lives.resolve(lives.resolve(
        w.filter(F.col("old_url").isNotNull() & F.col("redirect_type").isNotNull()
                 & (F.col("old_url") != F.col("url")))
        .select(F.col("old_url").alias("source"), F.col("url").alias("target"), "E",
                "batch_pos", "redirect_type"),
        "source", "source_url_id"), "target", "destination_url_id")
    sets = (sets.groupBy("source_url_id", "E")
            .agg(F.min(F.struct("batch_pos", "destination_url_id", "redirect_type")).alias("s"))
            .select("source_url_id", "E", F.lit(False).alias("deletes"),
                    F.col("s.destination_url_id").alias("destination_url_id"),
                    F.col("s.redirect_type").alias("redirect_type"),
                    F.lit(None).cast("timestamp_ntz").alias("stored_at")))
    deletes = lives.resolve(w.filter(F.col("redirect_type").isNull()).select("url", "E"),
                            "url", "source_url_id").select(
        "source_url_id", "E", F.lit(True).alias("deletes"),
        F.lit(None).cast("long").alias("destination_url_id"),
        F.lit(None).cast("int").alias("redirect_type"),
        F.lit(None).cast("timestamp_ntz").alias("stored_at"))
    # In one batch the delete follows the upsert, so it alone counts.
    return (sets.unionByName(deletes).groupBy("source_url_id", "E")
            .agg(F.max(F.struct("deletes", "destination_url_id", "redirect_type", "stored_at"))
                 .alias("x"))
            .select("source_url_id", "E", "x.*"))


def replay(state: CrawlState, records: DataFrame, reports: DataFrame,
           threshold: int = PURGE_THRESHOLD) -> CrawlState:
    """The state after applying valid batches and failure reports in time order."""
    lives = trace_lives(state, records, reports, threshold)
    snap, w, ev, incs = state.urls, lives.winners, lives.events, lives.incs
    dead = written(incs.filter(~F.col("alive")).select("id"), "deleted")

    # Snapshot URLs with no event keep their row unchanged.
    untouched = snap.join(ev.select("url").distinct(), "url", "left_anti")

    # --- canonical pointers ------------------------------------------------------------
    fetch_rows = w.select("url", "E", "canonical_url")
    declared = (incs.filter(F.col("alive") & F.col("last_fetch").isNotNull())
                .select("url", "id", F.col("last_fetch").alias("E"))
                .join(fetch_rows.filter(F.col("canonical_url").isNotNull()), ["url", "E"]))
    declared = (declared.join(lives.ids("canonical_url", "declared_id"), ["canonical_url", "E"], "left")
                .select("id", "declared_id"))
    alive = incs.filter("alive")
    rows = (alive.join(snap.select(F.col("id"), F.col("failed_tries").alias("s_tries"),
                                   F.col("last_crawled_at").alias("s_crawled"),
                                   F.col("queued").alias("s_queued"),
                                   F.col("created_at").alias("s_created"),
                                   F.col("canonical_url_id").alias("s_canon")), "id", "left")
            .join(declared, "id", "left"))
    snap_incarnation = F.col("inc") == 0
    urls_now = rows.select(
        "id", "url",
        F.coalesce(F.col("last_set.tries"),
                   F.when(snap_incarnation, F.col("s_tries")).otherwise(F.lit(0)))
        .cast("short").alias("failed_tries"),
        F.when(F.col("last_touch").isNotNull(), F.col("last_touch.time"))
        .otherwise(F.when(snap_incarnation, F.col("s_crawled"))).alias("last_crawled_at"),
        F.when(F.col("last_touch").isNotNull(), F.lit(False))
        .otherwise(F.when(snap_incarnation, F.col("s_queued")).otherwise(F.lit(False)))
        .alias("queued"),
        F.when(snap_incarnation, F.col("s_created")).otherwise(F.col("born.time")).alias("created_at"),
        F.when(F.col("last_fetch").isNotNull(), F.col("declared_id"))
        .otherwise(F.when(snap_incarnation, F.col("s_canon"))).alias("canonical_url_id"))
    urls = untouched.unionByName(urls_now)
    urls = detach_canonical(urls, dead).select(snap.columns)

    # --- links -------------------------------------------------------------------------
    last_fetch = (alive.filter("last_fetch is not null")
                  .select("url", F.col("id").alias("source_url_id"), F.col("last_fetch").alias("E"))
                  .join(w.select("url", "E", "links"), ["url", "E"]))
    new_links = lives.resolve(last_fetch.select("source_url_id", "E",
                                                F.explode(F.array_distinct("links")).alias("target"))
                              .filter(F.col("target").isNotNull()), "target", "destination_url_id", linked=True) \
        .select("source_url_id", "destination_url_id")
    replaced = incs.filter("inc = 0 and last_fetch is not null").select(F.col("id").alias("source_url_id"))
    kept_links = state.links.join(replaced, "source_url_id", "left_anti").select(state.links.columns)
    links = _drop_dead(_drop_dead(kept_links.unionByName(new_links), dead, "source_url_id"),
                       dead, "destination_url_id")

    # --- redirects ---------------------------------------------------------------------
    per_batch = redirect_changes(lives)
    stored = state.redirects.select(
        "source_url_id",
        stored_event().alias("E"),
        F.lit(False).alias("deletes"), "destination_url_id", "redirect_type",
        F.col("created_at").alias("stored_at"))
    kill_time = lives.deaths().select(F.col("id").alias("prev_target"), F.col("death").alias("prev_death"))
    events_r = per_batch.unionByName(stored)
    last_ev = (events_r.groupBy("source_url_id")
               .agg(F.max(F.struct("E", "deletes", "destination_url_id", "redirect_type"))
                    .alias("l"),
                    F.max(F.when(F.col("deletes"), F.col("E"))).alias("last_delete"))
               .filter(~F.col("l.deletes")))
    # The final redirect's created_at comes from the run of upserts after the
    # source's last delete; only those upserts enter the ordered pass.
    run = (events_r.filter(~F.col("deletes"))
           .join(last_ev.select("source_url_id", "last_delete"), "source_url_id")
           .filter(F.col("last_delete").isNull() | (F.col("E") > F.col("last_delete"))))
    # The upsert before each one, found per (source, hour) and carried across
    # the source's hours, so a source re-recorded in every batch is not one task.
    run = run.withColumn("bucket", F.date_trunc("hour", F.col("E.time")))
    in_bucket = Window.partitionBy("source_url_id", "bucket").orderBy("E")
    last_in = (run.groupBy("source_url_id", "bucket")
               .agg(F.max(F.struct("E", "destination_url_id")).alias("l"))
               .withColumn("carry", F.last(F.col("l.destination_url_id"), ignorenulls=True).over(
                   Window.partitionBy("source_url_id").orderBy("bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select("source_url_id", "bucket", "carry"))
    r_ev = (run.withColumn("_local", F.lag("destination_url_id").over(in_bucket))
            .join(last_in, ["source_url_id", "bucket"])
            .withColumn("prev_target", F.when(F.col("_local").isNotNull(), F.col("_local"))
                        .otherwise(F.col("carry")))
            .join(kill_time, "prev_target", "left"))
    continues = F.col("prev_target").isNotNull() & (
        F.col("prev_death").isNull() | (F.col("prev_death") > F.col("E")))
    r_ev = r_ev.withColumn("starts", ~continues)
    session_start = (r_ev.filter("starts").groupBy("source_url_id")
                     .agg(F.max(F.struct("E", F.coalesce(F.col("stored_at"), F.col("E.time"))
                                         .alias("created_at"))).alias("s"))
                     .select("source_url_id", F.col("s.created_at").alias("created_at")))
    last_ev = last_ev.select("source_url_id",
                             F.col("l.destination_url_id").alias("destination_url_id"),
                             F.col("l.redirect_type").alias("redirect_type"))
    redirects = (last_ev.join(session_start, "source_url_id")
                 .select("source_url_id", "destination_url_id", "redirect_type", "created_at"))
    redirects = _drop_dead(_drop_dead(redirects, dead, "source_url_id"), dead, "destination_url_id")

    # --- pages -------------------------------------------------------------------------
    # The last write of each page is found without its text, which is joined to the pages that stay.
    writes = lives.resolve(w.select(F.coalesce("canonical_url", "url").alias("target"), "E",
                                    (-F.col("batch_pos")).alias("neg_pos"), F.col("url").alias("source")),
                           "target", "url_id")
    last_write = writes.groupBy("url_id").agg(
        F.max(F.struct("E", "neg_pos", "source")).alias("l"), F.min("E").alias("first")).checkpoint(eager=True)
    old = state.pages.select("url_id", F.col("created_at").alias("old_created_at"))
    latest = (_drop_dead(last_write, dead, "url_id").join(old, "url_id", "left")
              .select("url_id", F.col("l.source").alias("url"), F.col("l.E.time").alias("submitted_at"),
                      F.col("l.E.tie").alias("batch_id"), (-F.col("l.neg_pos")).alias("batch_pos"),
                      F.coalesce("old_created_at", F.col("first.time")).alias("created_at")))
    latest = with_page_text(latest, records).select("url_id", *PAGE_TEXT[:4], "created_at", "icon")
    # The ids of the stored pages that go are a table, so that few ids are sent to the pages and not the pages to them.
    gone = last_write.select("url_id").unionByName(dead.select(F.col("id").alias("url_id")))
    gone = written(state.pages.select("url_id").join(gone, "url_id", "left_semi").sortWithinPartitions("url_id"), "pages-gone")
    kept_pages = state.pages.join(gone, "url_id", "left_anti").select(state.pages.columns)
    pages = kept_pages.unionByName(latest)

    ranks = _drop_dead(state.ranks, dead, "url_id")
    return state.with_tables(urls=urls, links=links, redirects=redirects, pages=pages,
                             ranks=ranks, next_id=lives.first_id + lives.created)


def _presence_scan(ev: DataFrame, threshold: int) -> DataFrame:
    """Presence, creations, kills and incarnation numbers for URLs that can be purged.

    The state before an event depends only on the last *relevant* event
    before it (a mention, or a report at the threshold). That is found in two
    levels, so one URL with a huge history is never one task. Events are
    split into hourly buckets per URL, and an ordered window works within each
    (URL, hour). A window over each URL's buckets, at most one row per hour of
    crawl history, carries in the last relevant event and the number of
    creations before the bucket.
    """
    relevant = F.col("is_mention") | (F.col("v") >= threshold)
    ev = ev.withColumn("bucket", F.date_trunc("hour", F.col("E.time")))
    in_bucket = Window.partitionBy("url", "bucket").orderBy("E")
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    local_prev = F.last(F.when(relevant, F.col("is_mention")), ignorenulls=True).over(before)
    ev = ev.withColumn("local_prev", local_prev)
    buckets = ev.groupBy("url", "bucket").agg(
        F.max(F.when(relevant, F.struct(F.col("E"), F.col("is_mention").alias("m")))).alias("last_rel"))
    over_buckets = Window.partitionBy("url").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = buckets.withColumn(
        "carry", F.last(F.col("last_rel.m"), ignorenulls=True).over(over_buckets))
    ev = (ev.join(buckets.select("url", "bucket", "carry"), ["url", "bucket"])
          .withColumn("present_before", F.coalesce("local_prev", "carry", "in_snap"))
          .withColumn("creates", F.col("is_mention") & ~F.col("present_before"))
          .withColumn("kills", ~F.col("is_mention") & (F.col("v") >= threshold)
                      & F.col("present_before"))
          .withColumn("applies", ~F.col("is_mention") & F.col("present_before")))
    created = (ev.groupBy("url", "bucket").agg(F.sum(F.col("creates").cast("long")).alias("n"))
               .withColumn("created_before", F.coalesce(F.sum("n").over(over_buckets), F.lit(0)))
               .select("url", "bucket", "created_before"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    return (ev.join(created, ["url", "bucket"])
            .withColumn("inc", (F.col("created_before")
                                + F.sum(F.col("creates").cast("long")).over(upto)).cast("long"))
            .drop("bucket", "local_prev", "carry", "created_before"))


def _drop_dead(df: DataFrame, dead: DataFrame, col: str) -> DataFrame:
    return df.join(dead.withColumnRenamed("id", col), col, "left_anti").select(df.columns)
