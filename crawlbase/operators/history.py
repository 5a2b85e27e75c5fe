"""The crawl state at any past time: every row that ever stood, with the events between which it did.

A row begins with the batch that wrote it (or was there before all events) and ends with the event
that replaced or deleted it: the next fetch of its page, the next write or deletion of its redirect,
or the failure report that purged one of its URLs. Reading a past state is then a filter, and asking
many moments at once is a join, without replaying anything again.

Events are ordered as in the replay (``crawlbase.operators.timeline``): by time, batches before reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from crawlbase.operators.batches import PAGE_TEXT, RECORD, with_page_text
from crawlbase.operators.search import by_rank, first_with_all_terms, query_words, spaced_texts, top_k_per_query
from crawlbase.operators.timeline import REPORT, redirect_changes, stored_event, trace_lives
from crawlbase.schema import PURGE_THRESHOLD
from crawlbase.session import new_output_dir
from crawlbase.state import CrawlState


@dataclass(frozen=True)
class History:
    """All rows of each table, with ``since`` and ``until``; ``until`` is null for rows that still stand.

    ``urls``: ``(id, url)``; ``links`` and ``redirects``: as stored; ``pointers``: ``(id,
    canonical_url_id)``; ``pages``: ``url_id`` and the page's fields. ``deaths`` holds ``(id, url,
    death)`` of every purged URL, once for each time it was purged.
    """

    urls: DataFrame
    links: DataFrame
    redirects: DataFrame
    pointers: DataFrame
    pages: DataFrame
    deaths: DataFrame


def standing_after(moment: Column) -> Column:
    """Whether a row is part of the state after all events up to and including this moment."""
    return (F.col("since.time") <= moment) & (F.col("until").isNull() | (F.col("until.time") > moment))


def standing_before_reports(moment: Column) -> Column:
    """Whether a row is part of the state after the batches of this moment and before its reports."""
    ends_later = (F.col("until.time") > moment) | ((F.col("until.time") == moment) & (F.col("until.kind") == REPORT))
    return (F.col("since.time") <= moment) & (F.col("until").isNull() | ends_later)


def _turns(changes: DataFrame, key: str) -> DataFrame:
    """``(key, since, until)`` of distinct ``(key, E)``: each change and the next one of the same key.

    The next change is looked up within the hour, then across the key's hours, so a key that changes
    in every batch is not one task.
    """
    hours = changes.select(key, "E", F.date_trunc("hour", F.col("E.time")).alias("_hour"))
    first = (hours.groupBy(key, "_hour").agg(F.min("E").alias("_first"))
             .withColumn("_later", F.lead("_first").over(Window.partitionBy(key).orderBy("_hour"))))
    return (hours.withColumn("_next", F.lead("E").over(Window.partitionBy(key, "_hour").orderBy("E")))
            .join(first, [key, "_hour"])
            .select(key, F.col("E").alias("since"), F.coalesce("_next", "_later").alias("until")))


def _stored(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows that were there before all events; they end with the first change of their key."""
    first = changes.groupBy(key).agg(F.min("E").alias("until"))
    return rows.join(first, key, "left").select(*rows.columns, stored_event().alias("since"), "until")


def _within_lives(rows: DataFrame, deaths: DataFrame, *ids: str) -> DataFrame:
    """``rows`` that end no later than the URLs they name."""
    columns = rows.columns
    for name in ids:
        rows = (rows.join(deaths.select(F.col("id").alias(name), "death"), name, "left")
                .withColumn("until", F.least("until", "death")).select(columns))
    return rows


def trace_history(state: CrawlState, records: DataFrame, reports: DataFrame,
                  threshold: int = PURGE_THRESHOLD) -> History:
    """The history of ``state`` under batches and failure reports, applied in time order."""
    lives = trace_lives(state, records, reports, threshold)
    deaths = lives.deaths().checkpoint(eager=True)
    w = lives.winners

    open_end = F.lit(None).cast(w.schema["E"].dataType).alias("until")
    urls = (state.urls.select("id", "url", stored_event().alias("since"), open_end)
            .unionByName(lives.incs.filter("inc > 0").select("id", "url", F.col("born").alias("since"), open_end)))

    fetched = lives.resolve(w.select("url", "E"), "url", "source_url_id").checkpoint(eager=True)
    fetches = (_turns(fetched, "source_url_id")
               .join(fetched.withColumnRenamed("E", "since"), ["source_url_id", "since"])
               .withColumn("E", F.col("since")))
    links = lives.resolve(
        fetches.join(w.select("url", "E", F.explode(F.array_distinct("links")).alias("target")), ["url", "E"]),
        "target", "destination_url_id", linked=True).select(*state.links.columns, "since", "until")
    links = _stored(state.links, fetched, "source_url_id").unionByName(links)

    pointers = lives.resolve(
        fetches.join(w.filter("canonical_url is not null").select("url", "E", "canonical_url"), ["url", "E"]),
        "canonical_url", "canonical_url_id").select(F.col("source_url_id").alias("id"), "canonical_url_id", "since", "until")
    pointers = _stored(state.urls.filter("canonical_url_id is not null").select("id", "canonical_url_id"),
                       fetched.withColumnRenamed("source_url_id", "id"), "id").unionByName(pointers)

    changes = redirect_changes(lives).checkpoint(eager=True)
    fields = ["source_url_id", "destination_url_id", "redirect_type"]
    redirects = (changes.filter("not deletes").withColumnRenamed("E", "since")
                 .join(_turns(changes, "source_url_id"), ["source_url_id", "since"]).select(*fields, "since", "until"))
    redirects = _stored(state.redirects.select(fields), changes, "source_url_id").unionByName(redirects)

    # Of several records that write one page in a batch, the first counts. Text is joined last.
    writes = (lives.resolve(w.select(F.coalesce("canonical_url", "url").alias("target"), "E", "batch_pos"), "target", "url_id")
              .groupBy("url_id", "E").agg(F.min("batch_pos").alias("batch_pos")).checkpoint(eager=True))
    pages = (writes.join(_turns(writes, "url_id").withColumn("E", F.col("since")), ["url_id", "E"])
             .join(w.select("E", *RECORD), ["E", "batch_pos"]))
    pages = with_page_text(pages, records).select("url_id", *PAGE_TEXT, "since", "until")
    pages = _stored(state.pages.select("url_id", *PAGE_TEXT), writes, "url_id").unionByName(pages)

    return History(urls=_within_lives(urls, deaths, "id"),
                   links=_within_lives(links, deaths, "source_url_id", "destination_url_id"),
                   redirects=_within_lives(redirects, deaths, "source_url_id", "destination_url_id"),
                   pointers=_within_lives(pointers, deaths, "id", "canonical_url_id"),
                   pages=_within_lives(pages, deaths, "url_id"), deaths=deaths)


def purge_losses(history: History) -> DataFrame:
    """What the state lost with each purged URL, counted just before the reports of that moment.

    ``(url, deleted_at, links_in, links_out, redirects_in, redirects_out, aliases, had_page)``. A link
    from a URL to itself counts in both directions; ``aliases`` are other URLs that name it as canonical.
    """
    def ends(rows: DataFrame, column: str, kind: str) -> DataFrame:
        return rows.select(F.col(column).alias("id"), "since", "until", F.lit(kind).alias("kind"))

    both = [("links_in", history.links, "destination_url_id"), ("links_out", history.links, "source_url_id"),
            ("redirects_in", history.redirects, "destination_url_id"),
            ("redirects_out", history.redirects, "source_url_id"),
            ("aliases", history.pointers.filter("id <> canonical_url_id"), "canonical_url_id")]
    rows = ends(history.pages, "url_id", "page")
    for kind, table, column in both:
        rows = rows.unionByName(ends(table, column, kind))
    lost = (rows.join(history.deaths, "id").filter(standing_before_reports(F.col("death.time"))).groupBy("id")
            .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ["page", *[name for name, _, _ in both]]]))
    return history.deaths.join(lost, "id", "left").select(
        "url", F.col("death.time").alias("deleted_at"), *[F.coalesce(name, F.lit(0)).alias(name) for name, _, _ in both],
        (F.coalesce("page", F.lit(0)) > 0).alias("had_page"))


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp")).cast("double")


def search_then(history: History, queries: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, position, url, title, rank)``: what each query would have found when it was issued.

    ``queries`` holds ``(query_id, query, issued_at)``. A page matches when it held all of the query's
    words at that time; the ``k`` of highest rank are returned, those without a rank last. Ranks equal to
    nine significant digits tie; ties go to the smaller URL, then to the smaller id.
    """
    names = history.urls.select(F.col("id").alias("url_id"), "url")
    # Written once, since the texts come from several joins.
    stored = new_output_dir(queries.sparkSession, "page-versions")
    history.pages.select("url_id", "title", "since", "until", spaced_texts().alias("texts")).write.parquet(stored)
    versions = queries.sparkSession.read.parquet(stored)
    ends = F.coalesce(_micros("until.time"), F.lit(float("inf")))
    pages = (versions.select("url_id", "texts", F.array(_micros("since.time"), ends).alias("numbers"))
             .join(ranks, "url_id", "left").join(names, "url_id", "left"))
    asked = query_words(queries).join(queries.select("query_id", F.array(_micros("issued_at")).alias("numbers")), "query_id")
    order = by_rank("url", "url_id")
    top = top_k_per_query(first_with_all_terms(pages, asked, order, k).join(ranks, "url_id", "left").join(names, "url_id", "left"), k, order)
    return (top.join(queries.select("query_id", "issued_at"), "query_id")
            .join(versions.select("url_id", "title", "since", "until"), "url_id").filter(standing_after(F.col("issued_at")))
            .select("query_id", "position", "url", "title", "rank"))
