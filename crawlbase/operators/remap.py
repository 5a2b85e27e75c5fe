"""Moving URLs to new ids and carrying the change into the tables that use them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from crawlbase.sources.tables import written
from crawlbase.state import CrawlState


class RemapRefused(ValueError):
    """A requested id change breaks a redirect or canonical pointer, or reuses an id."""


def remap_guard_violations(state: CrawlState, mapping: DataFrame) -> DataFrame:
    """``(url_id, reason)`` for every mapped id whose change the URL table refuses.

    Redirects and canonical pointers do not follow id changes, so an id used by
    either may not move; nor may an id move onto one already taken.
    """
    m = mapping.select(F.col("old_id").alias("url_id"), "new_id")
    r = state.redirects
    checks = [
        (r.select(F.col("source_url_id").alias("url_id")), "redirect_source"),
        (r.select(F.col("destination_url_id").alias("url_id")), "redirect_destination"),
        (state.urls.select(F.col("canonical_url_id").alias("url_id")), "canonical_target"),
    ]
    parts = [m.join(ids.distinct(), "url_id", "left_semi")
             .select("url_id", F.lit(reason).alias("reason")) for ids, reason in checks]
    taken = state.urls.select(F.col("id").alias("new_id"))
    parts.append(m.join(taken, "new_id", "left_semi")
                 .select("url_id", F.lit("id_taken").alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def remap_url_ids(state: CrawlState, mapping: DataFrame, check: bool = True) -> CrawlState:
    """Apply ``(old_id, new_id)`` to URL ids, links, pages and ranks, all or nothing.

    Two URLs never move to one id, and ids given out later start above every new one.
    """
    mapping = written(mapping.select("old_id", "new_id"), "moved-ids")
    new_ids = mapping.agg(F.count("new_id").alias("n"), F.count_distinct("new_id").alias("kinds"),
                          F.max("new_id").alias("highest")).first()
    if new_ids["n"] > new_ids["kinds"]:
        raise RemapRefused("the mapping moves two URLs to the same id")
    if check and remap_guard_violations(state, mapping).limit(1).count() > 0:
        raise RemapRefused("an id change is used by a redirect or canonical pointer, "
                           "or its new id is taken")

    def move(df, col):
        m = mapping.select(F.col("old_id").alias(col), F.col("new_id").alias("_new"))
        cols = df.columns
        return (df.join(m, col, "left")
                .withColumn(col, F.coalesce(F.col("_new"), F.col(col))).select(cols))

    return state.with_tables(
        urls=move(state.urls, "id"),
        links=move(move(state.links, "source_url_id"), "destination_url_id"),
        pages=move(state.pages, "url_id"),
        ranks=move(state.ranks, "url_id"),
        next_id=max(state.resolve_next_id(), (new_ids["highest"] or 0) + 1))


def movable(state: CrawlState, mapping: DataFrame) -> DataFrame:
    """The part of ``mapping`` whose ids no redirect end or canonical pointer uses."""
    r = state.redirects
    used = (r.select(F.col("source_url_id").alias("old_id"))
            .unionByName(r.select(F.col("destination_url_id").alias("old_id")))
            .unionByName(state.urls.select(F.col("canonical_url_id").alias("old_id"))))
    return mapping.join(used.filter(F.col("old_id").isNotNull()).distinct(), "old_id", "left_anti")
