"""The link graph as ranking sees it: one hop through canonicals and redirects.

A link ``s -> d`` counts from ``s``'s canonical URL (redirects never apply to
the source) to the first of: the canonical of ``d``'s redirect target, that
target, ``d``'s canonical, ``d``. Pointers are followed one hop only, so chains
and cycles of aliases are harmless. Self-loops stay.

Instead of joining the edge table four times, each URL's two resolved ids are
computed once per URL (a table the size of ``urls``) and the edges are joined
to it twice: on the source and on the destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlbase.state import CrawlState


def resolution_map(urls: DataFrame, redirects: DataFrame) -> DataFrame:
    """``(url_id, as_source_id, as_destination_id)`` for every URL id.

    Ids that are only redirect sources (dirty data) are included, since a
    redirect applies to a link target whether or not its URL row exists.
    """
    u = urls.select(F.col("id").alias("url_id"), F.col("canonical_url_id").alias("canon"),
                    F.lit(True).alias("known"))
    r = redirects.select(F.col("source_url_id").alias("url_id"),
                         F.col("destination_url_id").alias("target"))
    target_canon = (urls.filter(F.col("canonical_url_id").isNotNull())
                    .select(F.col("id").alias("target"), F.col("canonical_url_id").alias("target_canon")))
    # Redirects find their target's canonical first: most URLs have no redirect, and would
    # all meet in one task if they were joined on its target.
    ids = u.join(r.join(target_canon, "target", "left"), "url_id", "full_outer")
    return ids.select(
        "url_id",
        F.coalesce("canon", "url_id").alias("as_source_id"),
        F.coalesce("target_canon", "target", "canon", "url_id").alias("as_destination_id"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def url_resolution_map(state: CrawlState) -> DataFrame:
    """One row per URL row: the id it counts as when a link leaves or reaches it."""
    m = resolution_map(state.urls, state.redirects)
    return m.filter("known").select("url_id", "as_source_id", "as_destination_id")


def resolved_links(state: CrawlState) -> DataFrame:
    """Distinct ``(source_url_id, destination_url_id)`` after alias resolution."""
    m = resolution_map(state.urls, state.redirects)
    src = m.select(F.col("url_id").alias("source_url_id"), "as_source_id")
    dst = m.select(F.col("url_id").alias("destination_url_id"), "as_destination_id")
    edges = (state.links
             .join(src, "source_url_id", "left")
             .join(dst, "destination_url_id", "left")
             .select(F.coalesce("as_source_id", "source_url_id").alias("source_url_id"),
                     F.coalesce("as_destination_id", "destination_url_id")
                     .alias("destination_url_id")))
    return edges.distinct()


def outgoing_links(resolved: DataFrame) -> DataFrame:
    """Out-degree per source of the resolved graph; sources of degree 0 have no row."""
    return resolved.groupBy("source_url_id").agg(
        F.count("destination_url_id").alias("outbound_count"))


def redirect_chains(state: CrawlState) -> DataFrame:
    """Redirects whose target redirects again: ``(source_url_id, hop_url_id, final_url_id)``.

    Resolution follows one hop, so links into such a source count for the
    middle URL, not the final one; these are the redirects to collapse.
    """
    first = state.redirects.select("source_url_id", F.col("destination_url_id").alias("hop_url_id"))
    second = state.redirects.select(F.col("source_url_id").alias("hop_url_id"),
                                    F.col("destination_url_id").alias("final_url_id"))
    return first.join(second, "hop_url_id").select("source_url_id", "hop_url_id", "final_url_id")


def canonical_chains(urls: DataFrame) -> DataFrame:
    """URLs whose canonical declares a different canonical: ``(url_id, canonical_url_id, next_url_id)``."""
    first = (urls.filter(F.col("canonical_url_id").isNotNull())
             .select(F.col("id").alias("url_id"), "canonical_url_id"))
    second = urls.select(F.col("id").alias("canonical_url_id"),
                         F.col("canonical_url_id").alias("next_url_id"))
    return (first.join(second, "canonical_url_id")
            .filter(F.col("next_url_id").isNotNull() & (F.col("next_url_id") != F.col("canonical_url_id")))
            .select("url_id", "canonical_url_id", "next_url_id"))
