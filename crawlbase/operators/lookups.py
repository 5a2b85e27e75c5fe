"""Point and range reads on the crawl state, driven by a table of keys.

Each read is an equi-join between the key table and the column an index would
cover in a row store: ``urls.url``, ``links.destination_url_id``,
``links.source_url_id``, ``urls.canonical_url_id`` and both redirect ends.
Keys are deduplicated first, so a URL reported many times is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlbase.functions.joins import left_join_optional
from crawlbase.state import CrawlState


def key_ids(state: CrawlState, keys: DataFrame) -> DataFrame:
    """``(key_url, key_id)`` for distinct key URLs that equal a stored URL exactly."""
    k = keys.select(F.col("url").alias("key_url")).filter(F.col("key_url").isNotNull()).distinct()
    u = state.urls.select(F.col("url").alias("key_url"), F.col("id").alias("key_id"))
    return k.join(u, "key_url")


def url_names(state: CrawlState, id_col: str, url_col: str) -> DataFrame:
    return state.urls.select(F.col("id").alias(id_col), F.col("url").alias(url_col))


def lookup_records(state: CrawlState, keys: DataFrame) -> DataFrame:
    """The stored URL rows whose url equals one of the keys."""
    k = keys.select("url").filter(F.col("url").isNotNull()).distinct()
    return state.urls.join(k, "url", "left_semi").select(state.urls.columns)


def lookup_backlinks(state: CrawlState, keys: DataFrame) -> DataFrame:
    """Stored links that end at a key: ``(key_url, source_url_id, source_url)``."""
    ids = key_ids(state, keys)
    links = state.links.select(F.col("destination_url_id").alias("key_id"), "source_url_id")
    return (ids.join(links, "key_id")
            .join(url_names(state, "source_url_id", "source_url"), "source_url_id", "left")
            .select("key_url", "source_url_id", "source_url"))


def lookup_outlinks(state: CrawlState, keys: DataFrame) -> DataFrame:
    """Stored links that leave a key: ``(key_url, destination_url_id, destination_url)``."""
    ids = key_ids(state, keys)
    links = state.links.select(F.col("source_url_id").alias("key_id"), "destination_url_id")
    return (ids.join(links, "key_id")
            .join(url_names(state, "destination_url_id", "destination_url"),
                  "destination_url_id", "left")
            .select("key_url", "destination_url_id", "destination_url"))


def lookup_aliases(state: CrawlState, keys: DataFrame) -> DataFrame:
    """URLs whose canonical pointer names a key, the key itself included."""
    ids = key_ids(state, keys)
    aliases = state.urls.select(F.col("canonical_url_id").alias("key_id"),
                                F.col("id").alias("alias_id"), F.col("url").alias("alias_url"))
    return ids.join(aliases, "key_id").select("key_url", "alias_id", "alias_url")


def lookup_redirects(state: CrawlState, keys: DataFrame) -> DataFrame:
    """Redirects leaving a key (``from``) or reaching it (``to``), with the other end."""
    ids = key_ids(state, keys)
    r = state.redirects
    leaving = r.select(F.col("source_url_id").alias("key_id"), F.lit("from").alias("direction"),
                       F.col("destination_url_id").alias("other_url_id"),
                       "redirect_type", "created_at")
    reaching = r.select(F.col("destination_url_id").alias("key_id"), F.lit("to").alias("direction"),
                        F.col("source_url_id").alias("other_url_id"),
                        "redirect_type", "created_at")
    return (ids.join(leaving.unionByName(reaching), "key_id")
            .join(url_names(state, "other_url_id", "other_url"), "other_url_id", "left")
            .select("key_url", "direction", "other_url_id", "other_url",
                    "redirect_type", "created_at"))


def inbound_counts(links: DataFrame) -> DataFrame:
    """Stored (not resolved) links per destination id; self-links count."""
    return links.groupBy(F.col("destination_url_id").alias("id")).agg(
        F.count("*").alias("inbound_links"))


def never_crawled_frontier(state: CrawlState) -> DataFrame:
    """URLs never crawled, with the stored links pointing at each (0 when none).

    The inbound counts are aggregated before the join, map-side first, so a hub
    destination adds one row per partition rather than one per link.
    """
    frontier = state.urls.filter(F.col("last_crawled_at").isNull())
    counts = inbound_counts(state.links)
    return (frontier.join(counts, "id", "left")
            .select("id", "url", "queued", "failed_tries",
                    F.coalesce("inbound_links", F.lit(0)).cast("long").alias("inbound_links")))


def canonical_alias_counts(urls: DataFrame) -> DataFrame:
    """Per canonical target: aliases pointing at it, self-pointing, and whether it exists."""
    counts = (urls.filter(F.col("canonical_url_id").isNotNull())
              .groupBy("canonical_url_id").agg(F.count("*").alias("aliases")))
    targets = urls.select(F.col("id").alias("canonical_url_id"),
                          (F.col("canonical_url_id") == F.col("id")).alias("self_canonical"),
                          F.lit(True).alias("known"))
    return (counts.join(targets, "canonical_url_id", "left")
            .select("canonical_url_id", "aliases",
                    F.coalesce("self_canonical", F.lit(False)).alias("self_canonical"),
                    F.coalesce("known", F.lit(False)).alias("known")))


def pending_purge(urls: DataFrame, threshold: int = 5) -> DataFrame:
    """URLs at or over the failure threshold that no update has purged yet."""
    return (urls.filter(F.col("failed_tries") >= threshold)
            .select("id", "url", "failed_tries", "last_crawled_at"))


LOOKUPS = {
    "record": lookup_records,
    "backlinks": lookup_backlinks,
    "outlinks": lookup_outlinks,
    "aliases": lookup_aliases,
    "redirects": lookup_redirects,
}


def lookup_urls(state: CrawlState, keys: DataFrame, relation: str) -> DataFrame:
    """For a table of URLs (column ``url``): their records, backlinks, outlinks,
    canonical aliases or redirects, as ``relation`` names."""
    return LOOKUPS[relation](state, keys)


def url_overview(state: CrawlState) -> DataFrame:
    """Per URL: when it was crawled, where it points, its stored link rows, and the page under it.

    ``canonical_url`` and ``redirect_url`` are NULL when there is none or the URL table lacks it.
    """
    names = state.urls.select(F.col("id").alias("_named"), F.col("url").alias("_name"))

    def count(end: str, out: str) -> DataFrame:
        return state.links.groupBy(F.col(end).alias("id")).agg(F.count("*").alias(out))

    canonical = names.select(F.col("_named").alias("canonical_url_id"), F.col("_name").alias("canonical_url"))
    redirects = (state.redirects.join(names, F.col("destination_url_id") == F.col("_named"))
                 .select(F.col("source_url_id").alias("id"), F.col("_name").alias("redirect_url")))
    return (left_join_optional(state.urls, canonical, "canonical_url_id", dealt_by="id")
            .join(redirects, "id", "left")
            .join(count("source_url_id", "links_out"), "id", "left")
            .join(count("destination_url_id", "links_in"), "id", "left")
            .join(state.pages.select(F.col("url_id").alias("id"), "title", "content"), "id", "left")
            .select("url", "last_crawled_at", "canonical_url", "redirect_url",
                    F.coalesce("links_out", F.lit(0)).alias("links_out"),
                    F.coalesce("links_in", F.lit(0)).alias("links_in"), "title", "content"))
