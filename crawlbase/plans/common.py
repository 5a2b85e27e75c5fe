"""Loading inputs, writing derived states, and presenting ids as URL strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlbase.functions.joins import left_join_optional
from crawlbase.operators.graph import resolved_links
from crawlbase.sources import tables
from crawlbase.session import new_output_dir
from crawlbase.state import CrawlState


def snapshot(spark: SparkSession, folder: str) -> CrawlState:
    return tables.read_snapshot(spark, folder)


def records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_records(spark, f"{folder.rstrip('/')}/crawl_records.parquet")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_payloads(spark, f"{folder.rstrip('/')}/crawl_payloads.parquet")


def failures(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_failures(spark, f"{folder.rstrip('/')}/failure_reports.parquet")


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_queries(spark, f"{folder.rstrip('/')}/search_queries.parquet")


def persist_state(state: CrawlState, kind: str) -> CrawlState:
    """Write ``state`` to a new folder under the shared checkpoint folder and read it back."""
    return tables.write_state(state, new_output_dir(state.urls.sparkSession, kind))


def persist_ranks(state: CrawlState) -> CrawlState:
    """Write the rank table alone to a new folder; the other tables stay where they are."""
    spark = state.urls.sparkSession
    written = new_output_dir(spark, "ranks")
    state.ranks.sortWithinPartitions("url_id").write.parquet(written)
    return state.with_tables(ranks=spark.read.schema(state.ranks.schema).parquet(written))


def name_ids(df: DataFrame, urls: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """Add ``url_col``: the URL string of ``id_col``, NULL when no URL row has that id."""
    names = urls.select(F.col("id").alias("_nid"), F.col("url").alias(url_col))
    return df.join(names, df[id_col] == names["_nid"], "left").drop("_nid")


def url_table(state: CrawlState) -> DataFrame:
    """The URL table with its canonical pointer shown as the URL it names."""
    u = state.urls
    names = u.select(F.col("id").alias("canonical_url_id"), F.col("url").alias("canonical_url"))
    return left_join_optional(u, names, "canonical_url_id", dealt_by="id").select(
        "id", "url", "failed_tries", "last_crawled_at", "queued", "created_at", "canonical_url")


def link_table(state: CrawlState, links: DataFrame = None) -> DataFrame:
    links = state.links if links is None else links
    named = name_ids(links, state.urls, "source_url_id", "source_url")
    named = name_ids(named, state.urls, "destination_url_id", "destination_url")
    return named.select("source_url", "destination_url")


def redirect_table(state: CrawlState) -> DataFrame:
    named = name_ids(state.redirects, state.urls, "source_url_id", "source_url")
    named = name_ids(named, state.urls, "destination_url_id", "destination_url")
    return named.select("source_url", "destination_url", "redirect_type", "created_at")


def page_table(state: CrawlState) -> DataFrame:
    named = name_ids(state.pages, state.urls, "url_id", "url")
    return named.select("url", "title", "description", "content", "icon", "metadata", "created_at")


def rank_table(state: CrawlState, ranks: DataFrame, *columns: str) -> DataFrame:
    """``(url, missing_id, rank)``: URL string, or the id when no URL row has it.

    Other ``columns`` of ``ranks`` can be asked for in place of ``rank``.
    """
    named = name_ids(ranks, state.urls, "url_id", "url")
    return named.select("url", F.when(F.col("url").isNull(), F.col("url_id")).alias("missing_id"),
                        *(columns or ("rank",)))


def state_counts(state: CrawlState) -> DataFrame:
    """One row sizing a state: rows per table, canonical pointers, never crawled, resolved edges.

    The URL table is read once for its three counts; the other tables each
    contribute one tagged row per record, and one aggregate counts them all.
    """
    u = state.urls.select(F.lit("urls").alias("k"),
                          F.col("canonical_url_id").isNotNull().alias("canon"),
                          F.col("last_crawled_at").isNull().alias("fresh"))
    none = [F.lit(False).alias("canon"), F.lit(False).alias("fresh")]
    rows = (u.unionByName(state.links.select(F.lit("links").alias("k"), *none))
            .unionByName(state.redirects.select(F.lit("redirects").alias("k"), *none))
            .unionByName(state.pages.select(F.lit("pages").alias("k"), *none))
            .unionByName(resolved_links(state).select(F.lit("resolved_edges").alias("k"), *none)))
    return rows.agg(
        F.count_if(F.col("k") == "urls").cast("long").alias("urls"),
        F.count_if(F.col("k") == "links").cast("long").alias("links"),
        F.count_if(F.col("k") == "redirects").cast("long").alias("redirects"),
        F.count_if(F.col("k") == "pages").cast("long").alias("pages"),
        F.count_if(F.col("canon")).cast("long").alias("with_canonical"),
        F.count_if(F.col("fresh")).cast("long").alias("never_crawled"),
        F.count_if(F.col("k") == "resolved_edges").cast("long").alias("resolved_edges"))
