"""Typed Parquet tables: the crawl state and the feeds that change it.

Every table is read with a fixed schema, so a missing column is NULL rather
than an inferred surprise, and a missing table starts empty.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from crawlbase import schema as S
from crawlbase.session import new_output_dir
from crawlbase.state import CrawlState

STATE_SCHEMAS = {
    "urls": S.URLS,
    "links": S.LINKS,
    "redirects": S.REDIRECTS,
    "pages": S.PAGES,
    "ranks": S.RANKS,
}

# File names of a state exported from the crawl database.
SNAPSHOT_FILES = {
    "urls": "crawl_urls.parquet",
    "links": "crawl_links.parquet",
    "redirects": "crawl_redirects.parquet",
    "pages": "crawl_pages.parquet",
    "ranks": "crawl_page_rank.parquet",
}

#: Of written tables. Page text, which is most of a state, takes less room so than with Spark's default.
COMPRESSION = "zstd"

# File names of a state written by ``write_state``.
STATE_FILES = {name: name for name in STATE_SCHEMAS}


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark plans as empty, so that nothing is moved to be joined with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``path`` read as Parquet with ``schema``; an empty table if it is absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing one fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return no_rows(spark, schema)
        raise


def read_state(spark: SparkSession, folder: str,
               files: Mapping[str, str] = STATE_FILES,
               next_id: Optional[int] = None) -> CrawlState:
    """The five state tables stored under ``folder``."""
    folder = folder.rstrip("/")
    tables = {name: read_table(spark, f"{folder}/{files[name]}", sch)
              for name, sch in STATE_SCHEMAS.items()}
    if next_id is None:
        stored = read_table(spark, f"{folder}/next_id",
                            T.StructType([T.StructField("next_id", T.LongType())]))
        row = stored.first()
        next_id = None if row is None else int(row[0])
    return CrawlState(next_id=next_id, **tables)


def read_snapshot(spark: SparkSession, folder: str) -> CrawlState:
    """A state exported from the crawl database (``crawl_urls.parquet`` ...)."""
    return read_state(spark, folder, SNAPSHOT_FILES)


def write_state(state: CrawlState, folder: str, *, sort: bool = True) -> CrawlState:
    """Write every table under ``folder`` and return the state read back.

    ``folder`` must be new: Spark cannot overwrite a table it is reading, and a
    new folder per version makes a retried write harmless. Rows are sorted by
    their key within each file so Parquet min/max statistics skip row groups on
    point and range reads, as an index would.
    """
    folder = folder.rstrip("/")
    keys = {"urls": ["id"], "links": ["source_url_id", "destination_url_id"],
            "redirects": ["source_url_id"], "pages": ["url_id"], "ranks": ["url_id"]}
    next_id = state.resolve_next_id()
    for name in STATE_SCHEMAS:
        df = getattr(state, name).select([f.name for f in STATE_SCHEMAS[name].fields])
        if sort:
            df = df.sortWithinPartitions(*keys[name])
        df.write.mode("errorifexists").parquet(f"{folder}/{name}", compression=COMPRESSION)
    spark = state.urls.sparkSession
    spark.createDataFrame([(next_id,)], "next_id long").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{folder}/next_id")
    return read_state(spark, folder, STATE_FILES, next_id=next_id)


def written(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` as a table of their own, for those that many joins read.

    They take less room than in a checkpoint, and Spark knows their size, so that few rows are sent to
    a large table and not the large table to them.
    """
    path = new_output_dir(rows.sparkSession, kind)
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.RECORDS)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.PAYLOADS)


def read_failures(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.FAILURES)


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.QUERIES)


def publish_page_rank(state: CrawlState, ranks: DataFrame) -> CrawlState:
    """Replace the whole rank table; URLs absent from ``ranks`` lose their row."""
    return state.with_tables(ranks=ranks.select(
        F.col("url_id").cast("long"), F.col("rank").cast("double")))
