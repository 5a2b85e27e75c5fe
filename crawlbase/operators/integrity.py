"""Constraint checks: keys, references, NOT NULL columns and length limits.

Parquet enforces no keys, so these checks count what a relational store would
have refused. Keys are one aggregate each; all references are looked up in one
anti-join, and all row-level checks of a table share one scan.
"""

from __future__ import annotations

from functools import reduce
from typing import Dict, List

from pyspark.sql import Column, DataFrame, functions as F

from crawlbase.schema import MAX_URL_LENGTH
from crawlbase.state import CrawlState

REFERENCES = {
    "links": ["source_url_id", "destination_url_id"],
    "redirects": ["source_url_id", "destination_url_id"],
    "pages": ["url_id"],
    "urls": ["canonical_url_id"],
}


def _counts(df: DataFrame, counted: Dict[str, Column]) -> DataFrame:
    """``(constraint_name, violations)``: one row per aggregate of ``counted``, all in one scan."""
    row = df.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(f"c{i}")
                   for i, count in enumerate(counted.values())])
    pairs = [F.struct(F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violations"))
             for i, name in enumerate(counted)]
    return row.select(F.inline(F.array(*pairs)))


def _key_violations(df: DataFrame, cols: List[str], name: str) -> DataFrame:
    """Rows with a NULL key part, or whose key another row shares."""
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    grouped = df.groupBy(*cols).agg(F.count("*").alias("n"))
    return _counts(grouped, {name: F.sum(F.when(null_key | (F.col("n") > 1), F.col("n")))})


def _missing_references(state: CrawlState) -> DataFrame:
    """``(table, column, row_id, other_id, id)`` of every non-NULL reference that names no URL row."""
    ids = state.urls.select("id").filter(F.col("id").isNotNull()).distinct()
    none = F.lit(None).cast("long")
    row_ids = {"links": ("source_url_id", "destination_url_id"), "redirects": ("source_url_id", None),
               "pages": ("url_id", None), "urls": ("id", None)}

    def references(table: str, columns: List[str]) -> DataFrame:
        row_id, other_id = row_ids[table]
        each = [F.struct(F.lit(column).alias("column"), F.col(column).cast("long").alias("id"))
                for column in columns]
        return (getattr(state, table)
                .select(F.lit(table).alias("table"), F.col(row_id).cast("long").alias("row_id"),
                        (F.col(other_id).cast("long") if other_id else none).alias("other_id"),
                        F.inline(F.array(*each)))
                .filter(F.col("id").isNotNull()))

    every = reduce(DataFrame.unionByName, [references(*item) for item in REFERENCES.items()])
    return every.join(ids, "id", "left_anti")


def _too_long(col: str) -> Column:
    return F.count_if(F.length(col) > MAX_URL_LENGTH)


def _null(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def constraint_violations(state: CrawlState, prefix: str = "crawl_") -> DataFrame:
    """One row per constraint with the number of rows that breach it, 0 included."""
    urls, links, redirects, pages = (prefix + name for name in ("urls", "links", "redirects", "pages"))
    references = {f"{prefix}{table}.{column}:fk":
                  F.count_if((F.col("table") == table) & (F.col("column") == column))
                  for table, columns in REFERENCES.items() for column in columns}
    return reduce(DataFrame.unionByName, [
        _key_violations(state.urls, ["id"], f"{urls}.id:pk"),
        _key_violations(state.urls, ["url"], f"{urls}.url:unique"),
        _key_violations(state.links, ["source_url_id", "destination_url_id"],
                        f"{links}.source_url_id,destination_url_id:pk"),
        _key_violations(state.redirects, ["source_url_id"], f"{redirects}.source_url_id:pk"),
        _key_violations(state.pages, ["url_id"], f"{pages}.url_id:pk"),
        _counts(_missing_references(state), references),
        _counts(state.urls, {
            f"{urls}.failed_tries:not_null": _null("failed_tries"),
            f"{urls}.queued:not_null": _null("queued"),
            f"{urls}.created_at:not_null": _null("created_at"),
            f"{urls}.url:max_len": _too_long("url")}),
        _counts(state.redirects, {
            f"{redirects}.redirect_type:not_null": _null("redirect_type"),
            f"{redirects}.created_at:not_null": _null("created_at")}),
        _counts(state.pages, {
            f"{pages}.content:not_null": _null("content"),
            f"{pages}.created_at:not_null": _null("created_at"),
            f"{pages}.icon:max_len": _too_long("icon")}),
    ])


def dangling_references(state: CrawlState, prefix: str = "crawl_") -> DataFrame:
    """Every row and reference column whose non-NULL id names no URL row."""
    return _missing_references(state).select(
        F.concat(F.lit(prefix), "table").alias("table_name"), F.col("column").alias("column_name"),
        "row_id", "other_id", F.col("id").alias("missing_id"))
