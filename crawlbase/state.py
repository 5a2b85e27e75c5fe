"""The crawl state: five keyed tables held as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Optional

from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class CrawlState:
    """URLs, links, redirects, pages and ranks, plus the next unused URL id.

    The tables are immutable; every operator returns a new state. ``next_id``
    is the smallest id no row of any table names, so ids of purged URLs are
    never handed out again. ``None`` means "derive it from the tables".
    """

    urls: DataFrame
    links: DataFrame
    redirects: DataFrame
    pages: DataFrame
    ranks: DataFrame
    next_id: Optional[int] = None

    def with_tables(self, **tables) -> "CrawlState":
        return replace(self, **tables)

    def resolve_next_id(self) -> int:
        """``next_id`` if known, else one more than every id any table names.

        Dangling ids (a link or pointer to an id with no URL row) count too, so
        a new URL never silently inherits a stale reference.
        """
        if self.next_id is not None:
            return self.next_id
        parts = [
            self.urls.select(F.greatest("id", "canonical_url_id").alias("m")),
            self.links.select(F.greatest("source_url_id", "destination_url_id").alias("m")),
            self.redirects.select(F.greatest("source_url_id", "destination_url_id").alias("m")),
            self.pages.select(F.col("url_id").alias("m")),
            self.ranks.select(F.col("url_id").alias("m")),
        ]
        maxima = parts[0].agg(F.max("m").alias("m"))
        for p in parts[1:]:
            maxima = maxima.unionByName(p.agg(F.max("m").alias("m")))
        top = maxima.agg(F.max("m")).first()[0]
        return 1 if top is None else int(top) + 1
