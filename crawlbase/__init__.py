"""crawlbase: the data layer of a web crawler and search engine, as Spark jobs.

It merges fetched-page batches into tables of URLs, links, redirects and page
content, resolves the link graph through redirects and canonical URLs, computes
PageRank, purges URLs that keep failing together with the rows that depend on
them, and answers BM25 full-text queries. Every operator is a function from
DataFrames to DataFrames; state lives in Parquet.
"""

from crawlbase.state import CrawlState

__all__ = ["CrawlState"]
