"""Operators over the crawl state: each takes and returns DataFrames."""
