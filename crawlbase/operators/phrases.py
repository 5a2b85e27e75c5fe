"""Phrase search: the pages that hold a query's words side by side.

Pages and phrases are compared by pairs of neighbouring words, which are far rarer than words. A
pair of the page that equals the pair at place ``i`` of a phrase lets the phrase begin ``i`` words
earlier; it stands where all its pairs name the same beginning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, functions as F

from crawlbase.functions.rules import significant
from crawlbase.functions.text import tokens
from crawlbase.operators.best_pages import Phrases, best_pages
from crawlbase.operators.search import B, K1, field_tokens, spaced_texts, term_weights, top_k_per_query


def _pairs(words: str):
    """``(place, word, next)`` for every word of an array; the last one has no next."""
    return F.posexplode(F.arrays_zip(F.col(words).alias("word"), F.expr(f"slice({words}, 2, greatest(size({words}) - 1, 0))")
                                     .alias("next"))).alias("place", "pair")


def phrase_matches(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, url_id, occurrences)``: how often each page holds the words of a query in a row.

    Places are counted over title, description and content; a phrase lies within one of them, and
    places may overlap. Queries without a word match nothing.
    """
    phrases = queries.select("query_id", tokens(F.col("query")).alias("words")).filter("size(words) > 0")
    asked = (phrases.select("query_id", F.size("words").alias("size"), _pairs("words"))
             .select("query_id", "size", F.col("place").alias("offset"), "pair.word", "pair.next"))
    stored = (field_tokens(pages).select("url_id", "field", _pairs("tokens"))
              .select("url_id", "field", "place", F.col("pair.word").alias("word"), F.col("pair.next").alias("follower")))
    single = asked.filter("size = 1").drop("next")
    several = asked.filter("next is not null").withColumnRenamed("next", "follower")
    # Words that no phrase asks for are dropped before the pages' words are dealt out.
    found = (stored.join(single, "word").select("query_id", "url_id", "field", F.col("place").alias("start"), F.lit(1).alias("needed"))
             .unionByName(stored.filter("follower is not null").join(several, ["word", "follower"]).select(
                 "query_id", "url_id", "field", (F.col("place") - F.col("offset")).alias("start"), (F.col("size") - 1).alias("needed"))))
    return (found.groupBy("query_id", "url_id", "field", "start", "needed").agg(F.count("*").alias("held"))
            .filter("held = needed").groupBy("query_id", "url_id").agg(F.count("*").alias("occurrences")))


def phrase_search(pages: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, position, url_id, occurrences, score)``: the ``k`` best pages by BM25 that hold the query as a phrase.

    Scores equal to nine significant digits tie; ties go to the smaller id.
    """
    weights, averages = term_weights(pages, queries)
    phrases = queries.select("query_id", tokens(F.col("query")).alias("words")).filter("size(words) > 0")
    found = best_pages(weights, phrases, pages.withColumn("texts", spaced_texts()), F.col("url_id"), k,
                       partial(Phrases, averages=averages, k1=K1, b=B, digits=9))
    return (top_k_per_query(found, k, F.desc(significant(F.col("score"), 9)), F.asc("url_id"))
            .select("query_id", "position", "url_id", "occurrences", "score"))
