"""Correcting misspelt queries by the words that pages hold.

Two words one edit apart become equal when at most one character is left out of each. Both sides
are therefore listed with every character left out in turn, and joined on what remains; only the
few pairs that meet are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crawlbase.functions.text import tokens
from crawlbase.operators.search import FIELDS


def page_words(pages: DataFrame) -> DataFrame:
    """``(word, pages)``: in how many pages each word stands, in whichever field."""
    words = F.array_distinct(F.concat(*[tokens(F.col(field)) for field in FIELDS]))
    return pages.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("pages"))


def _shortened(word: str) -> Column:
    """The word itself and all that is left when one character goes."""
    return F.expr(f"array_distinct(transform(sequence(0, length({word})), "
                  f"i -> if(i = 0, {word}, concat(left({word}, i - 1), substring({word}, i + 1)))))")


def _one_edit(a: str, b: str) -> Column:
    """Whether one character added, left out or changed, or two neighbours swapped, makes ``a`` into ``b``."""
    swapped = (f"length({a}) = length({b}) and length({a}) > 1 and exists(sequence(1, length({a}) - 1), i -> {b} = "
               f"concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)))")
    return F.expr(f"levenshtein({a}, {b}) = 1 or ({swapped})")


def corrections(words: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, correction)`` for those of ``words`` that are not ``known`` (``page_words``) but one edit from one that is.

    The correction is the word of the most pages, then the smaller one in code point order.
    """
    unknown = words.select("word").distinct().join(known, "word", "left_anti")
    asked = unknown.select("word", F.explode(_shortened("word")).alias("rest"))
    near = (known.select(F.col("word").alias("other"), "pages", F.explode(_shortened("word")).alias("rest"))
            .join(asked, "rest").filter(_one_edit("word", "other")))
    return near.groupBy("word").agg(F.min(F.struct(-F.col("pages"), F.col("other").alias("other"))).alias("best")) \
        .select("word", F.col("best.other").alias("correction"))


def correct_queries(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """``(query_id, query)``: the words of each query, corrected and joined by single spaces; none without words."""
    words = queries.select("query_id", F.posexplode(tokens(F.col("query"))).alias("place", "word"))
    fixed = words.join(corrections(words, page_words(pages)), "word", "left")
    in_order = F.sort_array(F.collect_list(F.struct("place", F.coalesce("correction", "word").alias("word"))))
    return fixed.groupBy("query_id").agg(F.array_join(in_order["word"], " ").alias("query"))
