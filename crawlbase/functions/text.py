"""Tokenizing text for the full-text index and for queries."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A token is a maximal run of Unicode letters and digits (general categories L
# and N); everything else separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """The lower-cased tokens of ``text`` in order; NULL text gives an empty array.

    Each letter is mapped by itself: the two letters whose lower case depends on their place or
    takes two characters are replaced first.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(F.translate(t, "Σİ", "σi")))
