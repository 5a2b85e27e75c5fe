"""Validity rules for page records, as one ``CASE`` expression per record.

A record that breaks a rule would abort the whole ingest call in a relational
store, so a batch holding one is refused. Rules are checked in a fixed order
and the first one broken names the reason.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, functions as F

from crawlbase.schema import MAX_URL_LENGTH

# A whole number, optionally signed and padded with spaces.
INTEGER_TEXT = r"\A *([+-]?[0-9]+) *\z"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def redirect_type_int(text: Column) -> Column:
    """The redirect status as an integer; NULL when absent or not a 32-bit whole number."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    wide = F.when(digits != "", digits).try_cast("decimal(38,0)")
    return F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))


def significant(number: Column, digits: int = 12) -> Column:
    """A number rounded to 12 significant digits, or as many as given, to order by.

    Sums that are equal in exact arithmetic can differ in their last digits with the order of
    summation; however small the numbers are, rounding this way only removes that difference.
    """
    return F.when(number.isNotNull(), F.format_string(f"%.{digits - 1}e", number)).cast("double")


def _too_long(c: Column) -> Column:
    return F.coalesce(F.length(c) > MAX_URL_LENGTH, F.lit(False))


def invalid_reason(url: Column, content: Column, old_url: Column, canonical_url: Column,
                   icon: Column, links: Column, redirect_type: Column,
                   links_not_array: Optional[Column] = None) -> Column:
    """The first rule a record breaks, or NULL when it is valid.

    Lengths count characters, not bytes. NULL or empty ``links`` is valid; a
    NULL element is not. ``links_not_array`` flags a ``links`` value that was
    present but not an array, which only raw JSON can carry.
    """
    rules = [
        ("missing_url", url.isNull()),
        ("missing_content", content.isNull()),
        ("url_too_long", _too_long(url)),
        ("old_url_too_long", _too_long(old_url)),
        ("canonical_url_too_long", _too_long(canonical_url)),
        ("icon_too_long", _too_long(icon)),
    ]
    if links_not_array is not None:
        rules.append(("links_not_array", F.coalesce(links_not_array, F.lit(False))))
    rules += [
        ("null_link", F.coalesce(F.exists(links, lambda x: x.isNull()), F.lit(False))),
        ("link_too_long", F.coalesce(F.exists(links, lambda x: F.length(x) > MAX_URL_LENGTH),
                                     F.lit(False))),
        ("bad_redirect_type", redirect_type.isNotNull() & redirect_type_int(redirect_type).isNull()),
    ]
    expr = None
    for reason, broken in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr
