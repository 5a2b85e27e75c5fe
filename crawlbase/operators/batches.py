"""Crawl batches: copies, validity, application order and per-URL winners.

A batch is every record of one ``batch_id``. Batches are applied one by one in
``(submitted_at, batch_id)`` order, each with ``now = submitted_at``, and each
all-or-nothing: one invalid record refuses the whole batch. Inside a batch only
the lowest ``batch_pos`` record per URL (the winner) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crawlbase.functions.rules import invalid_reason, redirect_type_int
from crawlbase.sources.tables import written

PAGE_FIELDS = ["old_url", "title", "description", "content", "icon", "metadata", "links",
               "redirect_type", "canonical_url"]
#: What a page shows, which is joined to the pages that are written in the end and not moved before.
PAGE_TEXT = ["title", "description", "content", "metadata", "icon"]
RECORD = ["batch_id", "submitted_at", "url", "batch_pos"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(batch_id, batch_pos)``: a batch delivered twice counts once."""
    return records.dropDuplicates(["batch_id", "batch_pos"])


def checked_records(records: DataFrame) -> DataFrame:
    """``(batch_id, batch_pos, submitted_at, url, reason)``, one row per distinct record.

    Rules are checked before copies are dropped, so page text never enters the shuffle.
    """
    return distinct_records(with_reason(records)
                            .select("batch_id", "batch_pos", "submitted_at", "url", "reason"))


def with_reason(records: DataFrame, links_not_array: str = None) -> DataFrame:
    """``records`` plus ``reason``: the first validity rule broken, NULL if valid."""
    return records.withColumn("reason", invalid_reason(
        F.col("url"), F.col("content"), F.col("old_url"), F.col("canonical_url"),
        F.col("icon"), F.col("links"), F.col("redirect_type"),
        F.col(links_not_array) if links_not_array else None))


def validate_records(records: DataFrame) -> DataFrame:
    """``(batch_id, batch_pos, valid, reason)`` per distinct record."""
    return checked_records(records).select("batch_id", "batch_pos", F.col("reason").isNull().alias("valid"),
                                           "reason")


def validate_batch(rows: DataFrame):
    """``(valid, rejected)``: the records that pass every rule, and the others with a reason."""
    checked = with_reason(rows)
    return (checked.filter(F.col("reason").isNull()).drop("reason"),
            checked.filter(F.col("reason").isNotNull()))


def batch_validity(checked: DataFrame) -> DataFrame:
    """``(batch_id, applied)``: true when every record of the batch is valid."""
    return checked.groupBy("batch_id").agg(
        (F.count_if(F.col("reason").isNotNull()) == 0).alias("applied"))


def applied_winners(records: DataFrame) -> DataFrame:
    """Winners of the batches whose records are all valid.

    Copies of a record are identical, so the winner (a minimum) doesn't change
    with them, and no deduplication shuffle is needed. The ids of refused
    batches are written first: Spark then knows how few they are, and the
    records are shuffled only once, by ``(batch_id, url)``, combining map-side.
    Winners come without page text; ``with_page_text`` adds it. Records that
    already have their ``reason`` are not checked again.
    """
    fields = ["batch_pos"] + [field for field in PAGE_FIELDS if field not in PAGE_TEXT]
    checked = records if "reason" in records.columns else with_reason(records)
    grouped = (checked.groupBy("batch_id", "submitted_at", "url")
               .agg(F.min(F.struct(*fields)).alias("w")))
    refused = written(checked.filter(F.col("reason").isNotNull()).select("batch_id").distinct(), "refused")
    ok = grouped.join(refused, "batch_id", "left_anti")
    return ok.select("batch_id", "submitted_at", "url",
                     *[F.col(f"w.{f}").alias(f) for f in fields]) \
        .withColumn("redirect_type", redirect_type_int(F.col("redirect_type")))


def with_page_text(winners: DataFrame, records: DataFrame) -> DataFrame:
    """``winners``, each named once by the columns ``RECORD``, with the ``PAGE_TEXT`` of their records."""
    return winners.join(records.select(*RECORD, *PAGE_TEXT), RECORD).dropDuplicates(RECORD)


def dedupe_winners(records: DataFrame) -> DataFrame:
    """``(batch_id, url, batch_pos)`` of the winner per batch and URL, valid or not.

    A NULL url forms one group of its own.
    """
    return (distinct_records(records).groupBy("batch_id", "url")
            .agg(F.min("batch_pos").alias("batch_pos")))


def batch_audit(records: DataFrame) -> DataFrame:
    """Per batch: arrival time, size, distinct URLs, whether it applies, and its turn."""
    per_batch = checked_records(records).groupBy("batch_id").agg(
        F.min("submitted_at").alias("submitted_at"),
        F.count("*").alias("records"),
        F.count_distinct("url").alias("distinct_urls"),
        (F.count_if(F.col("reason").isNotNull()) == 0).alias("applied"))
    return with_apply_order(per_batch).select(
        "batch_id", "submitted_at", "records", "distinct_urls", "applied", "apply_order")


def with_apply_order(batches: DataFrame) -> DataFrame:
    """``batches`` (one row per batch) plus its 1-based turn by ``(submitted_at, batch_id)``.

    Numbered by calendar day first (one row per day, a tiny single-partition
    window) and then within each day, so no window holds every batch.
    """
    dated = batches.withColumn("_day", F.to_date("submitted_at"))
    days = (dated.groupBy("_day").agg(F.count("*").alias("_n"))
            .withColumn("_day_off", F.coalesce(F.sum("_n").over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop("_n"))
    within = Window.partitionBy("_day").orderBy("submitted_at", "batch_id")
    return (dated.join(days, "_day")
            .withColumn("apply_order", (F.col("_day_off") + F.row_number().over(within)).cast("int"))
            .drop("_day", "_day_off"))


def refused_records(records: DataFrame) -> DataFrame:
    """Every distinct record of a refused batch, with its reason (NULL if it was fine)."""
    checked = checked_records(records)
    bad = batch_validity(checked).filter(~F.col("applied")).select("batch_id")
    return checked.join(bad, "batch_id", "left_semi").select("batch_id", "batch_pos", "url", "reason")


def link_target_discovery(records: DataFrame, urls: DataFrame) -> DataFrame:
    """Link targets of applied winners unknown to ``urls``, first sighting and linking pages."""
    w = applied_winners(records)
    targets = (w.select("url", "submitted_at", F.explode(F.array_distinct("links")).alias("target"))
               .filter(F.col("target").isNotNull()))
    unknown = targets.join(urls.select(F.col("url").alias("target")), "target", "left_anti")
    return unknown.groupBy(F.col("target").alias("url")).agg(
        F.min("submitted_at").alias("first_seen_at"),
        F.count_distinct("url").alias("linking_pages"))
