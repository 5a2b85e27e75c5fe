"""Handing out URL ids the way a database sequence would, but in parallel.

New URLs are numbered consecutively from the state's ``next_id`` in the order
of (first batch that mentions them, hash bucket of the URL, URL). Because the
batch is the major key, applying batches in several groups numbers exactly as
applying them all at once, which keeps streaming and batch ingest identical.

The number of every row is a sum of offsets computed level by level, each with
a window partitioned by the level above: days, batches within a day, hash
buckets within a batch, URLs within a bucket. Only the first level, one row per
calendar day, is a single-partition window, and a large batch is spread over
``buckets`` partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _exclusive_offsets(counts: DataFrame, part: list, order: list, out: str) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(out, F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")


def number_new_urls(new: DataFrame, start: int, buckets: int = 64) -> DataFrame:
    """``(url, first_at, first_batch, id)`` for ``new`` rows, ids from ``start``.

    ``(url, first_batch)`` must be unique; the same URL may be numbered again
    for a later batch (a URL that was purged and then rediscovered).
    """
    base = (new.select("url", "first_at", "first_batch")
            .withColumn("day", F.to_date("first_at"))
            .withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(buckets))))
    days = _exclusive_offsets(base.groupBy("day").agg(F.count("*").alias("n")),
                              [], ["day"], "day_off")
    batches = _exclusive_offsets(
        base.groupBy("day", "first_at", "first_batch").agg(F.count("*").alias("n")),
        ["day"], ["first_at", "first_batch"], "batch_off")
    bucket_off = _exclusive_offsets(
        base.groupBy("first_at", "first_batch", "bucket").agg(F.count("*").alias("n")),
        ["first_at", "first_batch"], ["bucket"], "bucket_off")
    within = Window.partitionBy("first_at", "first_batch", "bucket").orderBy("url")
    numbered = (base.withColumn("rn", F.row_number().over(within))
                .join(days, "day")
                .join(batches, ["day", "first_at", "first_batch"])
                .join(bucket_off, ["first_at", "first_batch", "bucket"]))
    return numbered.select(
        "url", "first_at", "first_batch",
        (F.lit(start) + F.col("day_off") + F.col("batch_off") + F.col("bucket_off")
         + F.col("rn") - 1).cast("long").alias("id"))
