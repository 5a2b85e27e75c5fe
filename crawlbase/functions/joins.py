"""Joins on columns that most rows leave NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def left_join_optional(rows: DataFrame, other: DataFrame, key: str, dealt_by: str) -> DataFrame:
    """Left join on ``key``, where rows without a key are spread over all tasks.

    A plain left join sends every row whose key is NULL to one task. Here those rows are dealt by
    ``dealt_by``, a column of ``rows`` of the key's type, and match nothing. The result has the
    columns of ``rows``, then those of ``other`` but for its key.
    """
    left = rows.withColumn("_key", F.coalesce(key, dealt_by)).withColumn("_set", F.col(key).isNotNull())
    right = other.withColumnRenamed(key, "_other_key")
    matches = F.col("_set") & (F.col("_key") == F.col("_other_key"))
    return left.join(right, matches, "left").drop("_key", "_set", "_other_key")
