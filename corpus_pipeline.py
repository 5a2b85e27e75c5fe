"""Prepares a text corpus for training: language, quality, near copies, then packing.

Each stage takes all documents its predecessor kept. All but the last return documents with
their columns unchanged; the last returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlbase.llm import jobs
from crawlbase.session import new_output_dir

STAGES = [
    ("language", jobs.keep_known_languages),
    ("quality", jobs.keep_good_documents),
    ("near copies", jobs.keep_one_of_near_copies),
    ("packing", jobs.pack_kept_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        written = new_output_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
