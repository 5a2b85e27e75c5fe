"""A full-text index that is kept: a change of pages costs what the changed pages cost.

The index is a folder of layers, one per update. A layer is only ever added, so the stored entries
of unchanged pages stay as they are and are never tokenized again:

* ``texts``: the entries of the pages that the update wrote, one row per page field with all its terms,
  so that an update moves few rows;
* ``stale``: the pages whose entries in earlier layers no longer count;
* ``terms`` and ``fields``: by how much the update changed each term's document frequency, and each
  field's number of pages and of tokens. Current values are sums over all layers.

``fields`` is written last: a layer without it never happened, and the next update replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from crawlbase.operators.search import FIELDS, field_terms, score_postings, top_by_score
from crawlbase.sources.tables import read_table

LAYER = T.StructField("layer", T.LongType())
TEXTS = T.StructType([T.StructField("url_id", T.LongType()), T.StructField("field", T.StringType()),
                      T.StructField("field_len", T.LongType()),
                      T.StructField("terms", T.ArrayType(T.StructType([
                          T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))), LAYER])
STALE = T.StructType([T.StructField("url_id", T.LongType()), LAYER])
TERMS = T.StructType([T.StructField("field", T.StringType()), T.StructField("term", T.StringType()),
                      T.StructField("df", T.LongType()), LAYER])
FIELD_SUMS = T.StructType([T.StructField("field", T.StringType()), T.StructField("docs", T.LongType()),
                           T.StructField("tokens", T.LongType()), LAYER])


def page_changes(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(written, gone)``: the pages of ``after`` whose text is new, and the ids that it no longer has.

    Only ids and digests of the texts are compared, so unchanged text is not moved.
    """
    def digests(pages: DataFrame, name: str) -> DataFrame:
        return pages.select("url_id", F.sha2(F.to_json(F.struct(*FIELDS)), 256).alias(name))

    both = digests(before, "old").join(digests(after, "new"), "url_id", "full_outer").checkpoint(eager=True)
    changed = both.filter(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
    return (after.join(changed.select("url_id"), "url_id", "left_semi"),
            both.filter(F.col("new").isNull()).select("url_id"))


class TextIndex:
    """The index stored in ``folder``, a folder of its own that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, table: str, schema: T.StructType, last: int | None) -> DataFrame:
        stored = read_table(self.spark, f"{self.folder}/{table}", schema)
        return stored if last is None else stored.filter(F.col("layer") <= last)

    def _write(self, rows: DataFrame, table: str, layer: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/layer={layer}")

    def last_layer(self) -> int:
        """The number of the newest complete layer; -1 for an empty index."""
        last = self._read("fields", FIELD_SUMS, None).agg(F.max("layer")).first()[0]
        return -1 if last is None else last

    def _entries(self, last: int) -> DataFrame:
        """The entries that count after layer ``last``, one row per page field."""
        stale = (self._read("stale", STALE, last).groupBy(F.col("url_id").alias("_page"))
                 .agg(F.max("layer").alias("_since")))
        return self._read("texts", TEXTS, last).join(
            stale, (F.col("url_id") == F.col("_page")) & (F.col("layer") < F.col("_since")), "left_anti")

    def update(self, written: DataFrame, gone: DataFrame | None = None) -> int:
        """Index the pages ``written`` afresh and forget those ``gone`` (``url_id``); returns the new layer's number."""
        last = self.last_layer()
        layer = last + 1
        stale = written.select("url_id")
        stale = (stale if gone is None else stale.unionByName(gone.select("url_id"))).distinct()
        self._write(field_terms(written), "texts", layer)
        self._write(stale, "stale", layer)
        added, removed = self.changed_entries(layer)
        signed = added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))
        terms = (signed.select("field", F.explode("terms.term").alias("term"), "sign").groupBy("field", "term").agg(F.sum("sign").alias("df"))
                 .filter("df != 0"))
        self._write(terms, "terms", layer)
        names = self.spark.createDataFrame([(field,) for field in FIELDS], "field string")
        sums = signed.groupBy("field").agg(
            F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("field_len")).alias("tokens"))
        self._write(names.join(sums, "field", "left").fillna(0), "fields", layer)
        return layer

    def changed_entries(self, layer: int) -> tuple[DataFrame, DataFrame]:
        """``(added, removed)``: the entries that a layer brought, and the earlier ones that it replaced, one row per page field."""
        stale = self._read("stale", STALE, layer).filter(F.col("layer") == layer).select("url_id")
        return (self._read("texts", TEXTS, layer).filter(F.col("layer") == layer).drop("layer"),
                self._entries(layer - 1).join(stale, "url_id", "left_semi").drop("layer"))

    def postings(self) -> DataFrame:
        """``(url_id, field, term, tf, field_len)`` of all pages."""
        return (self._entries(self.last_layer()).select("url_id", "field", F.explode("terms").alias("t"), "field_len")
                .select("url_id", "field", "t.*", "field_len"))

    def term_df(self) -> DataFrame:
        """``(field, term, df)``: the pages that hold each term."""
        return (self._read("terms", TERMS, self.last_layer()).groupBy("field", "term")
                .agg(F.sum("df").alias("df")).filter("df > 0"))

    def field_stats(self) -> DataFrame:
        """``(field, docs, avg_len)`` of every field that holds text."""
        sums = self._read("fields", FIELD_SUMS, self.last_layer()).groupBy("field").agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.filter("docs > 0").select("field", "docs", (F.col("tokens") / F.col("docs")).alias("avg_len"))

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """``(query_id, position, url_id, score)``: the ``k`` best pages per query by BM25."""
        return top_by_score(score_postings(self.postings(), self.term_df(), self.field_stats(), queries), k)


def posting_changes(index: TextIndex, layer: int, old_urls: DataFrame, new_urls: DataFrame) -> DataFrame:
    """``(url, field, term, old_tf, new_tf)``: the counts that a layer changed, for copies of the index to apply.

    Pages are known by their URL, so one that was deleted and came back under another id is the same
    page. A count of 0 means that the page lacks the term.
    """
    added, removed = index.changed_entries(layer)

    def named(entries: DataFrame, urls: DataFrame, old: str, new: str) -> DataFrame:
        return (entries.join(urls.select(F.col("id").alias("url_id"), "url"), "url_id")
                .select("url", "field", "terms", F.lit(old).alias("old"), F.lit(new).alias("new")))

    # Whole page fields are brought together by URL; their terms are compared where they then are.
    both = (named(removed, old_urls, 1, 0).unionByName(named(added, new_urls, 0, 1)).repartition("url")
            .select("url", "field", F.explode("terms").alias("t"), "old", "new")
            .select("url", "field", "t.term", (F.col("t.tf") * F.col("old")).alias("old_tf"),
                    (F.col("t.tf") * F.col("new")).alias("new_tf")))
    return (both.groupBy("url", "field", "term").agg(F.sum("old_tf").alias("old_tf"), F.sum("new_tf").alias("new_tf"))
            .filter("old_tf != new_tf"))
