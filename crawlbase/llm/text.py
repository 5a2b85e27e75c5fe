"""Helpers shared by the text operators: Arrow batches, word hashes and fitting on a bounded sample."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_REMEMBERED = 400_000
CHUNK_BYTES = 8 << 20


class WordHashes(dict):
    """The 64-bit hash of every word a worker has met; starts afresh when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per window of ``size`` consecutive words; fewer words make one window."""
    if len(hashes) == 0:
        return hashes
    n = max(1, len(hashes) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(size, len(hashes))):
        mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 8 MB of text, or ``size`` bytes, so that long texts don't pile up in a worker."""
    for batch in batches:
        if not batch.num_rows:
            continue
        each = max(1, int(batch.num_rows * size / max(batch.column(column).nbytes, 1)))
        for start in range(0, batch.num_rows, each):
            yield batch.slice(start, each)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, with an empty text for null."""
    return [text or "" for text in batch.column(column).to_pylist()]


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a split that never depends on the rows around."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sample_per_class(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each label, the same ones on every run.

    Takes and returns ``(doc_id, <label>)``. The size is bounded by the number of
    labels, whatever the number of rows, so the result may be broadcast.

    The ids with the smallest hashes are taken. As hashes are spread evenly, the size of a label
    tells below which hash they lie, so only about twice as many rows as wanted are ever sorted.
    """
    known = (labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .select("doc_id", label, F.xxhash64("doc_id").alias("_hash")))
    sizes = known.groupBy(label).agg(F.count("*").alias("_rows"))
    place_in_range = F.col("_hash") / 2.0 ** 64 + 0.5
    low = (known.join(F.broadcast(sizes), label)
           .where(place_in_range * F.col("_rows") <= 2 * per_class + 100))
    order = Window.partitionBy(label).orderBy("_hash", "doc_id")
    return (low.withColumn("_place", F.row_number().over(order))
            .where(F.col("_place") <= per_class).select("doc_id", label))


def fit_in_one_task(rows: DataFrame, fit: Callable[[list[tuple]], object]) -> object:
    """Run ``fit`` over a sample of bounded size in one executor task and return its model.

    Rows reach ``fit`` as tuples sorted by their first column. The model comes back
    through the driver, so its size has to be fixed by the method's parameters.
    """
    def run(batches):
        found = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        found.sort(key=lambda row: row[0])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(found))]})

    fitted = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([])
