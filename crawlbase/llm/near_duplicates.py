"""Near-duplicate texts by b-bit MinHash.

A text is the set of its windows of consecutive words. Minima of 128 hash functions over that
set serve twice: whole minima, taken in bands, put similar texts into common buckets, and their
two lowest bits, packed into 32 bytes, estimate the similarity of two texts of a bucket by
counting equal pairs of bits. Pairs whose estimate comes near the threshold are confirmed on
their full sets. Texts with equal sets are merged first and take part once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.components import components
from crawlbase.llm.text import slices, texts_of, window_hashes, word_hashes

HASHES = 128
BITS = 2
MOST_MISSED = 1e-5
ESTIMATE_DEVIATIONS = 5
GROUP_WORDS = 2_000_000

_numbers = np.random.default_rng(20)
_FACTORS = (_numbers.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _numbers.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
_LOW_BITS = np.uint64(0x5555555555555555)


def rows_per_band(similarity: float) -> int:
    """The most minima per band at which two texts of this similarity share no bucket once in 100,000 times at most."""
    fits = [rows for rows in range(1, 17) if (1 - similarity ** rows) ** (HASHES // rows) <= MOST_MISSED]
    return max(fits, default=1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's windows of ``size`` words, ASCII letters in lower case."""
    return np.unique(window_hashes(word_hashes((text or "").encode("utf-8", "replace").lower().split()), size))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    keys = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 4096):
        values = keys[start:start + 4096] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, mixed so that they don't depend on the others, in four 64-bit numbers."""
    bits = ((least * np.uint32(0x85EBCA6B)) >> np.uint32(30)).astype(np.uint64).reshape(4, 32)
    return np.bitwise_or.reduce(bits << (2 * np.arange(32, dtype=np.uint64)), axis=1)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to each of several, corrected for bits that agree by chance."""
    differing = one ^ others
    equal = 1 - np.bitwise_count((differing | (differing >> np.uint64(1))) & _LOW_BITS).sum(1) / HASHES
    chance = 1 / 2 ** BITS
    return (equal - chance) / (1 - chance)


def sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``(doc_id, n_shingles, set_id, signature, bands)`` for every row; no bands where there are no words."""
    rows = rows_per_band(similarity)
    bands = HASHES // rows
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches):
        for batch in slices(batches):
            counts, sets, signatures, keys = [], [], [], []
            for text in texts_of(batch):
                found = shingles(text, size)
                counts.append(len(found))
                if not len(found):
                    sets.append(None), signatures.append(None), keys.append(None)
                    continue
                mixed = (found ^ (found >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                sets.append(np.array([found.sum(), mixed.sum(), np.bitwise_xor.reduce(mixed)], np.uint64).tobytes())
                least = minima(found)
                signatures.append(packed(least).tobytes())
                grouped = least[:bands * rows].reshape(bands, rows).astype(np.uint64)
                key = np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    key = (key ^ grouped[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(32)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                                              pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                             schema=schema)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"))


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """``(doc_id, key, part, other)``: the texts to compare with each other, in groups of bounded size.

    A group is a bucket of a band, once for buckets with the same members. A bucket with over
    ``GROUP_WORDS`` windows is dealt into parts and each pair of parts makes a group, so no text
    is left out and no task holds more than two parts.
    """
    entries = texts.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    buckets = (entries.groupBy("key")
               .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("words"),
                    F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
               .where("members > 1")
               .groupBy("members", "words", "who").agg(F.min("key").alias("key"))
               .select("key", F.ceil(F.col("words") / GROUP_WORDS).cast("int").alias("parts")))
    mine = F.pmod(F.xxhash64("doc_id", "key"), F.col("parts")).cast("int")
    return (entries.join(buckets, "key")
            .withColumn("mine", mine)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("doc_id", "key", F.least("mine", "with").alias("part"), F.greatest("mine", "with").alias("other")))


def _links_of_group(group: pd.DataFrame, size: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts of the group whose sets reach the threshold, directly or through others."""
    group = group.drop_duplicates("doc_id")
    ids = group["doc_id"].to_numpy()
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint64).reshape(-1, 4)
    sets = [shingles(text, size) for text in group["text"]]
    sizes = np.array(list(map(len, sets)))
    ends = np.cumsum(sizes)
    kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(kinds), np.int64)
    likeness = percent / 100
    deviation = np.sqrt(likeness * (1 - likeness) / HASHES) * 4 / 3
    least = likeness - ESTIMATE_DEVIATIONS * deviation
    joined, links = np.arange(len(ids)), []
    for k in range(len(ids) - 1):
        others = k + 1 + np.flatnonzero((joined[k + 1:] != joined[k]) & (estimate(signatures[k], signatures[k + 1:]) >= least))
        if not len(others):
            continue
        own = flat[ends[k] - sizes[k]:ends[k]]
        marked[own] = 1
        common = np.array([marked[flat[ends[j] - sizes[j]:ends[j]]].sum() for j in others])
        marked[own] = 0
        for j in others[100 * common >= percent * (sizes[k] + sizes[others] - common)]:
            if joined[j] != joined[k]:
                joined[joined == joined[j]] = joined[k]
                links.append((int(ids[k]), int(ids[j])))
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``(doc_id, text)``.

    Two texts are linked when the windows of ``size`` words they share are at least ``percent``
    hundredths of all windows of either. ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the row that has it as its own. A null or empty text is linked
    with nothing; neither is a row without an id, which is kept with a null component. Rows that
    repeat an id share its component.
    """
    found = sketches(docs, size, percent / 100).checkpoint()
    filled = found.where("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    copies = (filled.select("doc_id", "set_id", "n_shingles").join(same, ["set_id", "n_shingles"])
              .select("doc_id", "first_id").where("doc_id <> first_id"))
    firsts = filled.join(same.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    members = _candidate_groups(firsts.dropDuplicates(["doc_id", "set_id"]))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(members.hint("merge"), "doc_id")
             .join(firsts.select("doc_id", "signature"), "doc_id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links_of_group(group, size, percent), columns=["a", "b"])

    links = texts.groupBy("key", "part", "other").applyInPandas(compare, "a long, b long")
    reached = components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return (found.select("doc_id", "n_shingles").join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
