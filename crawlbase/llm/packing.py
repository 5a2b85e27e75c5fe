"""Packing of documents into training sequences of fixed length.

Pieces are dealt into groups of bounded size and best-fit within each. Sequences that are
nearly full are done. The others become items themselves and are packed again in fewer
groups, until one group holds what is left or another round brings nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.text import slices, texts_of

GROUP_ITEMS = 20_000
SLACK = 4
NO_ID = np.iinfo(np.int64).min
FIELDS = 5


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions: longest items first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def pieces(docs: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], end_id: int, capacity: int) -> DataFrame:
    """``(fill, members)`` per piece: its length, and doc_id, piece, start, length and crc32 as 64-bit numbers.

    Only documents longer than ``capacity`` are cut, with the short piece first.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches):
        encode = make_encoder()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch)):
                ids = encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((NO_ID if doc_id is None else doc_id, k, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
            yield pa.RecordBatch.from_pydict({"fill": pa.array([row[3] for row in rows], pa.int64()),
                                              "members": [np.array(row, np.int64).tobytes() for row in rows]})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "fill long, members binary"))


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Sequences ``(fill, members)`` of at most ``capacity`` from items of the same form."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        lengths, members = group["fill"].to_numpy(), group["members"].to_numpy()
        bins = best_fit(lengths, capacity)
        return pd.DataFrame({"fill": [int(lengths[each].sum()) for each in bins],
                             "members": [b"".join(members[each]) for each in bins]})

    nearly_full = F.col("fill") >= capacity - SLACK
    items = items.checkpoint()
    done = items.where(nearly_full)
    left = items.where(~nearly_full)
    count, level = left.count(), 0
    while count:
        groups, level = math.ceil(count / GROUP_ITEMS), level + 1
        dealt = F.pmod(F.xxhash64("members", F.lit(level)), F.lit(groups))
        packed = left.groupBy(dealt.alias("group")).applyInPandas(fit, "fill long, members binary").checkpoint()
        open_bins = packed.where(~nearly_full)
        before, count = count, open_bins.count()
        if groups == 1 or count > 0.98 * before:
            done = done.union(packed)
            break
        done, left = done.union(packed.where(nearly_full)), open_bins
    return done


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with the sequence it went to and its place there, without gaps."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tables = [np.frombuffer(members, np.int64).reshape(-1, FIELDS) for members in batch["members"].to_pylist()]
            counts = list(map(len, tables))
            offsets = np.concatenate([np.cumsum(table[:, 3]) - table[:, 3] for table in tables])
            found = np.concatenate(tables)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0], mask=found[:, 0] == NO_ID), *(pa.array(found[:, k]) for k in range(1, FIELDS)),
                 pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)), pa.array(offsets)], names)

    return (sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
            .mapInArrow(run, ", ".join(f"{name} long" for name in names)))


def pack_documents(docs: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """Where every piece of every document of ``(doc_id, text)`` lies in the packed sequences.

    ``end_id`` closes each document, so a null or empty text takes one token.
    """
    return packed_pieces(pack(pieces(docs, make_encoder, end_id, capacity), capacity))
