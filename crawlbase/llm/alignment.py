"""How the tokens of one tokenizer line up with those of another over the same texts.

Both token sequences of a text cover the same bytes. For each token's start an as-of join finds the
token of the other side that covers it; both directions together give all overlapping pairs. Where
two overlapping tokens end at one byte, both sides have a border: such pairs are links, and the
borders cut the text into groups of tokens that stand for the same bytes.

How often each pair of ids is linked is counted over the whole corpus, in a Spark table. Texts
travel in parcels of a few megabytes that list each of their pairs once, so the counts are joined
with far fewer rows than there are tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.text import slices, texts_of
from crawlbase.llm.tokens import byte_level_encoder, byte_level_tokens, piece_encoder

# A function from texts to the ids of each one's tokens, none if they don't spell it out; and each id's bytes.
Side = tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]
PARCEL_BYTES = 1 << 20

PARCEL = """docs array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_overlaps: bigint, groups_sha256: string>>,
            links array<int>, pairs array<struct<a: int, b: int, n: bigint>>"""


def byte_level_side(definition: str) -> Side:
    """A byte-level BPE tokenizer, from its JSON definition, applied to a space and the text."""
    encode = byte_level_encoder(definition)
    return (lambda texts: [np.frombuffer(encode(f" {text}") if text else b"", np.uint32) for text in texts]), \
        byte_level_tokens(definition)


def sentencepiece_side(model: bytes) -> Side:
    """A SentencePiece BPE model, which puts a space before the text itself."""
    encode, spelled = piece_encoder(model)

    def checked(text: str) -> np.ndarray:
        ids = encode(text)
        return ids if b"".join([spelled[k] for k in ids]) == f" {text}".encode() else ids[:0]

    return (lambda texts: [checked(text) for text in texts]), spelled


def _tokens(found: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, id and first and last byte, counted from the first document's start."""
    ids = np.concatenate([*found, np.zeros(0, np.uint32)])
    ends = np.cumsum(sizes[ids])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(found)), [len(each) for each in found]),
                         "start": ends - sizes[ids], "end": ends, "id": ids.astype(np.int64), "token": np.arange(len(ids))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The rows in ``a`` and in ``b`` of all pairs of tokens that share a byte."""
    def covering(starts: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
        return pd.merge_asof(starts[["doc", "start"]], other[["doc", "start", "token"]], on="start", by="doc")["token"].to_numpy()

    of_a, of_b = covering(a, b), covering(b, a)
    # Pairs that start together are found from both sides.
    later = np.flatnonzero(a["start"].to_numpy()[of_b] != b["start"].to_numpy())
    return np.concatenate([a["token"], of_b[later]]), np.concatenate([of_a, later])


class _Speller:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_a: int, n_b: int):
        self.parts = np.array([f"{k}{mark}".encode() for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for k in range(n)], object)
        self.n_a, self.n_b = n_a, n_b

    def spell(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """``a_last`` and ``b_last`` tell which tokens end a group."""
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # A token stands behind all tokens of its own side before it and of the other side's earlier groups.
        a_before = np.append(0, np.cumsum(np.bincount(b_group)))[a_group]
        b_before = np.cumsum(np.bincount(a_group))[b_group]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + a_before] = a + self.n_a * a_last
        order[np.arange(len(b)) + b_before] = b + 2 * self.n_a + self.n_b * b_last
        return b"".join(self.parts[order])[:-1]


def _parcels(docs: DataFrame, make_a: Callable[[], Side], make_b: Callable[[], Side]) -> DataFrame:
    """Aligned texts in rows of ``PARCEL``: ``links`` are places in the parcel's list of ``pairs``."""
    def run(batches):
        (encode_a, bytes_a), (encode_b, bytes_b) = make_a(), make_b()
        sizes_a, sizes_b = (np.array([len(token) for token in spelled]) for spelled in (bytes_a, bytes_b))
        speller = _Speller(len(bytes_a), len(bytes_b))
        for batch in slices(batches, size=PARCEL_BYTES):
            texts = texts_of(batch)
            ids_a, ids_b = encode_a(texts), encode_b(texts)
            for k in range(len(texts)):
                if not len(ids_a[k]) or not len(ids_b[k]):
                    ids_a[k] = ids_b[k] = np.zeros(0, np.uint32)
            a, b = _tokens(ids_a, sizes_a), _tokens(ids_b, sizes_b)
            in_a, in_b = overlaps(a, b)
            together = a["end"].to_numpy()[in_a] == b["end"].to_numpy()[in_b]
            a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_last[in_a[together]] = b_last[in_b[together]] = 1
            # Linked tokens come in the same order on both sides.
            linked = np.flatnonzero(a_last)
            codes = a["id"].to_numpy()[linked] << 32 | b["id"].to_numpy()[np.flatnonzero(b_last)]
            links, kinds = pd.factorize(codes)
            counts = np.bincount(links, minlength=len(kinds))
            docs_of_a = a["doc"].to_numpy()
            n_overlaps, n_groups = (np.bincount(docs_of_a[tokens], minlength=len(texts)) for tokens in (in_a, linked))
            rows, at_a, at_b = [], 0, 0
            for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
                n_a, n_b = len(ids_a[k]), len(ids_b[k])
                of_a, of_b = slice(at_a, at_a + n_a), slice(at_b, at_b + n_b)
                spelled = speller.spell(ids_a[k], ids_b[k], a_last[of_a], b_last[of_b]) if n_a else b""
                rows.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": int(n_groups[k]), "n_overlaps": int(n_overlaps[k]),
                             "groups_sha256": sha256(spelled).hexdigest() if n_a else ""})
                at_a, at_b = at_a + n_a, at_b + n_b
            found = pa.StructArray.from_arrays([pa.array((kinds >> 32).astype(np.int32)), pa.array((kinds & 0xFFFFFFFF).astype(np.int32)),
                                                pa.array(counts)], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([
                pa.array([rows], DOCS), pa.ListArray.from_arrays([0, len(links)], pa.array(links.astype(np.int32))),
                pa.ListArray.from_arrays([0, len(kinds)], found)], ["docs", "links", "pairs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PARCEL)


DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                           ("n_overlaps", pa.int64()), ("groups_sha256", pa.string())]))


def pair_counts(parcels: DataFrame) -> DataFrame:
    """``(a, b, n, best)``: how many links each pair of ids has, and whether no other pair with that ``b`` has more."""
    counts = (parcels.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("n")))
    # A common id may have very many partners, so its highest count comes from an aggregate, not a window.
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def align(docs: DataFrame, make_a: Callable[[], Side], make_b: Callable[[], Side]) -> DataFrame:
    """Per document of ``(doc_id, text)``: the numbers of its tokens, groups and links, and how usual its links are.

    ``n_best`` counts the links that are the most frequent ones of their ``b`` id in the corpus, and
    ``count_sum`` adds up the corpus counts of all its links. ``groups_sha256`` is the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``. A text has no tokens, zeros and an empty digest if it
    is null or empty, or if a side's tokens don't spell it out. Whole texts are aligned; repeated
    rows count each.
    """
    parcels = _parcels(docs, make_a, make_b).withColumn("parcel", F.monotonically_increasing_id()).checkpoint()
    known = (parcels.select("parcel", F.posexplode("pairs").alias("place", "pair"))
             .select("parcel", "place", "pair.a", "pair.b").join(pair_counts(parcels).checkpoint(), ["a", "b"])
             .groupBy("parcel").agg(F.collect_list(F.struct("place", "n", "best")).alias("known")))

    def sum_up(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                docs, links, known = batch["docs"][k].values, batch["links"][k].values.to_numpy(), batch["known"][k].values
                counts, best = np.zeros((2, 1 + (links.max() if len(links) else 0)), np.int64)
                if known is not None:
                    place = known.field("place").to_numpy()
                    counts[place], best[place] = known.field("n").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                n_links = docs.field("n_groups").to_numpy()
                ends = np.cumsum(n_links)
                totals = [np.append(0, np.cumsum(values[links]))[np.stack([ends - n_links, ends])] for values in (best, counts)]
                fields = {name: docs.field(name) for name in ("doc_id", "n_a", "n_b", "n_groups")}
                fields |= {"n_links": docs.field("n_groups"), "n_best": totals[0][1] - totals[0][0], "count_sum": totals[1][1] - totals[1][0],
                           "groups_sha256": docs.field("groups_sha256"), "n_overlaps": docs.field("n_overlaps")}
                yield pa.RecordBatch.from_pydict(fields)

    return (parcels.join(known, "parcel", "left").select("docs", "links", "known").mapInArrow(
        sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long"))
