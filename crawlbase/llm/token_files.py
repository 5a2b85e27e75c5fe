"""Token ids in binary files, coded with one canonical Huffman code of limited length.

A file is a row of independent segments. Each holds the ids and token counts of its documents,
a checkpoint (the bit where it begins) for every block of 512 tokens, and the bits. The code's
lengths, from which canonical codes follow, open every file. Blocks are decoded side by side:
the next 16 bits of each look up a token and its length in one table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlbase.llm.files import attempt_path, open_to_read, open_to_write
from crawlbase.llm.text import slices, texts_of

MAGIC = b"TOKHUF01"
LONGEST = 16
BLOCK = 512
SEGMENT_TOKENS = 1_000_000
FILE_TOKENS = 16_000_000
_HEAD = struct.Struct("<QQQ")


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of at most 16 bits for symbols that occur, 0 for others (package-merge)."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 2 ** LONGEST:
        raise ValueError(f"{len(used)} symbols don't fit codes of {LONGEST} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    merged, is_package = single, [np.zeros(len(single), bool)]
    for _ in range(LONGEST - 1):
        even = merged[:len(merged) // 2 * 2]
        both = np.concatenate([single, even[::2] + even[1::2]])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        is_package.append(place >= len(single))
    taken = 2 * len(single) - 2
    for level in reversed(is_package):
        packages = int(level[:taken].sum())
        lengths[order[:taken - packages]] += 1
        taken = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = np.uint64(1) << (LONGEST - lengths[order]).astype(np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (LONGEST - lengths[order]).astype(np.uint64)
    return codes


def encode_segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> bytes:
    """One segment: head, document ids, token counts, block checkpoints, bits."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    checkpoints = at[::BLOCK].astype(np.uint64)
    total = int(size.sum())
    placed = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
    word = at >> 5
    words = total // 32 + 3
    high = np.bincount(word, (placed >> np.uint64(32)).astype(float), words)
    low = np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(float), words)
    bits = (high + low).astype(np.uint64).astype(">u4").tobytes()
    return b"".join([_HEAD.pack(len(doc_ids), len(ids), len(bits)), doc_ids.astype("<i8").tobytes(),
                     counts.astype("<u4").tobytes(), checkpoints.astype("<u8").tobytes(), bits])


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 16 bits: the token whose code they begin with, and the code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST - lengths[order].astype(np.int64))
    tokens, sizes = np.zeros(2 ** LONGEST, np.uint32), np.ones(2 ** LONGEST, np.int64)
    tokens[:spans.sum()] = np.repeat(order, spans)
    sizes[:spans.sum()] = np.repeat(lengths[order], spans)
    return tokens, sizes


def decode_blocks(bits: bytes, checkpoints: np.ndarray, total: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The tokens of all blocks, one token of every block per step."""
    tokens, sizes = table
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((BLOCK, len(at)), np.uint32)
    end = len(pairs) * 32 - 1
    for k in range(min(BLOCK, total)):
        here = np.minimum(at, end)
        seen = (pairs[here >> 5] >> (48 - (here & 31)).astype(np.uint64)) & np.uint64(0xFFFF)
        out[k] = tokens[seen]
        at = at + sizes[seen]
    return out.T.reshape(-1)[:total]


def read_segments(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and tokens of each segment of a file."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    size = int.from_bytes(stream.read(8), "little")
    table = decoding_table(np.frombuffer(zlib.decompress(stream.read(size)), np.uint8))
    while head := stream.read(_HEAD.size):
        n_docs, n_tokens, n_bytes = _HEAD.unpack(head)
        doc_ids = np.frombuffer(stream.read(8 * n_docs), "<i8")
        counts = np.frombuffer(stream.read(4 * n_docs), "<u4").astype(np.int64)
        checkpoints = np.frombuffer(stream.read(8 * -(-n_tokens // BLOCK)), "<u8")
        yield doc_ids, counts, decode_blocks(stream.read(n_bytes), checkpoints, n_tokens, table)


def tokenize(docs: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], end_id: int, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every row of ``(doc_id, text)``, written to ``folder`` once and read from there.

    ``ids`` holds 16-bit ids, all low bytes before all high ones, compressed. Rows without an
    id are left out, as the files are ordered by it. An id that needs more bits is an error.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches):
        import zstandard
        encode, squeeze = make_encoder(), zstandard.ZstdCompressor(level=1, write_content_size=True)
        for batch in slices(batches):
            found = [np.frombuffer(encode(text) + end, np.uint32) for text in texts_of(batch)]
            if max(int(ids.max()) for ids in found) > 0xFFFF:
                raise ValueError("a token id doesn't fit 16 bits")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, found)), pa.int64()),
                 pa.array([squeeze.compress(ids.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()) for ids in found], pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
     .mapInArrow(run, "doc_id long, n_tokens long, ids binary").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _unsqueezed(column: pa.Array, squeezer) -> list[np.ndarray]:
    return [np.frombuffer(squeezer.decompress(ids), np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()
            for ids in column.to_pylist()]


def token_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole table; the result has one number per id of the vocabulary."""
    def run(batches):
        import zstandard
        squeezer, counts = zstandard.ZstdDecompressor(), np.zeros(vocabulary, np.int64)
        for batch in slices(batches, "ids"):
            counts += np.bincount(np.concatenate(_unsqueezed(batch["ids"], squeezer)), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": used, "n": counts[used]})

    counts = np.zeros(vocabulary, np.int64)
    for row in tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(tokens: DataFrame, vocabulary: int, folder: str) -> DataFrame:
    """Write the ids in ascending order of doc_id; return ``(path, first_id, n_tokens)`` per file.

    Each attempt of a task writes a file of its own, and only the files of this list count.
    """
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    lengths = code_lengths(token_counts(tokens, vocabulary))
    shared = tokens.sparkSession.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def run(batches):
        import zstandard
        squeezer, (lengths, codes) = zstandard.ZstdDecompressor(), shared.value
        path, first, written = attempt_path(folder, ".tokens"), None, 0
        doc_ids, counts, ids, waiting = [], [], [], 0
        packed_lengths = zlib.compress(lengths.tobytes())
        with open_to_write(path) as stream:
            stream.write(MAGIC + len(packed_lengths).to_bytes(8, "little") + packed_lengths)
            def settle():
                stream.write(encode_segment(np.array(doc_ids), np.array(counts), np.concatenate(ids), codes, lengths))
                doc_ids.clear(), counts.clear(), ids.clear()
            for batch in slices(batches, "ids"):
                for doc_id, found in zip(batch["doc_id"].to_pylist(), _unsqueezed(batch["ids"], squeezer)):
                    first = doc_id if first is None else first
                    doc_ids.append(doc_id), counts.append(len(found)), ids.append(found)
                    written, waiting = written + len(found), waiting + len(found)
                    if waiting >= SEGMENT_TOKENS:
                        settle()
                        waiting = 0
            if doc_ids:
                settle()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [first], "n_tokens": [written]})

    return (tokens.select("doc_id", "ids").repartitionByRange(max(1, -(-total // FILE_TOKENS)), "doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(run, "path string, first_id long, n_tokens long").checkpoint())


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded from the files.

    ``start`` counts the tokens of all documents before it. The running total over files is
    taken over one row per file.
    """
    before = F.sum("n_tokens").over(Window.orderBy("first_id", "path")) - F.col("n_tokens")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def run(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                with open_to_read(path) as stream:
                    for doc_ids, counts, ids in read_segments(stream):
                        data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts)
                        sums = [zlib.crc32(data[4 * (stop - n):4 * stop]) for stop, n in zip(ends.tolist(), counts.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends - counts),
                                                          pa.array(counts), pa.array(sums, pa.int64())], names)
                        start += int(ends[-1])

    n_files = max(1, files.count())
    return (files.select("path", before.alias("before")).repartitionByRange(n_files, "before")
            .mapInArrow(run, ", ".join(f"{name} long" for name in names)))
