"""WARC archives compressed with Zstandard, one frame per record and one dictionary per file.

The dictionary stands in a skippable frame at the head of each file, as readers of .warc.zst
files expect. A record whose payload another record holds already is written as a revisit that
names the other.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.files import attempt_path, open_to_read, open_to_write
from crawlbase.llm.text import fit_in_one_task, slices

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1_000
SAMPLE_PAGE_BYTES = 32 << 10
LEAST_SHARED_BYTES = 100
FILE_BYTES = 128 << 20
READ_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 16
_NAMESPACE = uuid.UUID("6f1c2f0a-7d0e-4f0b-9a51-0c1f1f1d8e11")
_HEADER = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):[ \t]*(.*)")


def record_id(page_id: int | None) -> str:
    """The same record id for a page whenever it is written."""
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, str(page_id))}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC/1.1 record. A revisit keeps the digest and length of its payload, but not the payload."""
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url or "about:blank")),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", str(len(payload))),
              ("Content-Type", "text/html; charset=utf-8")]
    if page_id is not None:
        fields.append(("X-Page-ID", str(page_id)))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(refers_to)), ("X-Refers-To-Page", str(refers_to))]
    body = b"" if revisit else payload
    fields.append(("Content-Length", str(len(body))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the body; an error unless version, headers and length are sound."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or len(head) > MAX_HEADER_BYTES or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("a frame doesn't begin with a WARC header")
    headers = {}
    for line in lines:
        field = _HEADER.fullmatch(line)
        if not field:
            raise ValueError(f"bad header line {line[:80]!r}")
        headers[field[1].lower()] = field[2]
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing headers: {sorted(missing)}")
    if not headers["content-length"].isdigit():
        raise ValueError("Content-Length isn't a number")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length {length} doesn't fit a frame with {len(rest) - 4} bytes of content")
    return headers, rest[:length]


def _frames(stream, decompressor: zstandard.ZstdDecompressor, data: bytes) -> Iterator[bytes]:
    """The content of each frame of the stream, whose first bytes may have been read already."""
    while data or (data := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of every record, one at a time."""
    head = stream.read(8)
    if not head:
        return
    dictionary = None
    if int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        content, head = stream.read(int.from_bytes(head[4:], "little")), b""
        if content[:4] == b"\x28\xb5\x2f\xfd":
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
    yield from map(parse_record, _frames(stream, zstandard.ZstdDecompressor(dict_data=dictionary), head))


def _train(rows: list[tuple]) -> bytes:
    """A dictionary from the sampled pages, or none where they are too few to learn from."""
    samples = [row[1].encode("utf-8", "replace")[:SAMPLE_PAGE_BYTES] for row in rows if row[1]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)``; return the ``path`` of each archive.

    Payloads of at least 100 bytes are compared by SHA-256. The page with the smallest id keeps
    the payload and the others revisit it; a null html is an empty payload. Of rows that repeat a
    page id, or have none, each is a response. A dictionary is learnt from up to ``SAMPLE_PAGES``
    pages. Each attempt of a task writes a file of its own, and only the files returned count.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    known = rows.select("page_id", F.encode("html", "utf-8").alias("payload")).select(
        "page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"))
    first = (known.where(f"size >= {LEAST_SHARED_BYTES} and page_id is not null")
             .groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = (known.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct())
    chosen = rows.select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    sample = rows.select("page_id", "html").join(F.broadcast(chosen.distinct()), "page_id", "left_semi")
    shared = pages.sparkSession.sparkContext.broadcast(fit_in_one_task(sample, _train))

    def run(batches):
        content, paths, stream, written = shared.value, [], None, 0
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
        try:
            for batch in slices(batches, "html"):
                for page_id, url, html, refers_to in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html", "refers_to"))):
                    if stream is None:
                        paths.append(attempt_path(folder, ".warc.zst"))
                        stream = open_to_write(paths[-1])
                        stream.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
                    payload = html.encode("utf-8", "replace")
                    frame = squeeze.compress(record(page_id, url, payload, hashlib.sha256(payload).hexdigest(),
                                                    refers_to, refers_to is not None))
                    stream.write(frame)
                    written += len(frame)
                    if written >= FILE_BYTES:
                        stream.close()
                        stream, written = None, 0
        finally:
            if stream is not None:
                stream.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    digested = rows.withColumn("digest", F.sha2(F.encode("html", "utf-8"), 256))
    return digested.join(revisits, ["page_id", "digest"], "left").drop("digest").mapInArrow(run, "path string").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record of the archives.

    The digest of a response is computed from the payload read, and has to be the one its header names.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def described(headers: dict[str, str], body: bytes) -> tuple:
        digest, kind = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"]
        if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
            raise ValueError(f"{headers['warc-record-id']}: the payload doesn't have the digest of its header")
        page, other = headers.get("x-page-id"), headers.get("x-refers-to-page")
        return (page and int(page), len(body) if kind == "response" else int(headers["x-payload-length"]), digest, kind,
                other and int(other))

    def run(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_to_read(path) as stream:
                    rows = []
                    for found in read_archive(stream):
                        rows.append(described(*found))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return (archives.repartition(max(1, archives.count()), "path")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))
