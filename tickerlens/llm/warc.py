"""Write web pages as WARC archives, and read archives back even where they are damaged.

Every record is a gzip member of its own, so damage in one record doesn't reach the next. Archives
are written by Spark's text writer, which works with any store and leaves nothing half written. It
puts a separator after every value; a gzip member ends with its length in four bytes, of which the
last is zero below 16 MB, and the separator supplies that byte.

The reader checks each record: gzip's checksum, the lengths, the end marks and the digests. After a
failed check it searches for the next gzip member or version line from which a whole record can be
read, and goes on there. The bytes in between are reported as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP, VERSION, BREAK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
RECORD_ID = "<urn:page:{}>"
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
#: Records are handed to the writer in runs of about this many bytes.
RUN_BYTES = 1 << 20
READ_SCHEMA = (
    "archive string, offset long, length long, problem string, record_id string, record_type string, target_uri string, "
    "payload binary, payload_bytes long, payload_digest string, refers_to string"
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record with the payload, or, if ``original`` is another page, a revisit of it.

    A revisit has the HTTP headers alone; they tell the payload's length.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", RECORD_ID.format("" if page is None else page))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if original is not None:
        fields.append(("WARC-Refers-To", RECORD_ID.format(original)))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields += [
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + BREAK


def member(data: bytes) -> bytes:
    """``data`` as gzip; an empty member follows where the last byte wouldn't be zero."""
    packer = zlib.compressobj(5, wbits=31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, date: str, file_bytes: int = 1 << 27) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into the new folder ``path``.

    Of pages with the same html, the one with the smallest id is stored whole; others are stored as
    revisits of it. Rows that repeat its id are stored whole too. A null html is an empty payload, and
    a row without an id is stored whole. A file ends once it has about ``file_bytes``, so it passes them
    by one record at most.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("print", F.sha1("html"))
    repeated = rows.groupBy("print").agg(F.min("page").alias("original"), F.max("page").alias("last")).where("original < last")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run, size = [], 0
            for page, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
                run.append(member(record(page, url, html, None if page is None or original == page else original, date)))
                size += len(run[-1])
                if size >= RUN_BYTES:
                    yield values(run, size)
                    run, size = [], 0
            if run:
                yield values(run, size)

    def values(run: list[bytes], size: int) -> pa.RecordBatch:
        # The writer counts values, not bytes. Empty members make a large record count for its size.
        return pa.RecordBatch.from_arrays([pa.array([b"".join(run)[:-1], *[EMPTY_MEMBER[:-1]] * (size // RUN_BYTES - 1)], pa.binary())], ["members"])

    (
        rows.join(repeated, "print", "left")
        .select("page", "url", F.col("html").cast("binary"), "original")
        .mapInArrow(pack, "members binary")
        .select(F.col("members").cast("string"))
        .write.option("lineSep", "\u0000")
        .option("maxRecordsPerFile", max(1, file_bytes // RUN_BYTES))
        .text(path)
    )


class Found(NamedTuple):
    """A stretch of an archive: a whole record, or a gap with the problem that opened it."""

    start: int
    end: int
    problem: str | None
    fields: dict[str, str]
    block: bytes


def plain_record(data: bytes, at: int, head_bytes: int) -> Found | str:
    """The uncompressed record at ``at``, whose header has up to ``head_bytes``, or what is wrong with it."""
    head_end = data.find(BREAK, at, at + head_bytes) if data.startswith(VERSION, at) else -1
    if head_end < 0:
        return "no version line or header end"
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return "no length"
    start = head_end + len(BREAK)
    end = start + int(size)
    if data[end : end + len(BREAK)] != BREAK:
        return "length and end mark disagree"
    block = data[start:end]
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        return "digest differs"
    return Found(at, end + len(BREAK), None, fields, block)


def unpacked(data: memoryview, at: int) -> tuple[bytes, int] | str:
    """The content of the gzip member at ``at`` and where the member ends, or what is wrong."""
    unpacker, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            if fed >= len(data):
                return "compressed data is cut off"
            parts.append(unpacker.decompress(data[fed : fed + 65536]))
            fed = min(len(data), fed + 65536)
    except zlib.error:
        return "compressed data is damaged"
    return b"".join(parts), fed - len(unpacker.unused_data)


def salvage(data: bytes, head_bytes: int = 1 << 20) -> Iterator[Found]:
    """All records of an archive that can be read, and the gaps between them, in order.

    Records of a gzip member have the member's place in the archive. Their headers may be as long as
    the member; ``head_bytes`` bounds those of uncompressed records, where a damaged one has no other end.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""
    following = {GZIP: -1, VERSION: -1}

    def next_start(after: int) -> int:
        for mark, place in following.items():
            if place < after:
                found = data.find(mark, after)
                following[mark] = len(data) if found < 0 else found
        return min(following.values())

    while at < len(data):
        got: list[Found] | str
        if data.startswith(GZIP, at):
            content = unpacked(view, at)
            if isinstance(content, str):
                got, end = content, at
            else:
                end = content[1]
                got = [f._replace(start=at, end=end) for f in salvage(content[0], len(content[0]))]
                if got and all(f.problem for f in got):
                    got = got[0].problem or ""
        else:
            found = plain_record(data, at, head_bytes)
            got, end = (found, at) if isinstance(found, str) else ([found], found.end)
        if isinstance(got, str):
            if gap is None:
                gap, problem = at, got
            at = next_start(at + 1)
            continue
        if gap is not None:
            yield Found(gap, at, problem, {}, b"")
            gap = None
        yield from got
        at = end
    if gap is not None:
        yield Found(gap, len(data), problem, {}, b"")


def payload_of(found: Found) -> tuple[bytes | None, int | None, str | None]:
    """Payload, length and digest. A revisit has no payload; its headers state the other two."""
    head, mark, body = found.block.partition(BREAK)
    if found.fields.get("warc-type") != "revisit":
        payload = body if mark and found.fields.get("content-type", "").startswith("application/http") else found.block
        return payload, len(payload), digest(payload)
    sizes = [line.partition(b":")[2].strip() for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return None, int(sizes[0]) if sizes and sizes[0].isdigit() else None, found.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives in the folder ``path``.

    Columns as in READ_SCHEMA. Rows with a ``problem`` are gaps: ``length`` bytes from ``offset`` that
    hold no readable record, to be kept as the log of what was lost. ``payload`` is null unless asked
    for. A task holds one archive at a time, of up to 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
        for batch in batches:
            for archive, content in zip(*batch.columns):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    place = [archive.as_py(), found.start, found.end - found.start, found.problem]
                    if found.problem:
                        rows.append([*place, *[None] * 7])
                    else:
                        payload, size, sha1 = payload_of(found)
                        field = found.fields.get
                        rows.append([*place, field("warc-record-id"), field("warc-type"), field("warc-target-uri"), payload if payloads else None, size, sha1, field("warc-refers-to")])
                        held += len(payload or b"") if payloads else 0
                    if len(rows) == 10_000 or held > 1 << 25:
                        yield table(rows, names)
                        rows, held = [], 0
                if rows:
                    yield table(rows, names)

    def table(rows: list[list], names: list[str]) -> pa.RecordBatch:
        kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ_SCHEMA)


def page_number(record_id):
    """The page id in a record id made by ``write_archives``."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1) AS long)")
