"""Web archives (WARC 1.1): write pages with revisits, read archives with salvage.

The reader survives damage: when a record fails its checks, it searches for the
next place where a record can begin (a version line, or a gzip member that holds
one), goes on from there, and reports the bytes it passed over. A gzip member may hold
any number of records, and a damaged one gives back those that are proven intact.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
NEWLINE = "\r\n"
#: What a server sends before a page.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Compressed bytes unpacked at a time, and at a time where these are damaged.
PIECE, CRUMB = 1 << 16, 1 << 6


@dataclass
class Record:
    """A record: its bytes in the file, and where it begins within its gzip member.

    ``http`` holds the server's headers, which are no part of the ``payload``.
    """

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    http: str | None = None
    proven: bool = False
    offset: int = 0


@dataclass
class Gap:
    start: int
    end: int
    reason: str
    offset: int = 0


class Damaged(Exception):
    pass


def _sha1(digest: str) -> bytes | None:
    """The 20 bytes that a digest states in hexadecimal or base32, in either case; None if it states none."""
    try:
        return bytes.fromhex(digest) if len(digest) == 40 else base64.b32decode(digest, casefold=True)
    except ValueError:
        return None


def _record(data: bytes, at: int) -> Record:
    """The checked record whose version line begins at ``at``."""
    begin = VERSION.match(data, at)
    if not begin:
        raise Damaged("no version line")
    split = data.find(b"\r\n\r\n", begin.end())
    if split < 0:
        raise Damaged("headers without end")
    headers = {}
    for line in data[begin.end() : split].split(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise Damaged("malformed header")
        headers[name.strip().lower()] = value.strip()
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise Damaged("no valid length")
    first = split + 4
    last = first + int(headers["content-length"])
    if data[last : last + 4] != b"\r\n\r\n":
        raise Damaged("block doesn't end where its length says")
    block = data[first:last]
    algorithm, _, digest = headers.get("warc-block-digest", "").partition(":")
    proven = algorithm.lower() == "sha1"
    if proven and _sha1(digest.strip()) != hashlib.sha1(block).digest():
        raise Damaged("block digest differs")
    http = None
    if headers.get("content-type", "").lower().startswith("application/http") and block.startswith(b"HTTP/"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = head.decode("latin-1")
    return Record(at, last + 4, headers, block, http, proven)


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds as far as it can be read, where it ends, and what damage it has."""
    view, unpack, parts, place, step = memoryview(data), zlib.decompressobj(31), [], at, PIECE
    while not unpack.eof:
        if place >= len(data):
            return b"".join(parts), place, "gzip member is cut off"
        piece, before = view[place : place + step], unpack.copy()
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as e:
            if step == CRUMB:
                return b"".join(parts), place, f"gzip: {e}"
            unpack, step = before, CRUMB
            continue
        place += len(piece)
    return b"".join(parts), place - len(unpack.unused_data), ""


def salvage(data: bytes, members: bool = True) -> Iterator[Record | Gap]:
    """All intact records of an archive in order, and the gaps between them.

    Records may be plain or in gzip members (unless ``members`` is false); empty members
    are skipped. Positions count bytes of ``data``. Those of a record or gap inside a
    member are the member's, with the ``offset`` in what it holds. A member that can't be
    unpacked to its end is a gap; records in it whose digest proves them intact come first
    and end where they start, so that no byte counts twice. An empty archive has neither records nor gaps.
    """
    at, lost, reason = 0, None, ""
    start = START if members else VERSION
    while at < len(data):
        found: list[Record | Gap] = []
        try:
            if members and data.startswith(MEMBER, at):
                content, end, damage = _unpacked(data, at)
                found = list(salvage(content, members=False))
                if damage:
                    found = [x for x in found if isinstance(x, Record) and x.proven]
                for x in found:
                    x.offset, x.start, x.end = x.start, at, at if damage else end
                if damage:
                    raise Damaged(damage)
            else:
                found = [_record(data, at)]
                end = found[0].end
        except Damaged as e:
            yield from found
            if lost is None:
                lost, reason = at, str(e)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Gap(lost, at, reason)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Gap(lost, len(data), reason)


def plan_revisits(pages: DataFrame, key: str, url: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """``key``, ``url``, ``payload`` (binary), its size and digest, and ``refers_to``.

    Of equal payloads of at least ``min_bytes``, the one with the largest ``key``
    is stored; the others refer to it. NULL payloads count as empty. Payloads are
    compared by size and SHA-1. Only keys and digests are shuffled to find them.
    """
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "")
    rows = pages.select(F.col(key).alias("key"), address.alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    sized = rows.withColumns({"bytes": F.length("payload").cast("long"), "digest": F.sha1("payload")})
    large = sized.where(F.col("bytes") >= min_bytes).select("key", "bytes", "digest")
    stored = large.groupBy("digest", "bytes").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeats = large.join(stored, ["digest", "bytes"]).where(F.col("key") < F.col("refers_to")).select("key", "refers_to").distinct()
    return sized.join(repeats, "key", "left")


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str, min_bytes: int = 1000, records_per_file: int = 2000) -> None:
    """Write one record for each page, as a gzip member of its own, to archives in ``folder``.

    ``folder`` must not exist. Spark commits the files, so a lost executor leaves no
    partial archive. A response's block is the page after a server's headers. A revisit
    record has no block; its own headers give the size and digest of the page's payload
    and the record that holds it. All records bear the time of writing.
    """
    plan = plan_revisits(pages, key, url, payload, min_bytes)
    revisit = F.col("refers_to").isNotNull()
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(NEWLINE))
    optional = lambda name, value: F.when(revisit, header(name, value)).otherwise("")
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1" + NEWLINE),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Payload-Length", F.col("bytes")),
        optional("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        optional("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.length(block)),
        F.lit(NEWLINE),
    )
    record = F.concat(head.cast("binary"), block, F.lit(b"\r\n\r\n"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A member ends with the highest byte of its size, mostly 0. The text writer adds that byte."""
        for b in batches:
            members = [gzip.compress(r.as_py(), 6, mtime=0) for r in b.column(0)]
            whole = [m if m[-1] == 0 else m + gzip.compress(b"", mtime=0) for m in members]
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in whole], pa.binary())], ["value"])

    members = plan.select(record.alias("value")).mapInArrow(pack, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All intact records and all gaps of the archives in ``folder``.

    Columns: ``file``, ``start``, ``end`` (byte positions), ``offset`` (within a gzip
    member), ``gap`` (why bytes were passed over; NULL for records), ``headers``, ``http``
    (the server's headers), ``payload``, ``payload_bytes`` and ``payload_sha1``. One task
    reads a file and holds it in memory, so files must stay below 2 GB.
    """
    schema = "file string, start long, end long, offset long, gap string, headers map<string,string>, http string, payload binary"
    places = [("start", pa.int64()), ("end", pa.int64()), ("offset", pa.int64())]
    texts = [("gap", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string())]
    types = pa.schema([("file", pa.string()), *places, *texts, ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b.column(0).to_pylist(), b.column(1)):
                rows, size = [], 0
                for x in salvage(content.as_py()):
                    gap = isinstance(x, Gap)
                    rows.append(
                        {"file": path, "start": x.start, "end": x.end, "offset": x.offset, "gap": x.reason if gap else None}
                        | ({} if gap else {"headers": list(x.headers.items()), "http": x.http, "payload": x.payload})
                    )
                    size += 0 if gap else len(x.payload)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, types)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    found = files.select("path", "content").mapInArrow(parse, schema)
    return found.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_sha1": F.sha1("payload")})


def log_gaps(archives: DataFrame, folder: str) -> None:
    """Write where the archives were damaged to the new ``folder``, as Parquet."""
    archives.where(F.col("gap").isNotNull()).select("file", "start", "end", "offset", "gap").write.parquet(folder)


def page_records(archives: DataFrame) -> DataFrame:
    """One row per page record: size, digest and type, and which page a revisit refers to.

    A page that was written without an id has none here either.
    """
    page = lambda name: F.nullif(F.regexp_extract(F.col("headers")[name], r"<urn:page:(-?\d+)>", 1), F.lit(""))
    records = archives.where(F.col("gap").isNull())
    revisit = F.col("headers")["warc-type"] == "revisit"
    return records.select(
        page("warc-record-id").cast("long").alias("page_id"),
        F.when(revisit, F.col("headers")["payload-length"].cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring(F.col("headers")["warc-payload-digest"], 6, 40)).otherwise(F.col("payload_sha1")).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.when(revisit, page("warc-refers-to").cast("long")).alias("refers_to"),
    )
