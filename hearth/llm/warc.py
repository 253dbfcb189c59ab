"""Web archives: WARC records stored in ZIP packages, written by tasks and read by byte range.

A package holds two members, both stored without ZIP compression: the records, each a gzip member of
its own, and an index of their offsets. A reader parses the package's directory (ZIP64 included),
reads the index, and then reads only the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared_files import create, new_folder, open_random_access
from hearth.plans.workspace import freeze

RECORDS = "archive/pages.warc.gz"
INDEX = "indexes/pages.idx"
MIN_REVISIT_BYTES = 0
CAPTURED = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_READ = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "archive string, offset long, length long"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _named(page_id: int | None) -> str:
    return f"<{_ID}{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page holding it."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _named(page_id),
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": CAPTURED,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": _named(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("ascii") + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of a record; the digest of a response is taken anew and must agree with its header."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode("ascii").split("\r\n")[1:])

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
    return {
        "page_id": _page_id(warc["WARC-Record-ID"]),
        "url": warc["WARC-Target-URI"],
        "payload_bytes": int(fields(http)["Content-Length"]),
        "payload_digest": digest,
        "record_type": warc["WARC-Type"],
        "refers_to": _page_id(warc.get("WARC-Refers-To")),
        "payload": payload,
    }


def _package_writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c for c in batch.columns)))
        first = next(rows, None)
        if first is None:
            return
        uri, sink = create(folder, ".zip")
        places, offset = [], 0
        with sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as out:
                row = first
                while row is not None:
                    page_id, url, html, refers_to = (value.as_py() for value in row)
                    packer = zlib.compressobj(1, wbits=31)
                    data = packer.compress(record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to)) + packer.flush()
                    out.write(data)
                    places.append(f"{offset} {len(data)}\n")
                    offset += len(data)
                    row = next(rows, None)
            package.writestr(INDEX, "".join(places))
        yield pa.RecordBatch.from_pydict({"archive": [uri], "records": [len(places)]})

    return write


def write_archives(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html); returns archive (URI) and records.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the smallest page_id
    holds the payload and the others are revisits of it. Null html is an empty payload, a null url
    is written as about:blank. Pages without an id are responses and never referred to, and rows
    repeating the smallest id are responses too. An empty table gives no archive.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("same"))
    held = (
        records.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("same").agg(F.min("page_id").alias("held_by"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    # Written first: Spark then knows its size, and can split a page with very many copies over tasks.
    held = freeze(held, pages.sparkSession, "copied-pages")
    revisits = F.when(F.col("page_id") > F.col("held_by"), F.col("held_by"))
    rows = records.join(held, "same", "left").select("page_id", "url", "html", revisits.alias("refers_to"))
    spark = pages.sparkSession
    return freeze(rows.mapInArrow(_package_writer(new_folder(spark, "web-archives")), "archive string, records long"), spark, "archive-list")


def stored_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member, from the package's central directory."""

    def at(offset: int, size: int) -> bytes:
        source.seek(offset)
        return source.read(size)

    size = source.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    entries, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        (end64,) = struct.unpack("<Q", at(tail_at + end - 12, 8))
        _, length, start = struct.unpack("<QQQ", at(end64 + 32, 24))
    directory, found, here = at(start, length), {}, 0
    while here < len(directory):
        method, packed, plain = struct.unpack("<H8xLL", directory[here + 10 : here + 28])
        name_size, extra_size, comment_size = struct.unpack("<HHH", directory[here + 28 : here + 34])
        (local,) = struct.unpack("<L", directory[here + 42 : here + 46])
        name = directory[here + 46 : here + 46 + name_size].decode("utf-8")
        extra = directory[here + 46 + name_size : here + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, in this order, for those that don't fit above
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                plain, packed, local = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, local))
            extra = extra[4 + width :]
        if method == zipfile.ZIP_STORED:
            found[name] = (local + 30 + sum(struct.unpack("<HH", at(local + 26, 4))), packed)
        here += 46 + name_size + extra_size + comment_size
    return found


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            with open_random_access(uri) as source:
                members = stored_members(source)
                base, (index_at, index_size) = members[RECORDS][0], members[INDEX]
                source.seek(index_at)
                places = [tuple(map(int, line.split())) for line in source.read(index_size).splitlines()]
            yield pa.RecordBatch.from_pydict(
                {"archive": [uri] * len(places), "offset": [base + o for o, _ in places], "length": [n for _, n in places]}
            )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = lru_cache(maxsize=4)(open_random_access)
    names = [field.split()[0] for field in _READ.split(", ")]
    kinds = [pa.string() if field.endswith("string") else pa.int64() for field in _READ.split(", ")]
    for batch in batches:
        rows = []
        for place in batch.to_pylist():
            source = opened(place["archive"])
            source.seek(place["offset"])
            rows.append(parse_record(zlib.decompress(source.read(place["length"]), wbits=31)) | place)
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages named in the column `archive`, with its place.

    The records of a package are dealt to tasks by their offsets, so a large package is read by many.
    """
    places = archives.select("archive").repartition("archive").mapInArrow(_list_records, "archive string, offset long, length long")
    # A stated number: places are small, and tasks sized by them would each read far too much.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(tasks, "archive", "offset").mapInArrow(_read_records, _READ)
