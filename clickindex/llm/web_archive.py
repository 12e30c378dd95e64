"""Write pages as WARC records in ZIP packages, and read them back by byte range.

A package holds ``archive/data.warc.gz``, one compressed record after another,
and ``indexes/index.cdx``, the place of each record. Both are stored without
further compression, so a reader finds them by the package's directory and
fetches any range of records without unpacking. Tasks write packages under names
of their own and report them; only reported packages are read, so what a lost or
repeated task left behind does no harm.

Of pages with equal payloads of at least ``MIN_SHARED`` bytes, those with the
smallest id are stored as ``response`` and all others as ``revisit`` records that
refer to it. Null payloads count as empty.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.storage import open_store, read_range, spread_ranges
from clickindex.llm.zip_directory import list_members
from clickindex.session import fresh_work_dir
from clickindex.sources.tables import read_table

MIN_SHARED = 100
#: Compressed bytes after which a task starts another package.
PACKAGE_BYTES = 1 << 28
#: Compressed bytes that are fetched at once.
RANGE_BYTES = 1 << 22

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
RECORDS_TYPE = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest, record type and the page that a revisit refers to.

    Rows that repeat the smallest id of their payload are all responses.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= MIN_SHARED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .drop("n")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(shared, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(revisit, F.col("first_id")).alias("refers_to")
    )


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    digits = urn.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def warc_record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One compressed record. A revisit holds no payload, only its digest and length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_page_urn(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: {_page_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS_TYPE`` of one uncompressed record. A response's digest is that of the payload read."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page_id, url = _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"]
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return page_id, url, "revisit", _page_id(fields["WARC-Refers-To"]), int(fields["Payload-Length"]), digest, None
    payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return page_id, url, "response", None, len(payload), hashlib.sha256(payload).hexdigest(), payload


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write marked pages as packages under ``folder``; return their paths as ``path``, from a stored list."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row.values() for batch in batches for row in _rows(batch))
        record = next(records, None)
        while record is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, inner = open_store(path)
            store.create_dir(inner.rpartition("/")[0])
            index, at = io.StringIO(), 0
            with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while record is not None and at < PACKAGE_BYTES:
                        packed = warc_record(*record)
                        archive.write(packed)
                        index.write(f"{at} {len(packed)}\n")
                        at += len(packed)
                        record = next(records, None)
                package.writestr(INDEX, index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [path]})

    columns = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    columns.mapInArrow(write, "path string").write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows of a batch, a few at a time, so that large payloads are not all copied at once."""
    for at in range(0, batch.num_rows, 64):
        yield from batch.slice(at, 64).to_pylist()


def record_ranges(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records in each package, of about ``RANGE_BYTES`` each."""
    for batch in paths:
        for path in batch.column(0).to_pylist():
            members = {m.name: m for m in list_members(path)}
            archive, index = members[ARCHIVE], members[INDEX]
            if not (archive.stored and index.stored):
                raise ValueError(f"{path}: its archive or index is compressed and can't be read by range")
            starts, sizes, begin, end = [], [], None, 0
            for line in read_range(path, index.start, index.size).decode().splitlines():
                at, size = map(int, line.split())
                if begin is None or end - begin >= RANGE_BYTES:
                    starts.append(archive.start + at)
                    sizes.append(0)
                    begin = at
                end = at + size
                sizes[-1] = end - begin
            yield pa.RecordBatch.from_pydict(
                {"path": [path] * len(starts), "start": pa.array(starts, pa.int64()), "size": pa.array(sizes, pa.int64())}
            )


def read_records(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch ranges and parse their records."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for batch in ranges:
        for row in batch.to_pylist():
            left, found = read_range(row["path"], row["start"], row["size"]), []
            while left:
                unpacker = zlib.decompressobj(31)
                found.append(parse_record(unpacker.decompress(left)))
                left = unpacker.unused_data
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``, as ``RECORDS_TYPE``."""
    ranges = packages.select("path").mapInArrow(record_ranges, "path string, start bigint, size bigint")
    return spread_ranges(ranges, "path", "start").mapInArrow(read_records, RECORDS_TYPE)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list the records found."""
    pages = mark_revisits(read_table(spark, tables_dir, "pages"))
    packages = write_packages(pages, fresh_work_dir(spark, "web-archive"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
