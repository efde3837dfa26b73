"""Web archives (WARC) that hold each payload once, with revisit records for its copies.

The page with the smallest id among those with equal payloads becomes a
``response`` record; the others become ``revisit`` records that refer to it.
To find out which, only digests are gathered, never payloads. The pages with copies are then stored
as a table of their own, which is small where copies are few: Spark sends it to where the pages are read,
so payloads stay there. Only where it is too large for that do pages move to meet it, once.

Records are text here, so Spark's own text writer stores them, with the two
line breaks that end a WARC record as line separator. Archives are therefore
committed like any other Spark output and can lie in any storage it knows.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import load_table, materialize, new_work_dir, ship_package

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4_000_000
_ARCHIVE_BYTES = 128 * 1024**2
_RECORD = (
    "record_id string, record_type string, page_id string, url string, "
    "payload_digest string, refers_to string, payload string"
)


def mark_revisits(
    pages: DataFrame, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """page_id, url, payload and payload_digest of every page, and original: the page that holds a copy's payload.

    ``original`` is NULL for pages that keep their own payload: the smallest id
    of equal payloads, and all payloads below ``least_bytes``. A NULL payload
    counts as empty. Rows that repeat the smallest id and its payload keep it
    too. A page with a NULL id refers to others but is never referred to. Other
    columns are ignored, and an empty table gives no rows.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    # Only payloads that occur more than once need to meet their original.
    path = new_work_dir(pages.sparkSession, "originals")
    first.where("copies > 1 and original is not null").drop("copies").write.parquet(path)
    first = pages.sparkSession.read.parquet(path)
    marked = rows.join(first, "payload_digest", "left")
    return marked.withColumn("original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value; control characters and blanks can't break the line."""
    safe = F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7f]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_END)), F.lit(""))


def write_archives(marked: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write a record for each row of :func:`mark_revisits` to new archives under ``path``.

    All headers are fresh: record ids belong to this run, the date is now. An archive is read back whole, so
    none holds more than about 128 MB, unless a single page does: long payloads go to archives with fewer records.
    """
    run, now = uuid.uuid4().hex, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record_id(page: Column) -> Column:
        name = F.md5(F.concat(F.lit(run), F.coalesce(page.cast("string"), F.lit(""))))
        return F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")

    copy = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_END * 2),
    )
    block = F.concat(http, F.when(copy, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        F.concat(F.lit("WARC-Type: "), F.when(copy, "revisit").otherwise("response"), F.lit(_END)),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id")), F.lit(_END)),
        F.lit(f"WARC-Date: {now}{_END}"),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(copy, record_id(F.col("original")))),
        F.when(copy, f"WARC-Profile: {_PROFILE}{_END}").otherwise(""),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("X-Page-ID", F.col("page_id")),
        F.lit(f"Content-Type: application/http;msgtype=response{_END}"),
        _header("Content-Length", F.octet_length(block)),
        F.lit(_END),
        block,
    )
    size = F.when(copy, 0).otherwise(F.octet_length("payload"))
    usual = _ARCHIVE_BYTES // records_per_file
    largest = marked.agg(F.max(size)).first()[0] or 0
    parts = [(size <= usual, records_per_file), (size > usual, max(1, _ARCHIVE_BYTES // max(1, largest)))]
    for part, most in parts[: 2 if largest > usual else 1]:
        writer = marked.where(part).select(record.alias("value")).write.mode("append").option("lineSep", _END * 2)
        writer.option("maxRecordsPerFile", most).text(path)


def parse_archive(data: bytes):
    """Yield the records of one archive as tuples of record_id, type, page_id, url, digest, refers_to, payload."""
    at, gap = 0, _END.encode() * 2
    while at < len(data):
        stop = data.index(gap, at)
        lines = data[at:stop].decode().split(_END)
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = stop + len(gap)
        at = start + int(fields["Content-Length"])
        payload = data[data.index(gap, start) + len(gap) : at]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        kind = fields["WARC-Type"]
        if kind == "revisit":
            payload = None
        elif hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        names = ("X-Page-ID", "WARC-Target-URI")
        yield fields["WARC-Record-ID"], kind, *map(fields.get, names), digest, fields.get("WARC-Refers-To"), payload
        at += len(gap)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, as written: revisits have no payload of their own."""
    ship_package(spark)
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c).cast(pa.string()) for c in zip(*rows, strict=True)], names)

    def parse(batches):
        for files in batches:
            for data in files[0]:
                rows, size = [], 0
                for row in parse_archive(data.as_py()):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > _BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with the page, size and digest of the payload that each stands for, its own or its original's."""
    own = materialize(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"))
    revisits = own.where("record_type = 'revisit'").drop("payload_bytes")
    # One row for each payload with copies, stored so that adaptive execution can split the revisits of a frequent one.
    wanted = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = own.where("record_type = 'response'").join(wanted, "record_id").groupBy(F.col("record_id").alias("refers_to"))
    path = new_work_dir(records.sparkSession, "referred-to")
    originals.agg(F.first("page_id").alias("original_page"), F.first("payload_bytes").alias("payload_bytes")).write.parquet(path)
    resolved = revisits.join(records.sparkSession.read.parquet(path), "refers_to", "left")
    return own.where("record_type != 'revisit'").unionByName(resolved, allowMissingColumns=True)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each page's record holds or refers to."""
    path = new_work_dir(spark, "web-archives")
    write_archives(mark_revisits(load_table(spark, root, "pages")), path)
    return resolve_revisits(read_archives(spark, path)).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page").cast("long").alias("refers_to"),
    )
