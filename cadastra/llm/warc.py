"""Web pages as WARC archives, and back.

Each page is a transaction of three records: the request, the response (or a
revisit, if an equal payload is stored elsewhere) and metadata with the
page's id.  Response and metadata name their request in WARC-Concurrent-To,
and the reader puts transactions together by that identifier, in whatever
order or file their records lie.

The archives are written by Spark's own text writer, with the blank lines
that end a WARC record as its line separator.  So they reach any storage that
Spark can write to, and a lost task leaves no partial file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load
from cadastra.operators.joins import broadcast_if_small
from cadastra.session import new_work_dir, stored

END = "\r\n\r\n"
#: Equal payloads of so many bytes or more are stored once.
MIN_REVISIT_BYTES = 100
#: Files hold so many pages at most, as the reader opens each as a whole.
PAGES_PER_FILE = 5_000
#: Characters of payload passed on at once while reading.
BATCH_BYTES = 8_000_000

RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, uri string, date string, "
    "payload_digest string, payload_bytes long, payload binary, fields map<string,string>"
)


def _record(kind: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the blank lines that end it."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}")]
    lines += [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in headers]  # a NULL value leaves its line out
    return F.concat(*[F.coalesce(x, F.lit("")) for x in lines], F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files in ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the least page_id is stored in full, the others as revisits of it.
    NULL html is an empty payload.  Repeated rows with the least page_id are
    all stored in full.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), body.alias("html"), F.sha2(body, 256).alias("digest"))
    shared = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("digest", "first")
    )
    pages = pages.join(broadcast_if_small(stored(shared, "shared-payloads")), "digest", "left")
    pages = pages.withColumn("request", F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    page = lambda i: F.concat(F.lit("<urn:page:"), i.cast("string"), F.lit(":"), F.col("digest"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    answer = [
        *common, ("WARC-Record-ID", page(F.coalesce(F.col("page_id").cast("string"), F.lit("")))), ("WARC-Concurrent-To", F.col("request")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), ("Content-Type", F.lit("application/http; msgtype=response")),
    ]
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    records = F.concat_ws(
        END,
        _record("request", [*common, ("WARC-Record-ID", F.col("request")), ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1"), F.lit(END))),
        F.when(revisit, _record("revisit", [*answer, ("WARC-Profile", profile), ("WARC-Refers-To", page(F.col("first")))], http))
        .otherwise(_record("response", answer, F.concat(http, F.col("html")))),
        _record("metadata", [*common, ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))), ("WARC-Concurrent-To", F.col("request")), ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))),
    )
    pages.select(records.alias("value")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, each as a row of ``RECORD``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = b"".join(iter(stream.readline, b"\r\n"))
        headers = _fields(head)
        block = stream.read(int(headers["content-length"]))
        kind, payload, fields, size = headers.get("warc-type"), None, {}, None
        if kind in ("response", "revisit"):
            top, _, rest = block.partition(b"\r\n\r\n")
            fields = _fields(top)
            payload = rest if kind == "response" else None
            size = len(rest) if kind == "response" else int(fields.get("content-length", 0))
        elif kind == "metadata":
            fields = _fields(block)
        yield {
            "type": kind, "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "payload_digest": hashlib.sha256(payload).hexdigest() if payload is not None else headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "payload_bytes": size, "payload": payload, "fields": list(fields.items()),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, plain or gzipped.  The digest
    of a response is taken from its payload, that of a revisit from its header."""
    kinds = [(n, pa.string()) for n in ("type", "record_id", "concurrent_to", "refers_to", "uri", "date", "payload_digest")]
    schema = pa.schema([*kinds, ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream = io.BytesIO(content.as_buffer())
                zipped = stream.read(2) == b"\x1f\x8b"
                stream.seek(0)
                rows, size = [], 0
                for row in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=stream)) if zipped else stream):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*[!_]*").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture: its ``request``, ``response`` (or revisit)
    and ``metadata`` records, each with all columns of ``records``.

    Records belong together if they name the same record in
    ``concurrent_to``, or are named by it.  A missing part is NULL.
    """
    part = lambda *kinds: F.any_value(F.when(F.col("type").isin(*kinds), F.struct(*records.columns)), True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back, and tell how each page
    is stored: in full, or as a revisit of which other page?"""
    path = new_work_dir(spark, "warc")
    write_pages(load(spark, data_dir, "pages"), path)
    captures = assemble(read_records(spark, path).drop("payload"))
    return captures.select(
        F.element_at("metadata.fields", "page-id").try_cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^<urn:page:(-?\d+):", 1).try_cast("long").alias("refers_to"),
    )
