"""Read and write web pages as WARC archives. Each task streams whole archives, one record at a time."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, length, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm import task_files, warc_format
from quotelake.llm.tasks import CHUNK_BYTES, iter_chunk_slices, sanitize_text
from quotelake.operators.skew import aggregate_for_skew_join
from quotelake.scratch import stored
from quotelake.session import enable_pickle_by_value
from quotelake.sources import files

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` that each page duplicates, if any, and clear the payloads of the duplicates.

    Originals are selected using digests only. Payloads are shuffled once, keyed by page, so that heavily
    duplicated payloads do not cause skew.
    """
    captures = pages.where(
        col("page_id").isNotNull() & (col("n_bytes") >= min_revisit_bytes)
    )
    captures = stored(captures.select("digest", "page_id", "url"))
    originals = aggregate_for_skew_join(
        captures, ["digest"], F.min(struct("page_id", "url")).alias("original")
    )
    capture_key = struct("page_id", "digest").alias("capture")
    duplicates = (
        captures.join(originals, "digest")
        .where(col("page_id") != col("original.page_id"))
        .select(capture_key, "original")
        .distinct()
    )
    return (
        pages.select("*", capture_key)
        .join(duplicates, "capture", "left")
        .withColumn(
            "payload",
            when(col("original").isNull(), col("payload")).otherwise(lit(b"")),
        )
        .drop("capture")
    )


def _escape_header_value(value: object) -> str | None:
    return (
        None
        if value is None
        else UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))
    )


def _get_record_id_and_uri(page: dict, digest: str) -> tuple[str, str]:
    """Return a capture's record id and target URI.

    The id is deterministic, so a revisit can reference a record written by another task.
    """
    uri = _escape_header_value(page["url"] or "about:blank")
    name = f"{uri} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    record_id, uri = _get_record_id_and_uri(page, page["digest"])
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        PAGE_ID_HEADER: _escape_header_value(page["page_id"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        headers["WARC-Refers-To"], headers["WARC-Refers-To-Target-URI"] = (
            _get_record_id_and_uri(page["original"], page["digest"])
        )
        headers |= {"WARC-Refers-To-Date": date, "WARC-Profile": REVISIT_PROFILE}
    block = HTTP_HEADERS_TEMPLATE.format(page["n_bytes"]).encode() + page["payload"]
    return warc_format.serialize_record(headers, block, compression_level)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 6,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to an unused ``output_dir`` and return each ``archive`` with its ``n_records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written
    as a response and the rest as revisits of it. Rows with a null id, and all rows sharing that smallest id, are
    responses. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored. Empty input produces no archives.
    """
    output_dir = task_files.create_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        first_row = next(rows, None)
        if first_row is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        n_records = 0
        with task_files.published_file(path) as archive:
            for page in chain([first_row], rows):
                archive.write(_serialize_page(page, date, compression_level))
                n_records += 1
        yield pa.record_batch({"archive": [path], "n_records": [n_records]})

    payloads = pages.select(
        col(id_column).alias("page_id"),
        sanitize_text(url_column).alias("url"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    ).withColumns({"n_bytes": length("payload"), "digest": sha2("payload", 256)})
    enable_pickle_by_value()
    deduplicated = _deduplicate_payloads(payloads, min_revisit_bytes)
    return stored(
        deduplicated.mapInArrow(write_archive, "archive string, n_records long")
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(task_files.open_file(path), CHUNK_BYTES) as stream:
            for record in warc_format.read_records(stream):
                rows.append({"archive": path, **vars(record)})
                n_bytes += len(record.payload or b"") + sum(
                    map(len, record.headers.values())
                )
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``*.warc.gz`` files under ``path``, including third-party ones, as one row per record.

    Returns ``archive``, ``offset``, ``headers``, ``http_headers`` and ``payload``, plus the main headers as columns.
    ``fault`` is null for valid records and otherwise reports a digest mismatch or a corrupt byte range. After a
    corrupt range, reading resumes at the next intact record.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    enable_pickle_by_value()
    headers = col("headers")
    return (
        reader.load(files.resolve_path(spark, path))
        .select("path")
        .mapInArrow(_read_archives, from_arrow_schema(RECORD_SCHEMA))
        .withColumns(
            {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "target_uri": headers["warc-target-uri"],
                "refers_to": headers["warc-refers-to"],
            }
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits or else the record itself.

    The struct is null if a revisit's response is missing. ``records`` is scanned twice, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn("original", struct(*columns))
    targets = non_revisits.select(col("record_id").alias("refers_to"), "original")
    originals = aggregate_for_skew_join(
        targets, ["refers_to"], first("original").alias("original")
    )
    return non_revisits.unionByName(
        records.where(is_revisit).join(originals, "refers_to", "left")
    )
