import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import col

from quotelake.llm import queries, queries_sql
from quotelake.llm.corpus import TABLE_SCHEMAS
from quotelake.llm.warc import read_warc, resolve_revisits, write_warc
from quotelake.llm.warc_format import serialize_record, read_records
from quotelake.settings import SettingError
from tests.llm.texts import VERY_LONG_TEXT, bag, add_conflicting_columns
from tests.support.compare import assert_matches_sql

LARGE = "<p>large</p>" * 30
AT_LIMIT = "é" * 50
SMALL = "x" * 99

# Synthetic pages. One body mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "http://example.org/5", LARGE),
    (3, "http://example.org/3", LARGE),
    (9, None, LARGE),
    (11, "http://example.org/11", AT_LIMIT),
    (12, "http://example.org/12", AT_LIMIT),
    (13, "http://example.org/13", SMALL),
    (14, "http://example.org/14", SMALL),
    (15, "http://example.org/a b\r\nWARC-Type: forged", None),
    (16, "", ""),
    (
        17,
        "http://example.org/漢字",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f\x8b\x08",
    ),
    (18, "http://example.org/long", VERY_LONG_TEXT),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["pages"])


def read(archive: bytes):
    return [
        (record.payload, record.fault)
        for record in read_records(io.BufferedReader(io.BytesIO(archive)))
    ]


def resource(payload: bytes, **headers: str) -> bytes:
    return serialize_record({"WARC-Type": "resource", **headers}, payload, level=6)


def test_round_trip_preserves_pages_including_null_and_duplicate_ids(spark, tmp_path):
    rows = [
        *PAGES,
        PAGES[0],
        PAGES[1],
        (5, "http://example.org/5", "another text"),
        (None, None, LARGE),
    ]
    assert sum(
        row.n_records
        for row in write_warc(
            add_conflicting_columns(pages(spark, rows)), str(tmp_path)
        ).collect()
    ) == len(rows)
    records = resolve_revisits(read_warc(spark, str(tmp_path)), "payload").collect()
    actual = [
        (record.headers.get("warc-page-id"), bytes(record.original.payload).decode())
        for record in records
    ]
    assert bag(actual) == bag(
        (page_id and str(page_id), html or "") for page_id, _, html in rows
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    assert sorted(int(record.headers["warc-page-id"]) for record in revisits) == [
        5,
        5,
        9,
        12,
    ]
    assert all(record.payload == b"" for record in revisits) and not any(
        record.fault for record in records
    )
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20forged"} <= {
        row.target_uri for row in records
    }


def test_each_record_is_a_separate_gzip_member_at_reported_offset(spark, tmp_path):
    write_warc(pages(spark, PAGES[:4]).coalesce(1), str(tmp_path))
    for record in read_warc(spark, str(tmp_path)).collect():
        archive = (tmp_path / record.archive.rpartition("/")[2]).read_bytes()
        header = gzip.decompress(archive[record.offset :]).partition(b"\r\n\r\n")[0]
        assert (
            header.startswith(b"WARC/1.1\r\n") and record.record_id.encode() in header
        )


def test_empty_input_writes_no_records_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    write_warc(pages(spark, []), str(tmp_path / "archives"))
    assert read_warc(spark, str(tmp_path / "archives")).collect() == []
    with pytest.raises(SettingError, match="not empty"):
        write_warc(pages(spark, PAGES), str(tmp_path))


def test_reads_and_writes_hadoop_viewfs_paths(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./all", tmp_path.as_uri()
    )
    write_warc(pages(spark, PAGES[:2]), "viewfs://crawls/all/first")
    assert (
        list((tmp_path / "first").glob("*.warc.gz"))
        and read_warc(spark, "viewfs://crawls/all").count() == 2
    )


def test_revisit_without_matching_response_has_null_original(spark, tmp_path):
    write_warc(pages(spark, PAGES[:2]), str(tmp_path))
    revisits_df = read_warc(spark, str(tmp_path)).filter(
        col("record_type") == "revisit"
    )
    assert [
        row.original for row in resolve_revisits(revisits_df, "payload").collect()
    ] == [None]


def test_reads_third_party_records_with_folded_headers_and_base32_digests():
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = (
        b"WARC/1.0\r\ncontent-type: application/http;\r\n\tmsgtype=response\r\nWARC-Payload-Digest: sha1:"
        + digest
    )
    record = (
        header + b"\r\nCONTENT-LENGTH: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    )
    assert read(gzip.compress(record)) == [(b"hello", None)]
    assert read(gzip.compress(record.replace(b"hello", b"jello"))) == [
        (b"jello", "wrong payload digest")
    ]


# The corrupt records below are synthetic test data.
RANDOM_BYTES = random.Random(0).randbytes(30_000)
UNCOMPRESSED_RECORD = gzip.decompress(resource(b"middle"))


@pytest.mark.parametrize(
    ("damaged", "expected"),
    [
        (resource(RANDOM_BYTES)[:-6] + b"\xff" * 6, (None, "broken gzip member")),
        (b"junk\x1f\x8b\x08junk" + RANDOM_BYTES, (None, "broken gzip member")),
        (gzip.compress(b"no record"), (None, "no WARC header")),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 6", b"Length: 5")),
            (None, "wrong content length"),
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD + bytes(50_000_000)),
            (None, "wrong content length"),
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"middle", b"muddle")),
            (b"muddle", "wrong block digest"),
        ),
    ],
    ids=["checksum", "junk", "header", "length", "bomb", "digest"],
)
def test_reports_corrupt_record_and_continues_reading(damaged, expected):
    assert read(resource(b"first") + damaged + resource(RANDOM_BYTES)) == [
        (b"first", None),
        expected,
        (RANDOM_BYTES, None),
    ]


def test_truncated_archive_returns_complete_records():
    assert read(resource(b"first") + resource(RANDOM_BYTES)[:-100]) == [
        (b"first", None),
        (None, "cut off"),
    ]
    assert read(b"") == []


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir),
            queries_sql.WARC_ROUND_TRIP_SQL,
            data_dir,
        )
