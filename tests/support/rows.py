"""Builders for small test inputs. All coins, prices and credentials are synthetic test data."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.settings import StreamSettings

START = datetime(2025, 1, 2, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def to_iso(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        milliseconds=1
    )


def tick(
    offset: int,
    coin: str | None = "alpha",
    hours: float = 0,
    price: float | None = 1.0,
    **other,
) -> dict:
    return {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": at(hours),
        "coin_id": coin,
        "symbol": "sym",
        "name": "Name",
        "current_price": price,
        "last_updated": to_iso(at(hours)),
        "ingest_timestamp": to_epoch_millis(at(hours)),
        **other,
    }


def quote(
    coin: object = "alpha", hours: float = 0, price: object = 1.0, **other
) -> dict:
    coin_fields = {"id": coin, "symbol": "sym", "name": "Name"}
    return {
        **coin_fields,
        "current_price": price,
        "last_updated": to_iso(at(hours)),
        **other,
    }


def message(
    offset: int, value: dict | str | bytes | None, hours: float = 0, **other
) -> dict:
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": at(hours),
        "topic": "markets",
        "msg_value": value.encode() if isinstance(value, str) else value,
        **other,
    }


def response(
    sequence_number: int, body: list | str | None, hours: float = 0, **other
) -> dict:
    return {
        "response_id": sequence_number,
        "poll_id": sequence_number,
        "attempt": 1,
        "fetched_at": at(hours),
        "request_url": "https://quotes.example/markets?page=1&api_key=made-up-secret",
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **other,
    }


def bar(
    coin: str,
    hours: int,
    price: float,
    market_cap: float | None = None,
    volume: float | None = None,
) -> dict:
    return {
        "coin_id": coin,
        "ts": at(hours),
        "price": price,
        "market_cap": market_cap,
        "volume": volume,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    folder: Path | str, rows: Iterable[dict], schema: StructType
) -> None:
    """Write the rows to a new Parquet file in the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), Path(folder, f"{uuid.uuid4().hex}.parquet")
    )


def drain(folder: Path, checkpoint_name: str = "checkpoint") -> StreamSettings:
    return StreamSettings(str(folder / checkpoint_name), drain=True)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = collect_dicts(df.select(*columns).orderBy(*columns))
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def get_data_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet data file in a table, keyed by relative path."""
    mtimes = {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if not path.parts[0].startswith(("_", "."))
    }


@contextmanager
def unreadable(folder: Path | str, except_matching: str) -> Iterator[None]:
    """Temporarily corrupt the data files whose paths don't match `except_matching`, so reading them fails."""
    paths_to_corrupt = [
        Path(folder, path)
        for path in get_data_file_mtimes(folder)
        if not re.search(except_matching, str(path))
    ]
    original_contents = {path: path.read_bytes() for path in paths_to_corrupt}
    assert paths_to_corrupt
    for path in paths_to_corrupt:
        path.write_bytes(b"made unreadable for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
