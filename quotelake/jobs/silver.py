"""Silver layer jobs for ``prices_hourly``, which holds one price, market cap and volume per coin and hour."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from quotelake.functions.times import (
    DAY,
    MIN_EPOCH_MICROS,
    date_literal,
    to_micros,
    period_start,
    utc_date,
    utc_hour,
)
from quotelake.jobs import bronze
from quotelake.operators import wire
from quotelake.operators.bars import build_hourly_bars, filter_valid_bars
from quotelake.operators.ticks import TICK_ORDER, filter_usable_ticks
from quotelake.schemas import (
    BARS,
    BIGINT,
    DATE,
    INT,
    MESSAGE_ID_COLUMNS,
    TIMESTAMP,
    schema,
)
from quotelake.scratch import cached, reliable_checkpoint
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.updates import IdempotencyToken

BAR_KEY = ("coin_id", "ts")
BY_COIN = ("coin_id",)
BY_DATE = ("trade_date",)
BY_HOUR = (*BY_DATE, "trade_hour")
INITIAL_LOAD = 0

# Each bar also records its lineage: the source tick (null for imported bars), the load that created the bar
# and the load that delivered the source tick.
PRICES_SCHEMA = schema(
    BARS,
    quote_ts=TIMESTAMP,
    kafka_partition=BIGINT,
    kafka_offset=BIGINT,
    first_load=BIGINT,
    last_load=BIGINT,
    trade_date=DATE,
    trade_hour=INT,
)


def prices_table(path: str, partition_by: Sequence[str] = BY_COIN) -> ParquetTable:
    """Return the hourly prices table.

    Partition ``BY_COIN`` for single-coin reads and rebuilds, ``BY_DATE`` for scheduled loads, or ``BY_HOUR`` for
    streaming.
    """
    return ParquetTable(path, PRICES_SCHEMA, BAR_KEY, tuple(partition_by))


def hour_partition_columns() -> dict[str, Column]:
    """Return the ``BY_HOUR`` partition columns, derived from a bar's ``ts``."""
    return {"trade_date": utc_date("ts"), "trade_hour": utc_hour("ts")}


def read_bars(spark: SparkSession, silver_path: str) -> DataFrame:
    return filter_valid_bars(prices_table(silver_path).read_input(spark)).select(
        *BARS.names
    )


class RecentBars(NamedTuple):
    """Bars split at ``start`` (epoch microseconds): ``before`` holds those at or before it, ``window`` those after."""

    start: int
    before: DataFrame
    window: DataFrame


def read_recent_bars(
    spark: SparkSession,
    silver_path: str,
    window_size: timedelta,
    since: int = MIN_EPOCH_MICROS,
) -> RecentBars:
    """Read valid bars from the date of ``since`` onwards and split them ``window_size`` before the latest bar.

    For a date-partitioned table, older partitions are not listed, and each side of the split reads only its own dates.
    """

    def to_timestamp(micros: int) -> Column:
        return timestamp_micros(lit(micros))

    def find_window_start(candidates: Iterable[DataFrame]) -> int:
        max_timestamps = (
            bars.select(unix_micros(F.max("ts"))).first()[0] for bars in candidates
        )
        return next(
            (
                max_ts - to_micros(window_size)
                for max_ts in max_timestamps
                if max_ts is not None
            ),
            since,
        )

    table = prices_table(silver_path).as_stored(spark)
    ts = col("ts")
    trade_date = col("trade_date")
    if table.partition_by[:1] == BY_DATE:
        dates = table.first_partitions(spark).filter(
            trade_date >= utc_date(to_timestamp(since))
        )
        bars = filter_valid_bars(table.read_partitions(dates))
        epoch_days_desc = sorted(
            (
                epoch_day
                for (epoch_day,) in dates.select(unix_date(trade_date)).collect()
            ),
            reverse=True,
        )
        start = find_window_start(
            bars.filter(unix_date(trade_date) == epoch_day)
            for epoch_day in epoch_days_desc
        )
        before = bars.filter(trade_date <= utc_date(to_timestamp(start)))
        window = bars.filter(trade_date >= utc_date(to_timestamp(start)))
    else:
        before = window = filter_valid_bars(table.read_input(spark)).filter(
            ts >= period_start(to_timestamp(since), DAY)
        )
        start = find_window_start([window])
    return RecentBars(
        start,
        before.filter(ts <= to_timestamp(start)),
        window.filter(ts > to_timestamp(start)),
    )


def aggregate_ticks_to_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate bronze rows into hourly bars. ``merge_load`` and ``read_bars_for_ticks`` reuse the result if cached."""
    return build_hourly_bars(filter_usable_ticks(ticks))


def read_bars_for_ticks(ticks: DataFrame, silver_path: str) -> DataFrame:
    """Read the stored bars for the coins and hours covered by the given bronze rows."""
    bar_keys = reliable_checkpoint(
        aggregate_ticks_to_bars(ticks).select(*BAR_KEY)
    ).withColumns(hour_partition_columns())
    return (
        prices_table(silver_path)
        .read_partitions(bar_keys)
        .join(bar_keys, list(BAR_KEY), "left_semi")
        .select(*BARS.names)
    )


def _with_load_metadata(bars: DataFrame, load_id: int) -> DataFrame:
    load_id_col = lit(load_id).cast("bigint")
    return bars.withColumns(
        {
            "first_load": load_id_col,
            "last_load": load_id_col,
            **hour_partition_columns(),
        }
    )


def build_prices(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    raw: bool = False,
    partition_by: Sequence[str] = BY_COIN,
    order: Sequence[str] = TICK_ORDER,
) -> None:
    """Rebuild silver's hourly prices from all valid ticks in the decoded or ``raw`` bronze table."""
    if raw:
        ticks = wire.decode_valid_ticks(bronze.read_raw_messages(spark, bronze_path))
    else:
        ticks = bronze.bronze_table(bronze_path).read_input(spark)
    prices_table(silver_path, partition_by).overwrite(
        _with_load_metadata(
            build_hourly_bars(filter_usable_ticks(ticks), order), INITIAL_LOAD
        )
    )


def _prepare_archive_bars(archive: DataFrame) -> DataFrame:
    return _with_load_metadata(
        archive.filter(col("coin_id") != "").select(*BARS.names).distinct(),
        INITIAL_LOAD,
    )


def import_archive(
    archive: DataFrame, silver_path: str, partition_by: Sequence[str] = BY_COIN
) -> None:
    """Initialize silver from archived hourly prices with no source ticks. Any tick for the same hour supersedes them."""
    prices_table(silver_path, partition_by).overwrite(_prepare_archive_bars(archive))


def insert_missing_archive_bars(archive: DataFrame, silver_path: str) -> None:
    """Insert archived prices that are missing from silver. A new table is partitioned by date."""
    with cached(_prepare_archive_bars(archive)) as bars:
        updates.insert_if_absent(
            prices_table(silver_path, BY_DATE).as_stored(archive.sparkSession), bars
        )


def _get_latest_bar_per_hour(rows: DataFrame) -> DataFrame:
    """Return the bar with the latest source tick for each coin and hour, breaking ties by earliest load."""
    load_tiebreaker = (-col("last_load")).alias("earlier_load_wins")
    bar = struct(
        "quote_ts",
        *MESSAGE_ID_COLUMNS,
        load_tiebreaker,
        "last_load",
        "price",
        "market_cap",
        "volume",
    )
    return (
        rows.groupBy(*BAR_KEY)
        .agg(F.max(bar).alias("bar"), F.min("first_load").alias("first_load"))
        .select(*BAR_KEY, "first_load", "bar.*")
        .withColumns(hour_partition_columns())
    )


def merge_load(
    ticks: DataFrame,
    silver_path: str,
    load_id: int,
    token: IdempotencyToken | None = None,
    partition_by: Sequence[str] = BY_DATE,
) -> None:
    """Upsert one load of bronze rows into silver, rewriting only the affected partitions.

    Loads may arrive in any order, and a completed load is skipped. ``partition_by`` applies only to a new table.
    """
    spark = ticks.sparkSession
    token = token or IdempotencyToken(f"load-{load_id}", load_id)
    table = prices_table(silver_path, partition_by).as_stored(spark)
    if updates.recover_and_check_pending(spark, table, token):
        updates.merge(
            table,
            _with_load_metadata(aggregate_ticks_to_bars(ticks), load_id),
            _get_latest_bar_per_hour,
        )
        updates.record(spark, table, token)


def rebuild_day(
    bronze_path: str, silver_path: str, coins: DataFrame, day: date
) -> None:
    """Rebuild all bars of ``coins`` for one UTC ``day``, reading only the matching bronze partitions."""
    spark = coins.sparkSession
    start = datetime.combine(day, time())
    table = prices_table(silver_path).as_stored(spark)
    updates.recover_and_check_pending(spark, table)
    ticks = filter_usable_ticks(
        bronze.scan_hours(spark, bronze_path, start, start + DAY, coins)
    )
    rebuild_keys = coins.select("coin_id", date_literal(day).alias("trade_date"))
    existing = table.read_partitions(rebuild_keys)
    unaffected = existing.join(rebuild_keys, rebuild_keys.columns, "left_anti")
    updates.replace_partitions(
        table,
        unaffected.unionByName(
            _with_load_metadata(build_hourly_bars(ticks), INITIAL_LOAD)
        ),
        replaced=existing,
    )
