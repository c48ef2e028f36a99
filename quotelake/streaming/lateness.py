"""Hourly prices that are finalized shortly after each hour ends, and a repair job for late-arriving ticks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import HOUR, date_literal, period_start, shift_timestamp
from quotelake.jobs import silver
from quotelake.operators.ticks import (
    TICK_ORDER,
    last_tick,
    filter_usable_ticks,
    with_event_time,
)
from quotelake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LINEAGE,
    MESSAGE_ID_COLUMNS,
    PRICED_TICK,
    STRING,
    TICKS,
    TIMESTAMP,
    schema,
)
from quotelake.settings import StreamSettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.streaming.dedup import unseen_ticks
from quotelake.streaming.runner import MicroBatch, start_foreach_batch

ALLOWED_DELAY = timedelta(minutes=10)

CLOSED_PRICES = schema(
    coin_id=STRING,
    ts=TIMESTAMP,
    price=DOUBLE,
    n_on_time=BIGINT,
    n_late=BIGINT,
    closing=PRICED_TICK,
    trade_date=DATE,
    trade_hour=INT,
)
REPAIRED_PRICES = schema(
    coin_id=STRING,
    ts=TIMESTAMP,
    closed_price=DOUBLE,
    price=DOUBLE,
    n_late=BIGINT,
    is_revised=BOOLEAN,
    trade_date=DATE,
)


def closed_prices_table(folder: str) -> ParquetTable:
    """Return the table with the last on-time price and the on-time and late tick counts per coin and hour."""
    return ParquetTable.inside(
        folder, "closed_prices", CLOSED_PRICES, silver.BAR_KEY, silver.BY_HOUR
    )


def late_ticks_table(folder: str) -> ParquetTable:
    """Return the table of full late tick records, partitioned by event date."""
    return ParquetTable.inside(
        folder,
        "late_ticks",
        schema(TICKS, trade_date=DATE),
        MESSAGE_ID_COLUMNS,
        silver.BY_DATE,
    )


def _flag_late_ticks(ticks: DataFrame, allowed_delay: timedelta) -> DataFrame:
    """Select the columns needed for hourly prices, plus a ``late`` struct with the full record for late ticks only."""
    cutoff_ts = shift_timestamp(period_start("event_ts", HOUR), HOUR + allowed_delay)
    late_record = when(col("kafka_timestamp") > cutoff_ts, struct(*TICKS.names))
    return ticks.select(
        *LINEAGE.names,
        "coin_id",
        "event_ts",
        "current_price",
        late_record.alias("late"),
    )


def _add_lateness_counts(ticks: DataFrame) -> DataFrame:
    is_on_time = col("late").isNull()
    closing = when(is_on_time, struct(*TICK_ORDER, "current_price"))
    return ticks.withColumns(
        {
            "closing": closing,
            "n_on_time": is_on_time.cast("int"),
            "n_late": (~is_on_time).cast("int"),
        }
    )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*silver.BAR_KEY, *silver.BY_HOUR).agg(
        F.max("closing").alias("closing"),
        F.max("closing")["current_price"].alias("price"),
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("n_late").alias("n_late"),
    )


def start_late_tick_routing(
    ticks: DataFrame,
    folder: str,
    settings: StreamSettings,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamingQuery:
    """Finalize each hour ``allowed_delay`` after it ends, and route later ticks to a side table for the repair job.

    Lateness is based on each tick's Kafka timestamp rather than a watermark, so it is deterministic across replays.
    """
    prices_table = closed_prices_table(folder)
    late_table = late_ticks_table(folder)

    def route_batch(batch: MicroBatch) -> None:
        with unseen_ticks(
            batch, settings, "coin_id", "event_ts", "current_price", "late"
        ) as unseen_df:
            with_hour_df = unseen_df.withColumn(
                "ts", period_start("event_ts", HOUR)
            ).withColumns(silver.hour_partition_columns())
            batch.append_once(
                late_table,
                with_hour_df.filter(col("late").isNotNull()).select(
                    "late.*", "trade_date"
                ),
            )
            updates.merge(
                prices_table,
                _aggregate_hourly(_add_lateness_counts(with_hour_df)),
                _aggregate_hourly,
                batch.receipt,
            )

    return start_foreach_batch(
        _flag_late_ticks(filter_usable_ticks(ticks), allowed_delay),
        route_batch,
        settings,
        "late-tick-routing",
    )


def repaired_prices_table(folder: str) -> ParquetTable:
    """Return the table of original and repaired closing prices for each coin and hour with late ticks."""
    return ParquetTable.inside(
        folder, "repaired_prices", REPAIRED_PRICES, silver.BAR_KEY, silver.BY_DATE
    )


def repair_late_hours(spark: SparkSession, folder: str, since: date = date.min) -> None:
    """Recompute the price of every hour with late ticks, on or after the date ``since``.

    The published closed prices are not modified, and the job can be rerun whenever more late ticks arrive.
    """
    date_filter = col("trade_date") >= date_literal(since)
    last_late_df = (
        with_event_time(late_ticks_table(folder).read(spark).filter(date_filter))
        .groupBy("coin_id", period_start("event_ts", HOUR).alias("ts"))
        .agg(last_tick("current_price").alias("last_late"))
    )
    repaired_price = greatest("closing", "last_late")["current_price"]
    repaired_df = (
        closed_prices_table(folder)
        .read(spark)
        .filter(date_filter & (col("n_late") > 0))
        .join(last_late_df, list(silver.BAR_KEY))
        .withColumns(
            {
                "closed_price": col("price"),
                "price": repaired_price,
                "is_revised": ~repaired_price.eqNullSafe(col("price")),
            }
        )
    )
    repaired_prices_table(folder).write(repaired_df, "overwrite_partitions")
