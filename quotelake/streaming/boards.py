"""Live boards built from a tick stream: the latest quotes, and 24-hour performance in hourly sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.numbers import (
    percentage_change,
    positive_or_null,
    simple_return,
)
from quotelake.functions.times import utc_date
from quotelake.jobs.catalog import coin_bucket
from quotelake.operators import candles
from quotelake.operators.ticks import TICK_ORDER, get_latest_ticks, filter_usable_ticks
from quotelake.schemas import DATE, DOUBLE, INT, PRICED_TICK, STRING, TIMESTAMP, schema
from quotelake.settings import StreamSettings
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.streaming.runner import MicroBatch, start_foreach_batch

QUOTE_BOARD = schema(
    schema(coin_id=STRING),
    PRICED_TICK,
    symbol=STRING,
    market_cap=DOUBLE,
    category=STRING,
    ath_change_percentage=DOUBLE,
    bucket=INT,
)
SLIDING_MOVERS = schema(
    coin_id=STRING,
    window_end=TIMESTAMP,
    first_price=DOUBLE,
    last_price=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    ret_24h=DOUBLE,
    opening=PRICED_TICK,
    closing=PRICED_TICK,
    end_date=DATE,
)


def quote_board_table(path: str) -> ParquetTable:
    return ParquetTable(path, QUOTE_BOARD, ("coin_id",), ("bucket",))


def start_quote_board(
    ticks: DataFrame, catalog_df: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each coin's latest quote, with its category and percentage change from the catalog's all-time high.

    The catalog is joined after the ticks are reduced to one row per coin, so hot keys do not skew the join.
    """
    table = quote_board_table(path)
    value_cols = ("symbol", "current_price", "market_cap")

    def get_latest_quotes(rows: DataFrame) -> DataFrame:
        return get_latest_ticks(rows, *value_cols).withColumn("bucket", coin_bucket())

    def build_board(rows: DataFrame) -> DataFrame:
        enriched_df = get_latest_quotes(rows).join(
            catalog_df.select("coin_id", "category", "ath"), "coin_id", "left"
        )
        return enriched_df.withColumn(
            "ath_change_percentage",
            percentage_change("current_price", positive_or_null("ath")),
        )

    def upsert_batch(batch: MicroBatch) -> None:
        updates.merge(table, get_latest_quotes(batch.rows), build_board)

    return start_foreach_batch(
        filter_usable_ticks(ticks).select("coin_id", *TICK_ORDER, *value_cols),
        upsert_batch,
        settings,
        "quote-board",
    )


def sliding_movers_table(path: str) -> ParquetTable:
    return ParquetTable(path, SLIDING_MOVERS, ("coin_id", "window_end"), ("end_date",))


def _combine_windows(rows: DataFrame) -> DataFrame:
    first_price = col("opening.current_price")
    last_price = col("closing.current_price")
    return (
        rows.groupBy("coin_id", "window_end", "end_date")
        .agg(*candles.candle_rollup_aggregates())
        .withColumns(
            {
                "first_price": first_price,
                "last_price": last_price,
                "ret_24h": simple_return(last_price, first_price),
            }
        )
    )


def start_sliding_movers(
    ticks: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each coin's performance over 24-hour windows that slide hourly. Late ticks update past windows."""
    table = sliding_movers_table(path)

    def upsert_batch(batch: MicroBatch) -> None:
        windows_df = candles.build_sliding_candles(batch.rows)
        updates.merge(
            table,
            windows_df.withColumn("end_date", utc_date("window_end")),
            _combine_windows,
        )

    prices_df = filter_usable_ticks(ticks, positive=True).select(
        "coin_id", *PRICED_TICK.names
    )
    return start_foreach_batch(prices_df, upsert_batch, settings, "sliding-movers")
