"""The coin catalog: categories, plus names and all-time highs and lows derived from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    lower,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from quotelake.functions.numbers import finite_or_null
from quotelake.functions.times import HOUR, to_micros
from quotelake.operators import slices
from quotelake.operators.slices import SLICE_COLUMN, RunSpec
from quotelake.operators.ticks import last_tick
from quotelake.schemas import MESSAGE_ID_COLUMNS
from quotelake.scratch import reliable_checkpoint


def get_coin_categories(catalog: DataFrame) -> DataFrame:
    """Return each coin's trimmed, lower-cased category, dropping coins that have none."""
    return catalog.select("coin_id", lower(trim("category")).alias("category")).filter(
        col("category") != ""
    )


def upsert_catalog(catalog: DataFrame, ticks: DataFrame) -> DataFrame:
    """Upsert ticks into the catalog: insert new coins and update symbols, names and all-time highs and lows."""
    tick_summary_df = ticks.groupBy("coin_id").agg(
        last_tick("symbol", "name").alias("latest"),
        F.min(
            struct(
                (-col("current_price")).alias("highest_wins"),
                "event_ts",
                "current_price",
            )
        ).alias("high"),
        F.min(struct("current_price", "event_ts")).alias("low"),
    )
    updates = {name: coalesce(col("latest")[name], name) for name in ("symbol", "name")}
    for column, extreme_tick, is_within_record in (
        ("ath", col("high"), finite_or_null("ath") >= col("high.current_price")),
        ("atl", col("low"), finite_or_null("atl") <= col("low.current_price")),
    ):
        keep_existing = extreme_tick.isNull() | is_within_record
        updates[column] = when(keep_existing, col(column)).otherwise(
            extreme_tick["current_price"]
        )
        updates[f"{column}_date"] = when(
            keep_existing, col(f"{column}_date")
        ).otherwise(extreme_tick["event_ts"])
    return (
        catalog.join(tick_summary_df, "coin_id", "full")
        .withColumns(updates)
        .select(*catalog.columns)
    )


def build_identity_history(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name, with contiguous, versioned validity periods."""
    deduplicated_df = (
        ticks.groupBy("coin_id", "event_ts")
        .agg(last_tick("symbol", "name", order=MESSAGE_ID_COLUMNS).alias("tick"))
        .select(
            "coin_id", "event_ts", "tick.symbol", "tick.name", lit(1).alias("n_ticks")
        )
        .withColumn(SLICE_COLUMN, slices.slice_by_time("event_ts", HOUR))
    )
    run_spec = RunSpec(same=["symbol", "name"], totals={"n_ticks": F.sum})
    periods_df = reliable_checkpoint(
        slices.find_consecutive_runs(
            deduplicated_df, ["coin_id"], unix_micros("event_ts"), run_spec
        ).withColumns(
            {
                "valid_from": timestamp_micros("first"),
                SLICE_COLUMN: slices.slice_by_number("first", to_micros(HOUR)),
            }
        )
    )
    versioned_df = slices.with_running_aggregates(
        periods_df, ["coin_id"], ["valid_from"], version=slices.total(lit(1))
    )
    return slices.with_lag(
        versioned_df, ["coin_id"], desc("valid_from"), "valid_from", "valid_to"
    ).select(
        "coin_id",
        col("version").cast("int"),
        "symbol",
        "name",
        "valid_from",
        "valid_to",
        "n_ticks",
    )
