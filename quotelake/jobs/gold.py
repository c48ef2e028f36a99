"""Gold layer jobs: ``features_hourly``, ``top_movers_24h``, and compacted exports of both for dashboards.

Both tables can be rebuilt from silver or updated incrementally without scanning its history. Incremental updates
use an auxiliary table with one row per coin: a date index for the features, and the last bar before the window for
the movers. A rebuild with ``for_updates=False`` skips it; the next update then scans the history once to build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from quotelake.functions.times import DAY, utc_date
from quotelake.jobs import coin_dates, silver
from quotelake.jobs.catalog import coin_bucket
from quotelake.jobs.silver import BAR_KEY, BY_DATE
from quotelake.operators import features, movers
from quotelake.operators.bars import (
    last_bars,
    drop_overlap_bars,
    filter_valid_bars,
    slice_with_bar_overlap,
)
from quotelake.schemas import BARS, DATE, FEATURES, INT, MOVERS, schema
from quotelake.scratch import cached, reliable_checkpoint
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable
from quotelake.sources.updates import IdempotencyToken

NUM_EXPORT_FILES = 4

# Name of the idempotency token whose version is the exclusive start of the movers window, in epoch microseconds.
WINDOW_START = "window_start"


def features_table(gold_path: str) -> ParquetTable:
    return ParquetTable.inside(
        gold_path,
        "features_hourly",
        schema(FEATURES, trade_date=DATE),
        BAR_KEY,
        BY_DATE,
    )


def movers_table(gold_path: str) -> ParquetTable:
    return ParquetTable.inside(gold_path, "top_movers_24h", MOVERS, ("mover_rank",))


def last_bars_table(gold_path: str) -> ParquetTable:
    """Return the state table holding each coin's last bar before the movers window, regardless of its age."""
    return ParquetTable.inside(
        gold_path, "last_bars", schema(BARS, bucket=INT), ("coin_id",), ("bucket",)
    )


def write_features(
    bars: DataFrame, gold_path: str, *, for_updates: bool = True
) -> None:
    table = features_table(gold_path)
    feature_rows = features.hourly_features(
        filter_valid_bars(bars), "market_cap", "volume"
    )
    table.overwrite(feature_rows.withColumn("trade_date", utc_date("ts")))
    if for_updates:
        coin_dates.ensure_index(bars.sparkSession, table)


def build_features(
    spark: SparkSession, silver_path: str, gold_path: str, *, for_updates: bool = True
) -> None:
    """Rebuild ``features_hourly`` from all bars in silver."""
    write_features(
        silver.read_bars(spark, silver_path), gold_path, for_updates=for_updates
    )


def upsert_features(bars: DataFrame, gold_path: str) -> None:
    """Upsert new, late and revised bars into ``features_hourly``, with the same result as a full rebuild.

    Unchanged bars are ignored, and bars newer than the stored ones are appended. A late or revised bar triggers a
    rewrite of the date partitions whose features it affects. Apart from the input bars' own partitions, only those
    that hold the neighbours of a changed bar are read.
    """
    spark = bars.sparkSession
    table = features_table(gold_path)
    updates.recover_and_check_pending(spark, table)
    if not table.exists(spark):
        write_features(bars, gold_path)
        return
    # Checkpoint instead of caching: Spark does not reuse shuffles downstream of a cache, so slicing would join and
    # pack the neighbouring bars twice.
    changed = reliable_checkpoint(_find_changed_bars(table, bars))
    if changed.isEmpty():
        return
    coin_dates.add_bars_to_index(table, changed)
    surrounding_bars = coin_dates.read_surrounding_bars(
        table, changed, features.LOOKBACK_BARS
    )
    with cached(
        _compute_affected_features(
            changed, surrounding_bars.join(changed, list(BAR_KEY), "left_anti")
        )
    ) as affected:
        if affected.filter("is_stored").isEmpty():
            table.append(affected)
        else:
            unaffected = table.read_partitions(affected).join(
                affected, list(BAR_KEY), "left_anti"
            )
            updates.replace_partitions(
                table, unaffected.unionByName(affected.select(*unaffected.columns))
            )


def _find_changed_bars(table: ParquetTable, bars: DataFrame) -> DataFrame:
    """Return the distinct bars that are new or differ from their stored values. ``is_stored`` flags the latter."""
    measures = struct("price", "market_cap", "volume")
    incoming = (
        filter_valid_bars(bars)
        .select(*BARS.names, utc_date("ts").alias("trade_date"))
        .distinct()
    )
    return (
        incoming.join(
            table.read_partitions(incoming).select(*BAR_KEY, measures.alias("stored")),
            list(BAR_KEY),
            "left",
        )
        .filter(~measures.eqNullSafe(col("stored")))
        .select(*BARS.names, col("stored").isNotNull().alias("is_stored"))
    )


def _compute_affected_features(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Compute features for the changed bars and for stored bars with a changed bar in their lookback window."""
    combined = changed.withColumn("is_changed", lit(True)).union(
        unchanged.select(*BARS.names, lit(True), lit(False))
    )
    # ``coin_id`` is never null, but Spark would otherwise infer this filter on only one side of the slicing join,
    # which prevents shuffle reuse.
    combined = combined.filter(col("coin_id").isNotNull())
    sliced = slice_with_bar_overlap(
        combined,
        features.LOOKBACK_BARS,
        "price",
        "market_cap",
        "volume",
        "is_stored",
        "is_changed",
    )
    is_affected = F.max("is_changed").over(last_bars(features.LOOKBACK_BARS + 1))
    return (
        drop_overlap_bars(
            features.with_bar_features(sliced).withColumn("affected", is_affected)
        )
        .filter("affected")
        .select(*FEATURES.names, "is_stored", utc_date("ts").alias("trade_date"))
    )


def build_movers(
    spark: SparkSession, silver_path: str, gold_path: str, *, for_updates: bool = True
) -> None:
    """Rebuild ``top_movers_24h`` from the last 24 hours of silver, ignoring state from earlier runs."""
    recent = silver.read_recent_bars(spark, silver_path, DAY)
    last_bars_before = movers.get_latest_bars(recent.before)
    if for_updates:
        _write_movers(gold_path, recent, last_bars_before)
    else:
        updates.revoke_token(spark, last_bars_table(gold_path), WINDOW_START)
        movers_table(gold_path).overwrite(
            movers.rank_top_movers(recent.window, last_bars_before)
        )


def refresh_movers(
    spark: SparkSession, silver_path: str, gold_path: str, *changed_bars: DataFrame
) -> None:
    """Refresh ``top_movers_24h`` incrementally, reading silver only from the previous window's start date onwards.

    Bars on older dates that were added or revised since the last run must be passed as ``changed_bars``.
    """
    state_table = last_bars_table(gold_path)
    updates.recover_and_check_pending(spark, state_table)
    previous_start = updates.get_last_committed_version(
        spark, state_table, WINDOW_START
    )
    if previous_start is None:
        build_movers(spark, silver_path, gold_path)
        return
    recent = silver.read_recent_bars(spark, silver_path, DAY, previous_start)
    revisions = (
        filter_valid_bars(bars).filter(unix_micros("ts") <= recent.start)
        for bars in changed_bars
    )
    _write_movers(
        gold_path,
        recent,
        movers.get_latest_bars(state_table.read(spark), recent.before, *revisions),
    )


def _write_movers(
    gold_path: str, recent: silver.RecentBars, last_bars_before: DataFrame
) -> None:
    """Write the state table before the movers, so that a retry resumes from it and computes the same window."""
    spark = recent.window.sparkSession
    state_table = last_bars_table(gold_path)
    updates.replace_all(
        state_table, last_bars_before.withColumn("bucket", coin_bucket())
    )
    updates.record(spark, state_table, IdempotencyToken(WINDOW_START, recent.start))
    movers_table(gold_path).overwrite(
        movers.rank_top_movers(recent.window, state_table.read(spark))
    )


def export(
    spark: SparkSession,
    gold_path: str,
    export_path: str,
    n_files: int = NUM_EXPORT_FILES,
) -> None:
    """Export both gold tables to at most ``n_files`` unpartitioned files each, sorted by key."""
    for table_factory in (features_table, movers_table):
        table_factory(gold_path).export(spark, table_factory(export_path).path, n_files)
