"""CLI commands for streaming jobs. Each runs until stopped or, with ``--drain``, until available input is processed."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelake.cli import options
from quotelake.cli.command import command
from quotelake.cli.options import option, path, build_stream_settings, boolean_option
from quotelake.jobs.bronze import bronze_table, quarantine_table
from quotelake.jobs.silver import prices_table
from quotelake.schemas import CATALOG, COMMITS
from quotelake.settings import QualitySettings
from quotelake.sources.scans import scan_parquet
from quotelake.streaming import (
    boards,
    bronze,
    dedup,
    ingest,
    lateness,
    monitoring,
    prices,
)
from quotelake.streaming.runner import await_termination

FROM_TOPIC = (*options.TOPIC_OPTIONS, *options.STREAM_OPTIONS)
FROM_BRONZE = (options.BRONZE_OPTION, options.OUTPUT_OPTION, *options.STREAM_OPTIONS)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.topic(args, as_consumer=True).stream(spark, args.checkpoint)


def _read_tick_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return bronze_table(args.bronze).stream(spark, args.max_files_per_trigger)


@command(
    "ingest",
    *options.LANDING_OPTIONS,
    *FROM_TOPIC,
    boolean_option("--ordered", "publish each coin's messages in poll order"),
    boolean_option("--debug", "also print one line per quote"),
)
def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish quotes from responses in the landing zone as keyed JSON messages."""
    landing_zone = options.landing(args)
    settings = build_stream_settings(args)
    queries = [
        ingest.start_ingest(
            spark, landing_zone, options.topic(args), settings, ordered=args.ordered
        )
    ]
    if args.debug:
        queries.append(ingest.start_debug_output(spark, landing_zone, settings))
    await_termination(*queries)


@command(
    "bronze",
    *FROM_TOPIC,
    *options.BRONZE_OUTPUT_OPTIONS,
    *options.VALIDATION_OPTIONS,
    option("--metrics", "also keep quality metrics in this table", metavar="PATH"),
    *options.METRICS_OPTIONS,
    option(
        "--commits", "log of stored offsets to resume the group from", metavar="PATH"
    ),
    option("--progress-log", "folder that keeps every batch's report", metavar="PATH"),
    boolean_option("--preview", "report five rows of every batch"),
)
def run_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's valid messages to bronze."""
    query = bronze.start_bronze(
        spark,
        options.topic(args, as_consumer=True),
        options.build_bronze_output_table(args),
        build_stream_settings(args),
        commits=scan_parquet(spark, args.commits, COMMITS) if args.commits else None,
        rules=options.with_metrics_settings(options.build_quality_settings(args), args),
        metrics=bronze.metrics_table(args.metrics) if args.metrics else None,
        preview=args.preview,
        on_batch=(
            bronze.ProgressLog(spark, args.progress_log).add
            if args.progress_log
            else bronze.log_report
        ),
    )
    await_termination(query)


@command(
    "audited-bronze",
    *FROM_TOPIC,
    *options.BRONZE_OUTPUT_OPTIONS,
    options.QUARANTINE_OPTION,
    path("--ledger", "table of message counts per batch"),
)
def run_audited_bronze(spark: SparkSession, args: Namespace) -> None:
    """Write each micro-batch to the bronze, quarantine and audit ledger tables."""
    tables = (
        options.build_bronze_output_table(args),
        quarantine_table(args.quarantine),
        bronze.ledger_table(args.ledger),
    )
    topic = options.topic(args, as_consumer=True)
    await_termination(
        bronze.start_audited_bronze(spark, topic, *tables, build_stream_settings(args))
    )


@command("live-prices", *FROM_TOPIC, options.SILVER_OPTION)
def live_prices(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the hourly prices from the topic."""
    await_termination(
        prices.start_hourly_prices(
            _read_message_stream(spark, args), args.silver, build_stream_settings(args)
        )
    )


@command("live-metrics", *FROM_TOPIC, options.OUTPUT_OPTION, *options.METRICS_OPTIONS)
def live_metrics(spark: SparkSession, args: Namespace) -> None:
    """Continuously compute data quality metrics for the topic."""
    quality_settings = options.with_metrics_settings(QualitySettings(), args)
    await_termination(
        monitoring.start_quality_metrics(
            _read_message_stream(spark, args),
            args.output,
            build_stream_settings(args),
            quality_settings,
        )
    )


@command(
    "live-features",
    path("--bars", "folder in which hourly prices arrive"),
    options.GOLD_OPTION,
    *options.STREAM_OPTIONS,
)
def live_features(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly features as new bars arrive."""
    bars_df = prices_table(args.bars, ()).stream(spark, args.max_files_per_trigger)
    await_termination(
        prices.start_hourly_features(bars_df, args.gold, build_stream_settings(args))
    )


@command(
    "live-dedup",
    *FROM_BRONZE,
    option("--horizon-minutes", "drop ticks later than this", type=_parse_minutes),
    option(
        "--compact-every",
        "batches between compactions, or 0 for none",
        type=int,
        default=dedup.COMPACT_EVERY,
    ),
)
def live_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the tick stream, emitting each quote once."""
    ticks_df = _read_tick_stream(spark, args)
    settings = build_stream_settings(args)
    await_termination(
        dedup.start_first_sightings(
            ticks_df, args.output, settings, args.horizon_minutes, args.compact_every
        )
    )


@command(
    "live-late-routing",
    *FROM_BRONZE,
    option(
        "--delay-minutes",
        "how long an hour stays open",
        type=_parse_minutes,
        default=lateness.ALLOWED_DELAY,
    ),
)
def live_late_routing(spark: SparkSession, args: Namespace) -> None:
    """Finalize hourly prices after the allowed delay and route late ticks to a separate output."""
    ticks_df = _read_tick_stream(spark, args)
    await_termination(
        lateness.start_late_tick_routing(
            ticks_df, args.output, build_stream_settings(args), args.delay_minutes
        )
    )


@command("live-board", *FROM_BRONZE, options.CATALOG_OPTION)
def live_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest quote for each coin."""
    catalog_df = scan_parquet(spark, args.catalog, CATALOG)
    await_termination(
        boards.start_quote_board(
            _read_tick_stream(spark, args),
            catalog_df,
            args.output,
            build_stream_settings(args),
        )
    )


@command("live-movers", *FROM_BRONZE)
def live_movers(spark: SparkSession, args: Namespace) -> None:
    """Track each coin's performance over a 24-hour window that slides hourly."""
    await_termination(
        boards.start_sliding_movers(
            _read_tick_stream(spark, args), args.output, build_stream_settings(args)
        )
    )


@command(
    "live-sessions",
    *FROM_BRONZE,
    option(
        "--gap-minutes",
        "longest pause within a session",
        type=_parse_minutes,
        default=monitoring.SESSION_GAP,
    ),
)
def live_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize each coin's ticks into periods of uninterrupted feed activity."""
    await_termination(
        monitoring.start_feed_sessions(
            _read_tick_stream(spark, args),
            args.output,
            build_stream_settings(args),
            args.gap_minutes,
        )
    )
