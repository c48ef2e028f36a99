"""CLI commands for batch jobs and named queries."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.cli import options
from quotelake.cli.command import command
from quotelake.cli.options import option, path, boolean_option
from quotelake.jobs import (
    bronze,
    camel_case,
    catalog,
    gold,
    medallion,
    silver,
    skew_lab,
)
from quotelake.operators import coverage
from quotelake.plans.registry import discover_queries
from quotelake.schemas import BARS, CATALOG, WATCHLIST
from quotelake.sources.scans import scan_parquet
from quotelake.sources.tables import WRITE_MODES
from quotelake.streaming import lateness

EXPORT_FILES = option(
    "--files", "files per exported table", type=int, default=gold.NUM_EXPORT_FILES
)
LOAD = option("--load", "the load's number", type=int, required=True)
RESULT = (
    option(
        "--output",
        "write the result to this new folder instead of showing it",
        metavar="PATH",
    ),
    option("--rows", "how many rows to show", type=int, default=20),
)


def _read_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return bronze.bronze_table(args.bronze).read_input(spark)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


@command("backfill", *options.TOPIC_OPTIONS, path("--output", "the raw bronze table"))
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the raw bronze table with all messages retained in the topic."""
    bronze.backfill_raw(spark, options.topic(args), args.output)


@command(
    "load",
    *options.TOPIC_OPTIONS,
    *options.BRONZE_OUTPUT_OPTIONS,
    options.QUARANTINE_OPTION,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the topic's retained messages into bronze and quarantine the invalid ones."""
    quarantine = bronze.quarantine_table(args.quarantine)
    bronze.load_with_quarantine(
        options.topic(args).read(spark),
        options.build_bronze_output_table(args),
        quarantine,
    )


@command("recover", options.QUARANTINE_OPTION, *options.BRONZE_OUTPUT_OPTIONS)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover into bronze the messages quarantined only because their price was a JSON string."""
    bronze.recover_quoted_prices(
        spark,
        bronze.quarantine_table(args.quarantine),
        options.build_bronze_output_table(args),
    )


@command(
    "strict-load",
    *options.TOPIC_OPTIONS,
    *options.BRONZE_OUTPUT_OPTIONS,
    boolean_option("--fail-fast", "fail the whole job on the first malformed message"),
)
def strict_load(spark: SparkSession, args: Namespace) -> None:
    """Load only the (hour, Kafka partition) groups with no malformed messages, and show the rejected groups."""
    load_status_df = bronze.load_strict(
        options.topic(args).read(spark),
        options.build_bronze_output_table(args),
        args.fail_fast,
    )
    load_status_df.filter("NOT committed").orderBy("hour_ts", "kafka_partition").show()


@command(
    "append",
    options.BRONZE_OPTION,
    *options.BRONZE_OUTPUT_OPTIONS,
    *options.VALIDATION_OPTIONS,
    option(
        "--mode", "what to do with stored rows", choices=WRITE_MODES, default="append"
    ),
)
def append(spark: SparkSession, args: Namespace) -> None:
    """Write a tick table to bronze with the given partitioning and file options."""
    bronze.write_ticks(
        _read_ticks(spark, args),
        options.build_bronze_output_table(args),
        options.build_quality_settings(args),
        args.mode,
    )


@command(
    "import-camel-case",
    path("--old", "the camel-case table to take over"),
    *options.BRONZE_OUTPUT_OPTIONS,
)
def import_camel_case(spark: SparkSession, args: Namespace) -> None:
    """Import the valid rows of a legacy camelCase bronze table idempotently."""
    camel_case.import_legacy_table(
        spark, args.old, options.build_bronze_output_table(args)
    )


@command(
    "compact",
    *options.BRONZE_OUTPUT_OPTIONS,
    option("--where", "SQL condition that picks the partitions"),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact bronze into fewer files and remove duplicates left by replayed batches."""
    bronze.compact(spark, options.build_bronze_output_table(args), args.where)


@command(
    "silver",
    options.BRONZE_OPTION,
    boolean_option("--raw", "bronze holds raw messages"),
    options.SILVER_OPTION,
    options.SILVER_LAYOUT_OPTION,
)
def build_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly prices from bronze."""
    partition_columns = options.SILVER_LAYOUTS[args.layout]
    silver.build_prices(
        spark, args.bronze, args.silver, raw=args.raw, partition_by=partition_columns
    )


@command(
    "silver-import",
    path("--archive", "stored hourly prices"),
    options.SILVER_OPTION,
    options.SILVER_LAYOUT_OPTION,
)
def import_silver(spark: SparkSession, args: Namespace) -> None:
    """Initialize the hourly price table from an archive."""
    archive_df = scan_parquet(spark, args.archive, BARS)
    silver.import_archive(archive_df, args.silver, options.SILVER_LAYOUTS[args.layout])


@command("silver-load", options.BRONZE_OPTION, options.SILVER_OPTION, LOAD)
def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge one incremental load of ticks into the hourly prices."""
    silver.merge_load(_read_ticks(spark, args), args.silver, args.load)


@command(
    "silver-rebuild",
    options.BRONZE_OPTION,
    options.SILVER_OPTION,
    path("--coins", "table of the coins to rebuild"),
    option("--day", "the UTC date to rebuild", type=date.fromisoformat, required=True),
)
def rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one day of hourly prices for the selected coins."""
    silver.rebuild_day(
        args.bronze, args.silver, scan_parquet(spark, args.coins, WATCHLIST), args.day
    )


@command("silver-check", options.BRONZE_OPTION, options.SILVER_OPTION, *RESULT)
def check_silver(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the hourly prices against bronze and list the mismatches."""
    _write_or_show(
        coverage.reconcile_bars(
            silver.read_bars(spark, args.silver), _read_ticks(spark, args)
        ),
        args,
    )


@command(
    "repair-late",
    path("--routed", "the folder that live-late-routing writes"),
    option(
        "--since",
        "the first UTC date to repair",
        type=date.fromisoformat,
        default=date.min,
    ),
)
def repair_late(spark: SparkSession, args: Namespace) -> None:
    """Recompute finalized hourly prices to include late-arriving ticks."""
    lateness.repair_late_hours(spark, args.routed, args.since)


@command(
    "gold",
    options.SILVER_OPTION,
    options.GOLD_OPTION,
    option("--only", "build one table", choices=("features", "movers")),
)
def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly features and the 24-hour movers from silver."""
    if args.only != "movers":
        gold.build_features(spark, args.silver, args.gold)
    if args.only != "features":
        gold.build_movers(spark, args.silver, args.gold)


@command("gold-extend", options.SILVER_OPTION, options.GOLD_OPTION)
def extend_gold(spark: SparkSession, args: Namespace) -> None:
    """Upsert features for new or revised hourly prices."""
    gold.upsert_features(silver.read_bars(spark, args.silver), args.gold)


@command("gold-movers", options.SILVER_OPTION, options.GOLD_OPTION)
def refresh_movers(spark: SparkSession, args: Namespace) -> None:
    """Refresh the 24-hour movers from the latest dates in silver."""
    gold.refresh_movers(spark, args.silver, args.gold)


@command(
    "refresh", options.BRONZE_OPTION, options.SILVER_OPTION, options.GOLD_OPTION, LOAD
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply one incremental load of ticks to silver and both gold tables."""
    medallion.refresh(_read_ticks(spark, args), args.silver, args.gold, args.load)


@command(
    "export",
    options.GOLD_OPTION,
    path("--output", "folder for the copies"),
    EXPORT_FILES,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export both gold tables as a small number of plain Parquet files."""
    gold.export(spark, args.gold, args.output, args.files)


@command("coins", options.BRONZE_OPTION, options.CATALOG_OPTION, options.OUTPUT_OPTION)
def merge_coins(spark: SparkSession, args: Namespace) -> None:
    """Merge ticks into the coin table."""
    catalog.merge_ticks(
        _read_ticks(spark, args),
        scan_parquet(spark, args.catalog, CATALOG),
        args.output,
    )


@command("medallion", *options.TOPIC_OPTIONS, options.LAKE_OPTION, EXPORT_FILES)
def run_medallion(spark: SparkSession, args: Namespace) -> None:
    """Run the raw bronze, silver, gold and export stages, starting from the topic."""
    medallion.run_from_topic(
        spark, options.topic(args), medallion.LakePaths(args.lake), args.files
    )


@command(
    "responses-to-movers",
    *options.LANDING_OPTIONS,
    options.MAX_FILES_PER_TRIGGER_OPTION,
    options.SPREAD_OPTION,
    options.LAKE_OPTION,
)
def responses_to_movers(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, bronze, silver and movers stages, starting from responses in the landing zone."""
    medallion.run_from_responses(
        spark, options.landing(args), medallion.LakePaths(args.lake)
    )


@command(
    "skew-lab",
    options.BRONZE_OPTION,
    options.CATALOG_OPTION,
    option(
        "--strategy",
        "which runs to make",
        nargs="+",
        choices=skew_lab.STRATEGIES,
        default=skew_lab.STRATEGIES,
    ),
    boolean_option("--tasks", "report the join's tasks instead of its result"),
    *RESULT,
)
def run_skew_lab(spark: SparkSession, args: Namespace) -> None:
    """Benchmark naive, salted and adaptive (AQE) joins of ticks to the coin catalog."""
    metrics_fn = skew_lab.task_figures if args.tasks else skew_lab.category_figures
    catalog_df = scan_parquet(spark, args.catalog, CATALOG)
    _write_or_show(
        skew_lab.benchmark_join_strategies(
            _read_ticks(spark, args), catalog_df, args.strategy, metrics_fn
        ),
        args,
    )


@command(
    "query",
    option(
        "query",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    path("--data", "folder of the input tables"),
    *RESULT,
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    _write_or_show(discover_queries()[args.query](spark, args.data), args)
