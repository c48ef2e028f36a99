"""Shared CLI option groups and helpers that build settings from the parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from typing import Any, NamedTuple

from quotelake.jobs import bronze, silver
from quotelake.settings import QualitySettings, StreamSettings, require_non_blank
from quotelake.sources.landing import LANDING_FORMATS, LandingZone
from quotelake.sources.scans import MAX_FILES_PER_TRIGGER
from quotelake.sources.tables import ParquetTable
from quotelake.sources.topics import RESET_OFFSETS, FolderTopic, KafkaTopic, Topic


class Option(NamedTuple):
    flag: str
    details: dict[str, Any]


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return Option(flag, {"help": help_text, **kwargs})


def path(flag: str, help_text: str) -> Option:
    return option(flag, help_text, required=True, metavar="PATH")


def boolean_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


MAX_FILES_PER_TRIGGER_OPTION = option(
    "--max-files-per-trigger",
    "files per batch",
    type=int,
    default=MAX_FILES_PER_TRIGGER,
)
SPREAD_OPTION = boolean_option(
    "--spread",
    "shuffle a folder's rows before parsing them, for inputs of a few large files",
)

STREAM_OPTIONS = (
    path("--checkpoint", "folder in which the stream records its progress"),
    option("--name", "name of the streaming query"),
    option(
        "--trigger-interval",
        "time between batches",
        default=StreamSettings.trigger_interval,
    ),
    boolean_option("--drain", "work off what has arrived, then end"),
    MAX_FILES_PER_TRIGGER_OPTION,
)


def build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.name, args.trigger_interval, args.drain)


TOPIC_OPTIONS = (
    option(
        "--topic-folder",
        "folder of message files, in place of a broker",
        metavar="PATH",
    ),
    option("--servers", "the broker's bootstrap servers"),
    option("--topic", "name of the topic"),
    option("--group", "consumer group"),
    option(
        "--reset",
        "where to start without a stored position",
        choices=tuple(RESET_OFFSETS),
    ),
    option(
        "--partitions",
        "number of the topic's partitions, to resume from commits or order a folder",
        type=int,
    ),
    option("--max-offsets-per-trigger", "messages per batch from a broker", type=int),
    SPREAD_OPTION,
)


def topic(args: Namespace, *, as_consumer: bool = False) -> Topic:
    """Build a folder-backed or Kafka topic from the parsed arguments.

    Unless ``--reset`` is given, a folder topic starts at the earliest offset and a Kafka topic at the latest.
    """
    if args.topic_folder is not None:
        max_files = getattr(args, "max_files_per_trigger", MAX_FILES_PER_TRIGGER)
        name = args.topic or FolderTopic.name
        offset_reset = args.reset or FolderTopic.reset
        num_partitions = args.partitions or FolderTopic.partitions
        return FolderTopic(
            args.topic_folder,
            name,
            args.group,
            offset_reset,
            max_files,
            args.spread,
            num_partitions,
        )
    if as_consumer:
        require_non_blank(servers=args.servers, topic=args.topic, group=args.group)
    offset_reset = args.reset or KafkaTopic.reset
    return KafkaTopic(
        args.servers,
        args.topic,
        args.group,
        offset_reset,
        args.partitions,
        args.max_offsets_per_trigger,
    )


LANDING_OPTIONS = (
    path("--source", "folder in which the provider's responses land"),
    option(
        "--source-format",
        "Parquet rows, or one body per file",
        choices=LANDING_FORMATS,
        default="table",
    ),
)


def landing(args: Namespace) -> LandingZone:
    return LandingZone(
        args.source, args.source_format, args.max_files_per_trigger, args.spread
    )


BRONZE_OUTPUT_OPTIONS = (
    path("--output", "the bronze table"),
    option(
        "--partition-by",
        "partition columns",
        nargs="*",
        default=bronze.BY_HOUR_AND_COIN,
        metavar="COLUMN",
    ),
    option("--compression", "Parquet codec", default=ParquetTable.compression),
    option(
        "--max-rows-per-file",
        "limit on a file's rows",
        type=int,
        default=bronze.MAX_ROWS_PER_FILE,
    ),
)


def build_bronze_output_table(args: Namespace) -> ParquetTable:
    return bronze.bronze_table(
        args.output, args.partition_by, args.compression, args.max_rows_per_file
    )


VALIDATION_OPTIONS = (
    boolean_option("--no-validation", "treat every tick as valid"),
    boolean_option("--keep-invalid", "store invalid ticks too"),
)


def build_quality_settings(args: Namespace) -> QualitySettings:
    return QualitySettings(
        validate=not args.no_validation, reject_invalid=not args.keep_invalid
    )


METRICS_OPTIONS = (
    option(
        "--interval-seconds",
        "length of an interval",
        type=int,
        default=QualitySettings.metrics_interval_seconds,
    ),
    option(
        "--max-null-percentage",
        "limit on nulls",
        type=float,
        default=QualitySettings.max_null_percentage,
    ),
)


def with_metrics_settings(
    settings: QualitySettings, args: Namespace
) -> QualitySettings:
    return replace(
        settings,
        max_null_percentage=args.max_null_percentage,
        metrics_interval_seconds=args.interval_seconds,
    )


SILVER_LAYOUTS = {
    "coin": silver.BY_COIN,
    "date": silver.BY_DATE,
    "hour": silver.BY_HOUR,
}
SILVER_LAYOUT_OPTION = option(
    "--layout",
    "what silver is partitioned by",
    choices=tuple(SILVER_LAYOUTS),
    default="coin",
)

BRONZE_OPTION = path("--bronze", "the bronze table to read")
QUARANTINE_OPTION = path("--quarantine", "table of rejected messages")
SILVER_OPTION = path("--silver", "the hourly price table")
GOLD_OPTION = path("--gold", "the folder of the gold tables")
CATALOG_OPTION = path("--catalog", "the provider's coin list")
LAKE_OPTION = path("--lake", "the folder that holds all layers")
OUTPUT_OPTION = path("--output", "the table to keep up to date")
