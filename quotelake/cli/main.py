"""CLI entry point: parse arguments, run the job and map its outcome to an exit code."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotelake.cli import batch, streams
from quotelake.cli.command import Command
from quotelake.session import build_session
from quotelake.settings import SettingError
from quotelake.streaming.runner import StopRequested

log = logging.getLogger(__name__)

EXIT_DONE = 0
EXIT_FAILED = 1
EXIT_BAD_SETTINGS = 2


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelake",
        epilog="@FILE reads further options from a file, one per line; later options override earlier ones.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for member in (*vars(streams).values(), *vars(batch).values()):
        if isinstance(member, Command):
            subparser = subparsers.add_parser(
                member.name, help=member.run.__doc__, description=member.run.__doc__
            )
            subparser.set_defaults(run=member.run)
            for option in member.options:
                subparser.add_argument(option.flag, **option.details)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the parsed command in an existing Spark session and return its exit code."""
    try:
        args.run(spark, args)
    except StopRequested as stop_request:
        log.info("stopped %s", stop_request)
    except SettingError as error:
        log.error("%s", error)
        return EXIT_BAD_SETTINGS
    except Exception:
        log.exception("%s failed", args.job)
        return EXIT_FAILED
    return EXIT_DONE


def run_program(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(args.log_level)
    with build_session(f"quotelake-{args.job}") as spark:
        return run_job(spark, args)
