"""Types and a decorator for declaring jobs as CLI subcommands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from quotelake.cli.options import Option

Job = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    name: str
    options: tuple[Option, ...]
    run: Job


def command(name: str, *options: Option) -> Callable[[Job], Command]:
    """Declare the decorated function as the subcommand ``name``, using its docstring as the help text."""
    return lambda func: Command(name, options, func)
