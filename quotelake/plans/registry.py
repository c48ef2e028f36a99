"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import (
    bar_history,
    estimates,
    gold,
    ingest,
    live,
    market,
    messages,
    quality,
    silver,
    skew,
    tick_history,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    messages,
    silver,
    gold,
    quality,
    skew,
    tick_history,
    bar_history,
    market,
    live,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
