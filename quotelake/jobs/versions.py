"""Bronze schema evolution: read files of several schema versions as one table without rewriting older files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotelake.functions.times import utc_date
from quotelake.operators import wire
from quotelake.operators.conform import conform
from quotelake.schemas import (
    DATE,
    INT,
    LINEAGE,
    MESSAGE_ID_COLUMNS,
    TICK_PAYLOAD,
    schema,
)
from quotelake.scratch import cached
from quotelake.settings import require_choice
from quotelake.sources import updates
from quotelake.sources.tables import ParquetTable

# Payload schema of each version, using wire types. New versions may only add columns.
PAYLOADS_BY_VERSION = {
    1: wire.get_column_schema(*TICK_PAYLOAD.names),
    2: wire.get_column_schema(
        *TICK_PAYLOAD.names, "high_24h", "low_24h", "circulating_supply"
    ),
}
LATEST_VERSION = max(PAYLOADS_BY_VERSION)


def versioned_table(path: str) -> ParquetTable:
    """Return a table that reads all versions with the latest schema. Columns missing from a file are read as null."""
    table_schema = schema(
        schema(schema_version=INT),
        LINEAGE,
        PAYLOADS_BY_VERSION[LATEST_VERSION],
        arrival_date=DATE,
    )
    return ParquetTable(
        path,
        table_schema,
        ("schema_version", *MESSAGE_ID_COLUMNS),
        ("schema_version", "arrival_date"),
    )


def append_version(ticks: DataFrame, path: str, version: int) -> None:
    """Append ticks in files with exactly the columns of ``version``, skipping messages already stored under it."""
    require_choice("version", version, tuple(PAYLOADS_BY_VERSION))
    rows = conform(ticks, schema(LINEAGE, PAYLOADS_BY_VERSION[version])).withColumns(
        {"schema_version": lit(version), "arrival_date": utc_date("kafka_timestamp")}
    )
    table = versioned_table(path)
    if not table.exists(ticks.sparkSession):
        table.append(rows)
        return
    with cached(rows):
        updates.insert_if_absent(table, rows)
