"""Access to the named queries' input tables, each stored in a data directory as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.operators.bars import filter_valid_bars
from quotelake.operators.ticks import filter_usable_ticks
from quotelake.sources.landing import LandingZone
from quotelake.sources.scans import scan_parquet, stream_parquet
from quotelake.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "topic_messages": schemas.MESSAGES,
    "market_ticks": schemas.TICKS,
    "price_archive": schemas.BARS,
    "coin_catalog": schemas.CATALOG,
    "offset_commits": schemas.COMMITS,
    "coin_watchlist": schemas.WATCHLIST,
    "legacy_ticks": schemas.CAMEL_CASE_TICKS,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        return scan_parquet(self.spark, self.path(table), schema).select(*schema.names)

    def stream(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        return stream_parquet(self.spark, self.path(table), schema).select(
            *schema.names
        )

    def landing(self) -> LandingZone:
        return LandingZone(self.path("api_responses"))

    def responses(self) -> DataFrame:
        return self.landing().read(self.spark)

    def topic(self, consumer_group: str | None = None) -> FolderTopic:
        return FolderTopic(self.path("topic_messages"), group=consumer_group)

    def messages(self) -> DataFrame:
        return self.topic().read(self.spark)

    def ticks(self, *, positive: bool = False) -> DataFrame:
        return filter_usable_ticks(self.read("market_ticks"), positive=positive)

    def bars(self, *, positive: bool = False) -> DataFrame:
        return filter_valid_bars(self.read("price_archive"), positive=positive)
