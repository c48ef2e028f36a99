"""Readers for the landing zone, where pollers write the provider's raw API responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, xxhash64

from quotelake.operators.responses import HTTP_OK
from quotelake.schemas import RESPONSES
from quotelake.settings import require_non_blank, require_choice
from quotelake.sources import scans

LANDING_FORMATS = ("table", "bodies")


@dataclass(frozen=True)
class LandingZone:
    """API responses stored as Parquet with ``schemas.RESPONSES`` (``table``) or one JSON body per file (``bodies``).

    A body file is treated as a successful response, with its path as the request URL and its modification time as
    the fetch time. A numeric file name such as ``17.json`` gives the response ID; otherwise the path is hashed.

    By default, responses are parsed without a shuffle. ``spread`` repartitions them first, which improves
    parallelism when a few large files would leave most cores idle, but does not preserve row order.
    """

    path: str
    format: str = "table"
    max_files_per_trigger: int = scans.MAX_FILES_PER_TRIGGER
    spread: bool = False

    def __post_init__(self) -> None:
        require_non_blank(source=self.path)
        require_choice("format", self.format, LANDING_FORMATS)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "table":
            return self._spread(scans.scan_parquet(spark, self.path, RESPONSES))
        return self._spread(
            _bodies_to_responses(spark.read.text(self.path, wholetext=True))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "table":
            return self._spread(
                scans.stream_parquet(
                    spark, self.path, RESPONSES, self.max_files_per_trigger
                )
            )
        reader = spark.readStream.options(
            **scans.file_stream_options(self.max_files_per_trigger)
        )
        return self._spread(
            _bodies_to_responses(reader.text(self.path, wholetext=True))
        )

    def _spread(self, responses: DataFrame) -> DataFrame:
        return responses.repartition("response_id") if self.spread else responses


def _bodies_to_responses(bodies: DataFrame) -> DataFrame:
    file_path = col("_metadata.file_path")
    id_from_name = regexp_extract(
        "_metadata.file_name", r"\A(\d+)(?:\.[A-Za-z]+)*\z", 1
    ).try_cast("bigint")
    response_id = coalesce(id_from_name, xxhash64(file_path))
    return bodies.select(
        response_id.alias("response_id"),
        response_id.alias("poll_id"),
        lit(1).alias("attempt"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        file_path.alias("request_url"),
        lit(HTTP_OK).alias("status_code"),
        col("value").alias("body"),
    )
