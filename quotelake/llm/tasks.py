"""Helpers for broadcasting models to Spark's Python workers and processing text there in bounded-size chunks."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.functions.columns import ColumnOrName, as_column
from quotelake.llm.arrays import is_run_start, lengths_to_offsets
from quotelake.session import enable_pickle_by_value

Model = TypeVar("Model")

CHUNK_BYTES = 2 * 2**20


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for the corpus operators: convert null to an empty string and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` to keep intermediate arrays small. A single text is never split."""
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    chunk_starts = np.flatnonzero(is_run_start(byte_offsets // chunk_bytes)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def apply_text_udf(
    text: ColumnOrName,
    func: Callable[[pa.Array], list | pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to chunks of texts as an Arrow UDF, returning one ``return_type`` value per text."""

    def process_batch(texts):
        chunk_results = [
            pa.array(func(texts[chunk_slice]), return_type)
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(chunk_results, return_type).combine_chunks()

    enable_pickle_by_value()
    return arrow_udf(process_batch, from_arrow_type(return_type))(sanitize_text(text))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model and return a getter. Each Python worker deserializes it once and caches it."""
    enable_pickle_by_value()
    broadcast = spark.sparkContext.broadcast(
        {"pickled": zlib.compress(cloudpickle.dumps(model), level=1)}
    )

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(zlib.decompress(cache.pop("pickled")))
        return cache["model"]

    return get_model
