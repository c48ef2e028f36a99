"""Pack documents into training sequences by concatenating all tokens and splitting at a fixed length.

The first pass tokenizes each partition without a shuffle and materializes the tokens as runs (chunks of whole
documents). A prefix sum over the partition totals gives each run its offset in the global token stream. The
second pass splits the runs into windows. Only the windows at either end of a run can be partial, so only those
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    reduce,
    rpad,
    struct,
    substr,
    when,
)

from quotelake.llm.arrays import flatten_lists, pack_binary, unpack_binary
from quotelake.llm.tasks import iter_chunk_slices, broadcast_model, sanitize_text
from quotelake.llm.tokens import Encoder
from quotelake.scratch import stored
from quotelake.settings import require_positive

TOKEN_ID_BYTES = 4
BOUNDARY_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


def _encode_runs(texts: DataFrame, encoder: Encoder, id_type: str) -> DataFrame:
    get_encoder = broadcast_model(texts.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_before = 0
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                ids, offsets = get_encoder().encode(batch["text"][chunk_slice])
                yield pa.record_batch(
                    {
                        "partition": [TaskContext.get().partitionId()],
                        "tokens_before": [tokens_before],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(offsets) - 1], batch["doc_id"][chunk_slice]
                        ),
                        "doc_offsets": [offsets],
                        "ids": pack_binary(ids, [0, len(ids)]),
                    }
                )
                tokens_before += len(ids)

    counts_ddl = "partition long, tokens_before long, n_tokens long"
    return texts.mapInArrow(
        encode_partition,
        f"{counts_ddl}, doc_ids array<{id_type}>, doc_offsets array<long>, ids binary",
    )


def _with_global_start(runs: DataFrame) -> DataFrame:
    partition_totals = runs.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    partition_start = F.sum("total").over(Window.orderBy("partition")) - col("total")
    # One row per input partition. Materializing it gives the planner its size, so it can choose a broadcast join.
    partition_starts = stored(
        partition_totals.select("partition", partition_start.alias("partition_start"))
    )
    return runs.join(partition_starts, "partition").select(
        (col("partition_start") + col("tokens_before")).alias("global_start"),
        "doc_ids",
        "doc_offsets",
        "ids",
    )


def _split_run_into_windows(
    run: pa.RecordBatch, dtype: np.dtype, length: int, complete: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the run's full windows if ``complete`` is true, otherwise the partial windows at its two ends."""
    ids = unpack_binary(run["ids"], dtype)[0]
    doc_offsets = flatten_lists(run["doc_offsets"])[0]
    run_start = run["global_start"][0].as_py()
    head_end = min(-run_start % length, len(ids))
    tail_start = head_end + (len(ids) - head_end) // length * length
    for begin, end in (
        [(head_end, tail_start)]
        if complete
        else [(0, head_end), (tail_start, len(ids))]
    ):
        if begin == end:
            continue
        window_offsets = np.append(np.arange(begin, end, length), end)
        segment_offsets = np.union1d(
            window_offsets, doc_offsets[(begin < doc_offsets) & (doc_offsets < end)]
        )
        segment_starts = segment_offsets[:-1]
        doc_indices = np.searchsorted(doc_offsets, segment_starts, side="right") - 1
        boundaries = pa.StructArray.from_arrays(
            [
                run["doc_ids"].flatten().take(doc_indices),
                segment_starts - doc_offsets[doc_indices],
                np.diff(segment_offsets),
                np.diff(doc_offsets)[doc_indices],
                (run_start + segment_starts) % length,
            ],
            BOUNDARY_FIELDS,
        )
        yield pa.record_batch(
            {
                "sequence_id": (run_start + window_offsets[:-1]) // length,
                "input_ids": pack_binary(
                    ids[begin:end].astype("<u4"), window_offsets - begin
                ),
                "boundaries": pa.ListArray.from_arrays(
                    np.searchsorted(segment_offsets, window_offsets), boundaries
                ),
            }
        )


def _build_windows(
    runs: DataFrame, dtype: np.dtype, id_type: str, length: int, *, complete: bool
) -> DataFrame:
    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _split_run_into_windows(
                    batch.slice(row_index, 1), dtype, length, complete
                )

    boundary_ddl = ", ".join(
        f"{name}: {id_type if name == 'doc_id' else 'long'}" for name in BOUNDARY_FIELDS
    )
    return runs.mapInArrow(
        split_runs,
        f"sequence_id long, input_ids binary, boundaries array<struct<{boundary_ddl}>>",
    )


def _merge_partial_windows(partial_windows: DataFrame) -> DataFrame:
    """Merge the fragments of windows that span multiple runs. A window has at most one fragment per token."""
    fragment = struct(col("boundaries")[0]["offset"], "input_ids", "boundaries")
    return (
        partial_windows.groupBy("sequence_id")
        .agg(array_sort(collect_list(fragment)).alias("shares"))
        .select(
            "sequence_id",
            reduce(
                "shares.input_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("input_ids"),
            flatten("shares.boundaries").alias("boundaries"),
        )
    )


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = 1024,
    *,
    pad_powers_of_two: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences.

    Returns one row per sequence with a zero-based ``sequence_id``, ``n_tokens``, ``input_ids``, ``doc_ids`` and
    ``boundaries``. ``input_ids`` holds little-endian uint32 token ids. Each boundary record describes a segment of
    document ``doc_id``, which has ``doc_tokens`` tokens in total: the ``length`` tokens from index ``start`` are
    stored at ``offset`` in the sequence. Only the last sequence can be short. It is padded with the EOS token,
    unless its length is a power of two and ``pad_powers_of_two`` is false.

    Documents are packed in DataFrame order, so sort or shuffle the input first to control it. Every row is
    packed, including those with null or duplicate ids; null or empty text yields only the EOS token. Other
    columns are ignored, and empty input produces no sequences.
    """
    require_positive(sequence_length=sequence_length)
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    runs = _with_global_start(stored(_encode_runs(texts, encoder, id_type)))
    full_windows = _build_windows(
        runs, encoder.dtype, id_type, sequence_length, complete=True
    )
    merged_windows = _merge_partial_windows(
        _build_windows(runs, encoder.dtype, id_type, sequence_length, complete=False)
    )

    n_tokens = col("n_tokens")
    padded_ids = rpad(
        "input_ids",
        TOKEN_ID_BYTES * sequence_length,
        lit(encoder.end_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    needs_padding = (n_tokens < sequence_length) & (
        lit(pad_powers_of_two) | (bit_count(n_tokens) > 1)
    )
    return (
        full_windows.unionByName(merged_windows)
        .withColumn("n_tokens", (F.length("input_ids") / TOKEN_ID_BYTES).cast("long"))
        .select(
            "sequence_id",
            "n_tokens",
            when(needs_padding, padded_ids)
            .otherwise(col("input_ids"))
            .alias("input_ids"),
            col("boundaries.doc_id").alias("doc_ids"),
            "boundaries",
        )
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per boundary record, with its ``sequence_id`` and token ``ids``."""
    ids = substr(
        "input_ids", col("offset") * TOKEN_ID_BYTES + 1, col("length") * TOKEN_ID_BYTES
    )
    return sequences.select("sequence_id", "input_ids", inline("boundaries")).select(
        *BOUNDARY_FIELDS, "sequence_id", ids.alias("ids")
    )
