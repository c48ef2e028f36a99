"""Read and write token ids as Arrow stream files that a trainer can memory-map for zero-copy random access.

A directory contains ``tokens-NNNNN.arrows`` shards and a Parquet table named ``manifest``. Each shard is an
uncompressed Arrow IPC stream with one fixed-length sequence per row:

- ``input_ids``: a fixed-size list of uint16, or uint32 if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

Documents can span sequences but not shards, so each task writes its shard independently. The manifest records
each shard's global token and sequence offsets, and the byte offset of each record batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from quotelake.llm import task_files
from quotelake.llm.arrays import flatten_lists, pack_binary
from quotelake.llm.tasks import iter_chunk_slices, broadcast_model, sanitize_text
from quotelake.llm.tokens import Encoder
from quotelake.session import enable_pickle_by_value
from quotelake.settings import require_positive
from quotelake.sources import files

MANIFEST = "manifest"

# Shards are range-partitioned by id and a text prefix of this length. This splits a hot key across shards in sort
# order, and keeps full texts out of the sample Spark uses to choose the range boundaries.
BOUND_CHARACTERS = 64


class _SequenceBatcher:
    """Tokenizes and buffers documents into record batches with a fixed number of sequences."""

    def __init__(
        self, encoder: Encoder, id_type: pa.DataType, length: int, batch_sequences: int
    ) -> None:
        self._encoder = encoder
        self._length = length
        self._batch_tokens = length * batch_sequences
        self._ids = np.empty(0, encoder.dtype)
        self._doc_ids = pa.array([], id_type)
        self._doc_ends = np.empty(0, np.int64)
        self.n_documents = self.n_tokens = 0

    def batches(
        self, doc_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in doc_batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                ids, offsets = self._encoder.encode(batch["text"][chunk_slice])
                self._doc_ids = pa.concat_arrays(
                    [self._doc_ids, batch["doc_id"][chunk_slice]]
                )
                self._doc_ends = np.append(self._doc_ends, len(self._ids) + offsets[1:])
                self._ids = np.append(self._ids, ids)
                while len(self._ids) >= self._batch_tokens:
                    yield self._take(self._batch_tokens)
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self._length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % length),
            constant_values=self._encoder.end_id,
        )
        list_offsets = np.searchsorted(
            self._doc_ends, np.arange(0, len(ids) + 1, length), side="right"
        )
        n_documents = int(list_offsets[-1])
        doc_ends = ((self._doc_ends[:n_documents] - 1) % length + 1).astype(np.int32)
        batch = pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(ids)) < n_tokens, length
                ),
                "doc_ids": pa.ListArray.from_arrays(
                    list_offsets, self._doc_ids[:n_documents]
                ),
                "doc_ends": pa.ListArray.from_arrays(list_offsets, doc_ends),
            }
        )
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_documents:]
        self._doc_ends = self._doc_ends[n_documents:] - n_tokens
        self.n_documents += n_documents
        self.n_tokens += n_tokens
        return batch


def _write_stream(path: str, batches: Iterator[pa.RecordBatch]) -> list[int]:
    """Write ``batches`` as an Arrow IPC stream and return their byte offsets. Requires at least one batch."""
    first_batch = next(batches)
    with task_files.published_file(path) as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        offsets = [first_batch.schema.serialize().size]
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            offsets.append(file.tell())
    return offsets[:-1]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    sequence_length: int = 1024,
    *,
    batch_sequences: int = 1024,
    n_shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, write them to ``output_dir`` in ascending id order, and return the manifest.

    ``output_dir`` must be empty or not yet exist. If ``n_shards`` is omitted, Spark sizes the shards like any other
    shuffle partitions. Every row is written: null ids sort first, duplicate ids are ordered by text, and null or
    empty text yields only the EOS token. Other columns are ignored, and empty input produces an empty manifest.
    """
    require_positive(sequence_length=sequence_length, batch_sequences=batch_sequences)
    spark = docs.sparkSession
    output_dir = task_files.create_output_dir(spark, output_dir)
    get_encoder = broadcast_model(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(filter(len, batches), None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:05d}.arrows"
        batcher = _SequenceBatcher(
            get_encoder(), first_batch["doc_id"].type, sequence_length, batch_sequences
        )
        offsets = _write_stream(
            f"{output_dir}/{file_name}", batcher.batches(chain([first_batch], batches))
        )
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [file_name],
                "first_doc_id": first_batch["doc_id"][:1],
                "n_documents": [batcher.n_documents],
                "n_tokens": [batcher.n_tokens],
                "n_sequences": [-(-batcher.n_tokens // sequence_length)],
                "batch_sequences": [batch_sequences],
                "batch_offsets": [offsets],
            }
        )

    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    range_keys = "doc_id", left("text", lit(BOUND_CHARACTERS))
    partitioned = (
        texts.repartitionByRange(n_shards, *range_keys)
        if n_shards
        else texts.repartitionByRange(*range_keys)
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard,
        f"shard long, file string, first_doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_documents long, "
        "n_tokens long, n_sequences long, batch_sequences long, batch_offsets array<long>",
    )
    # An unpartitioned window is safe here: there is one row per shard, regardless of the document count.
    cumulative_window = Window.orderBy("shard")
    shards.withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - col("n_sequences"),
        }
    ).write.parquet(f"{output_dir}/{MANIFEST}")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the manifest, one row per shard. It is written last, so a directory without one is incomplete."""
    return spark.read.parquet(f"{token_dir}/{MANIFEST}")


def _read_shard_documents(
    path: str, first_token: int, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    start = first_token
    carryover_ids = np.empty(0, "<u4")
    with task_files.memory_map_file(path) as file:
        for batch in pa.ipc.open_stream(file):
            n_unpadded = batch["attention_mask"].flatten().true_count
            ids = np.append(
                carryover_ids, np.asarray(batch["input_ids"].flatten())[:n_unpadded]
            )
            row_indices = np.asarray(pc.list_parent_indices(batch["doc_ends"]))
            doc_ends = (
                len(carryover_ids)
                + row_indices * batch["input_ids"].type.list_size
                + flatten_lists(batch["doc_ends"])[0]
            )
            offsets = np.append(0, doc_ends)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )
            start, carryover_ids = start + offsets[-1], ids[offsets[-1] :]
    if start != first_token + n_tokens:
        raise OSError(f"{path} holds {start - first_token} of its {n_tokens} tokens")


def read_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids. A truncated shard fails the job.
    """
    manifest, token_dir = read_manifest(spark, token_dir), files.resolve_path(
        spark, token_dir
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard_documents(
                f"{token_dir}/{shard['file']}", shard["first_token"], shard["n_tokens"]
            )

    enable_pickle_by_value()
    id_type = manifest.schema["first_doc_id"].dataType.simpleString()
    return (
        manifest.select("file", "first_token", "n_tokens")
        .repartition(max(1, manifest.count()))
        .mapInArrow(
            read_shards, f"doc_id {id_type}, start long, n_tokens long, ids binary"
        )
    )


class TokenFileReader:
    """Gives a training process random access to the sequences in a directory. Does not require a Spark session."""

    def __init__(self, token_dir: str) -> None:
        filesystem, manifest_path = task_files.resolve_filesystem(
            f"{token_dir}/{MANIFEST}"
        )
        self._folder = token_dir
        self._shards = (
            pq.read_table(manifest_path, filesystem=filesystem)
            .sort_by("shard")
            .to_pylist()
        )
        self._ends = np.cumsum(
            [shard["n_sequences"] for shard in self._shards], dtype=np.int64
        )

    def __len__(self) -> int:
        return int(self._ends[-1]) if self._shards else 0

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(f"there is no sequence {index} among {len(self)}")
        shard = self._shards[np.searchsorted(self._ends, index, side="right")]
        batch_index, row_index = divmod(
            index - shard["first_sequence"], shard["batch_sequences"]
        )
        with task_files.memory_map_file(f"{self._folder}/{shard['file']}") as file:
            schema = pa.ipc.read_schema(file)
            file.seek(shard["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )
