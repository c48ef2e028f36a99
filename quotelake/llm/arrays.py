"""Vectorized helpers for batches of texts stored as flat numpy arrays of words, hashes and segment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIER_2
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``n`` values along the last axis."""
    n_ngrams = max(values.shape[-1] - n + 1, 0)
    hashes = values[..., :n_ngrams].astype(np.uint64)
    for offset in range(1, n):
        hashes *= SPLITMIX_GAMMA
        hashes += values[..., offset : offset + n_ngrams]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into a binary value, the most compact representation for a shuffle."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat ``dtype`` values and row offsets. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its elements and row offsets. The column must have no nulls."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def hash_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all non-empty words and each text's offset into them."""
    encoded = pc.dictionary_encode(words.flatten())
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(vocabulary)),
        np.uint64,
        len(vocabulary),
    )
    indices = np.asarray(encoded.indices)
    empty_positions = np.flatnonzero(indices == vocabulary.index(b"").as_py())
    offsets = lengths_to_offsets(np.asarray(pc.list_value_length(words)))
    return hashes[np.delete(indices, empty_positions)], offsets - np.searchsorted(
        empty_positions, offsets
    )
