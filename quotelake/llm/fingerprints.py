"""Order MinHash fingerprints, whose similarity approximates the edit similarity of two texts.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Standard MinHash treats a text as a set.
Order MinHash tags each k-mer with its occurrence number, making it sensitive to repetition. Each hash function also
selects several k-mers and preserves their order in the text, making it sensitive to reordered passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    lit,
    lower,
    transform,
    zip_with,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.llm.arrays import SPLITMIX_GAMMA, is_run_start, mix64, ngram_hashes
from quotelake.llm.characters import to_code_points
from quotelake.llm.tasks import apply_text_udf
from quotelake.settings import require_positive

LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Sentinel outside the Unicode range, used to pad texts that are too short for one tuple.
PADDING = 2**32 - 1

# K-mers are ranked under all hash functions in chunks of this size so that the ranks fit in the CPU cache.
KMERS_PER_CHUNK = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash sketch of ``n_hashes`` tuples, each with ``tuple_size`` k-mers of ``kmer_length`` code points."""

    kmer_length: int = 8
    tuple_size: int = 2
    n_hashes: int = 64

    def __post_init__(self) -> None:
        require_positive(
            kmer_length=self.kmer_length,
            tuple_size=self.tuple_size,
            n_hashes=self.n_hashes,
        )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the full text's fingerprint as an array of ``n_hashes`` integers. A null text is treated as empty."""
        odd_multipliers = (
            mix64(
                np.arange(1, self.n_hashes + 1, dtype=np.uint64) * SPLITMIX_GAMMA
            ).astype(np.uint32)
            | 1
        )

        def compute_signatures(texts: pa.Array) -> list[np.ndarray]:
            return [
                self._signature(value, odd_multipliers) for value in texts.to_pylist()
            ]

        return apply_text_udf(text, compute_signatures, pa.list_(pa.int32()))

    def _signature(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        code_points = to_code_points(text)
        pad_length = self.kmer_length + self.tuple_size - 1 - len(code_points)
        if pad_length > 0:
            code_points = np.pad(code_points, (0, pad_length), constant_values=PADDING)
        kmers = ngram_hashes(code_points, self.kmer_length) >> 32
        keys = _hash_kmer_occurrences(kmers)
        chunk_bottom_k = [
            _bottom_k_ranks(
                keys[start : start + KMERS_PER_CHUNK], multipliers, self.tuple_size
            )
            + np.uint64(start)
            for start in range(0, len(keys), KMERS_PER_CHUNK)
        ]
        bottom_k = np.sort(np.hstack(chunk_bottom_k), axis=1)[:, : self.tuple_size]
        sorted_positions = np.sort(bottom_k & LOW_32_BITS_MASK, axis=1)
        return ngram_hashes(kmers[sorted_positions], self.tuple_size)[:, 0].astype(
            np.int32
        )


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of (k-mer, number of previous occurrences) for each position."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    packed = np.sort(kmers << 32 | positions)
    kmer_bits = packed & ~LOW_32_BITS_MASK
    occurrence = positions - np.maximum.accumulate(positions * is_run_start(kmer_bits))
    keys = np.empty(len(kmers), np.uint32)
    keys[(packed & LOW_32_BITS_MASK).view(np.int64)] = mix64(kmer_bits | occurrence)
    return keys


def _bottom_k_ranks(keys: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` lowest-ranked keys per hash function, packed as rank (high 32 bits) and position (low 32 bits)."""
    ranks = multipliers[:, None] * keys
    hash_indices = np.arange(len(multipliers))
    bottom_k = np.empty((len(multipliers), min(k, len(keys))), np.uint64)
    for column in bottom_k.T:
        positions = ranks.argmin(axis=1)
        column[:] = ranks[hash_indices, positions].astype(
            np.uint64
        ) << 32 | positions.view(np.uint64)
        ranks[hash_indices, positions] = np.iinfo(np.uint32).max
    return bottom_k


def with_fingerprint(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash(), text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name.

    The fingerprint depends only on the text, so nulls or duplicates in other columns do not affect it. A null text
    is treated as empty, and texts too short for one tuple match only if they are identical. No shuffle is required.
    """
    return docs.withColumn("fingerprint", sketch.fingerprint(text_column))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of positions where two fingerprints match: 1 for identical texts, near 0 for unrelated ones."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return array_size(matches) / array_size(left)


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint as a hex string with eight digits per tuple."""
    digits = transform(
        fingerprint, lambda value: F.right(F.hex(value.cast("long") + 2**33), lit(8))
    )
    return lower(array_join(digits, ""))
