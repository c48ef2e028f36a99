"""Bounded-size sampling for training classifiers. Samples are hash-based, so they are reproducible across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from quotelake.functions.columns import ColumnOrName

# The pre-filter keeps this multiple of the sample size, so the sort stays small but enough rows remain.
OVERSAMPLING_FACTOR = 1.5


def sampling_hash(key: ColumnOrName) -> Column:
    """Hash ``key`` to a deterministic pseudo-random value in [0, 1). To sample, take the rows with the lowest values."""
    return shiftrightunsigned(xxhash64(key), 11) / 2.0**53


def sampling_threshold(sample_size: int, n_keys: int) -> float:
    """Return a hash cutoff that keeps more than ``sample_size`` of ``n_keys`` distinct keys with high probability."""
    return (OVERSAMPLING_FACTOR * sample_size + 50) / max(n_keys, 1)
