"""Compute each document's word shingles, ordered by ascending corpus-wide document frequency.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingles, sends a short
key and a count per distinct shingle to that shingle's hash bucket, and gets back a one-byte global frequency
class. Even a hot shingle found in a third of all documents therefore costs only one entry per block. Shingles that
occur only once cannot be part of any intersection, so they are dropped and only count toward the set size.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from quotelake.llm.arrays import (
    hash_words,
    is_run_start,
    ngram_hashes,
    pack_binary,
    unpack_binary,
)
from quotelake.session import enable_pickle_by_value

# A ranked shingle is its frequency class followed by this many hash bits, so rare shingles sort first.
HASH_BITS = 56
KEY_BITS = 32
FREQUENCY_CLASSES_PER_DOUBLING = 4
MAX_FREQUENCY_CLASS = 127

# Per-row overhead added to the text size, so that blocks of tiny documents stay bounded too.
ROW_BYTES = 64

PROFILE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "set_key": pa.binary(),
        "family": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    )
    shingle_hashes = ngram_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= shingle_words:
            hashes = shingle_hashes[start : end - shingle_words + 1]
        else:
            hashes = ngram_hashes(word_hashes[start:end], max(end - start, 1))
        hashes = np.sort(hashes >> (64 - HASH_BITS)).view(np.int64)
        shingle_sets.append(hashes[is_run_start(hashes)])
    return shingle_sets


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Counts shingles per block (``ask``), sums them per bucket (``answer``), then ranks them per document (``rank``)."""

    shingle_words: int
    threshold: Fraction
    n_buckets: int

    def ask(self, block: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(block["text"], self.shingle_words)
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        # Bucket ids are monotonic in the hash, so results sorted by bucket align with the sorted shingles.
        buckets = (shingles >> KEY_BITS) * self.n_buckets >> (HASH_BITS - KEY_BITS)
        bucket_starts = np.flatnonzero(is_run_start(buckets))
        offsets = np.append(bucket_starts, len(shingles))
        repeated_indices = np.flatnonzero(counts > 1)
        repeated_offsets = np.searchsorted(repeated_indices, offsets)
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "keys": pack_binary(shingles.astype(np.uint32), offsets),
                "repeated_keys": pack_binary(
                    shingles[repeated_indices].astype(np.uint32), repeated_offsets
                ),
                "repeats": pack_binary(
                    (counts[repeated_indices] - 1).astype(np.uint32), repeated_offsets
                ),
            }
        )

    @staticmethod
    def answer(bucket: pa.Table) -> pa.Table:
        """Return each key's frequency class. Colliding keys are counted together, which can only overestimate it."""
        keys, offsets = unpack_binary(bucket["keys"], np.uint32)
        unique_keys, inverse, totals = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        repeated_indices = np.searchsorted(
            unique_keys, unpack_binary(bucket["repeated_keys"], np.uint32)[0]
        )
        np.add.at(
            totals,
            repeated_indices,
            unpack_binary(bucket["repeats"], np.uint32)[0].astype(totals.dtype),
        )
        classes = np.minimum(
            np.ceil(FREQUENCY_CLASSES_PER_DOUBLING * np.log2(totals)),
            MAX_FREQUENCY_CLASS,
        ).astype(np.uint8)
        return bucket.select(["bucket", "block"]).append_column(
            "classes", pack_binary(classes[inverse], offsets)
        )

    def rank(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(block["text"], self.shingle_words)
        shingles, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        classes = unpack_binary(frequencies.sort_by("bucket")["classes"], np.uint8)[
            0
        ].astype(np.int64)
        ranked_sets = np.split(
            (classes << HASH_BITS | shingles)[inverse],
            np.cumsum([len(s) for s in shingle_sets[:-1]]),
        )
        profiles = pa.array(
            [self._profile(ranked_set) for ranked_set in ranked_sets], PROFILE_TYPE
        )
        return pa.Table.from_struct_array(profiles).add_column(
            0, "doc_id", block["doc_id"]
        )

    def _profile(self, ranked_set: np.ndarray) -> dict:
        shared = np.sort(ranked_set[ranked_set >> HASH_BITS > 0])
        prefix_end = len(shared) - math.ceil(self.threshold * len(ranked_set))
        if prefix_end < 0 or not len(ranked_set):
            return {"size": len(ranked_set)}
        return {
            "size": len(ranked_set),
            "set_key": hashlib.blake2b(
                np.append(shared, len(ranked_set)), digest_size=16
            ).digest(),
            "family": shared[
                np.searchsorted(shared, shared[prefix_end] >> HASH_BITS << HASH_BITS)
            ],
            "shingles": shared,
        }


def rank_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` in ``texts`` with the ``size`` of its shingle set. Ids must be unique.

    The other columns are null unless the document shares enough shingles with others to reach ``threshold``.
    ``shingles`` lists those shared shingles, rarest first. Documents with the same ``set_key`` have the same shared
    shingles and size, so they overlap equally with any third document. ``family`` is the first shingle of the
    highest frequency class in the prefix, which near-duplicates tend to share.
    """
    n_bytes = texts.select(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    counter = _ShingleFrequencyCounter(shingle_words, threshold, n_buckets=n_blocks)
    enable_pickle_by_value()
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks))).groupBy(
        "block"
    )
    partial_counts = blocks.applyInArrow(
        lambda block: counter.ask(block),
        "bucket long, block long, keys binary, repeated_keys binary, repeats binary",
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: counter.answer(bucket), "bucket long, block long, classes binary"
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        lambda block, block_frequencies: counter.rank(block, block_frequencies),
        f"doc_id {id_type}, size long, set_key binary, family long, shingles array<long>",
    )
