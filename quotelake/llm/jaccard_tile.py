"""The prefix join inside one task: the sets of at most two blocks, filtered pair by pair and then verified."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import flatten_lists, concat_ranges

SUFFIX_PARTS = 8


def meets_threshold(threshold: Fraction, overlap, size, other_size):
    """Whether two sets of these sizes and this overlap link. Exact, and alike for numbers, arrays and columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def in_probing_prefix(threshold: Fraction, rest, size):
    """Whether a shingle, with ``rest`` shingles from it to the end, can be the first in common with a smaller set."""
    return meets_threshold(threshold, rest, size, rest)


def in_indexing_prefix(threshold: Fraction, rest, size):
    """Whether it can be the first in common with a set that is at least as large. This prefix is the shorter."""
    return meets_threshold(threshold, rest, size, size)


class Tile:
    """Sets in ascending order of ``sizes``, each given as the sorted ``shingles`` that it may share."""

    def __init__(
        self, sizes: np.ndarray, shingles: pa.ChunkedArray, threshold: Fraction
    ) -> None:
        self._sizes, self._threshold = sizes, threshold
        values, self._offsets = flatten_lists(shingles)
        vocabulary, self._shingle = np.unique(values, return_inverse=True)
        self._owner = np.repeat(np.arange(len(sizes)), np.diff(self._offsets))
        self._rest = self._offsets[1:][self._owner] - np.arange(len(values))
        self._is_probing = in_probing_prefix(threshold, self._rest, sizes[self._owner])
        indexed = np.flatnonzero(
            in_indexing_prefix(threshold, self._rest, sizes[self._owner])
        )
        self._index = indexed[np.argsort(self._shingle[indexed], kind="stable")]
        self._index_offsets = np.searchsorted(
            self._shingle[self._index], np.arange(len(vocabulary) + 1)
        )
        self._row_bits = -(-len(vocabulary) // 64) * 64
        self._bit = self._owner * self._row_bits + self._shingle
        self._bitmaps = np.zeros((len(sizes), self._row_bits // 64), np.uint64)
        np.add.at(
            self._bitmaps.ravel(),
            self._bit >> 6,
            np.uint64(1) << (self._bit & 63).view(np.uint64),
        )

    def candidates(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """The ``eligible`` earlier sets that share a prefix shingle with ``probe`` and pass all three filters."""
        own = slice(self._offsets[probe], self._offsets[probe + 1])
        size = self._sizes[probe]
        prefix = self._shingle[own][self._is_probing[own]]
        starts = self._index_offsets[prefix]
        hits = self._index[
            concat_ranges(starts, self._index_offsets[prefix + 1] - starts)
        ]
        # Each other set's first shingle in common with the probe, as a position in that set and in the probe.
        theirs = np.full(len(self._sizes), len(self._owner))
        np.minimum.at(theirs, self._owner[hits], hits)
        others = np.flatnonzero(eligible[:probe] & (theirs[:probe] < len(self._owner)))
        theirs, sizes = theirs[others], self._sizes[others]
        mine = own.start + np.searchsorted(self._shingle[own], self._shingle[theirs])

        by_length = meets_threshold(self._threshold, sizes, size, sizes)
        by_position = meets_threshold(
            self._threshold,
            np.minimum(self._rest[mine], self._rest[theirs]),
            size,
            sizes,
        )
        others, theirs, mine, sizes = (
            values[by_length & by_position] for values in (others, theirs, mine, sizes)
        )
        return others[
            meets_threshold(
                self._threshold,
                self._suffix_bound(own, len(prefix), others, mine, theirs),
                size,
                sizes,
            )
        ]

    def _suffix_bound(
        self,
        own: slice,
        n_prefix: int,
        others: np.ndarray,
        mine: np.ndarray,
        theirs: np.ndarray,
    ) -> np.ndarray:
        """Split both sets at shingles of the probe's suffix. No part overlaps in more than its shorter side."""
        last_of_prefix = own.start + n_prefix - 1
        pivots = (
            last_of_prefix
            + (own.stop - last_of_prefix) * np.arange(SUFFIX_PARTS) // SUFFIX_PARTS
        )
        their_pivots = np.searchsorted(
            self._bit, others[:, None] * self._row_bits + self._shingle[pivots]
        )
        their_parts = np.diff(their_pivots, append=self._offsets[others + 1, None])
        before_pivots = np.minimum(pivots[0] - mine, their_pivots[:, 0] - theirs)
        return before_pivots + np.minimum(
            np.diff(pivots, append=own.stop), their_parts
        ).sum(axis=1)

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        overlaps = np.bitwise_count(
            self._bitmaps[candidates] & self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            meets_threshold(
                self._threshold, overlaps, self._sizes[probe], self._sizes[candidates]
            )
        ]


def link_tile(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Join a block with itself, or two blocks with each other, without listing the pairs.

    Each linked set comes out once, with the number of documents it links to and the ``root`` of its component here.
    """
    sets = sets.sort_by([("size", "ascending"), ("set_id", "ascending")])
    tile = Tile(np.asarray(sets["size"]), sets["shingles"], threshold)
    n_docs, blocks, partner_blocks = (
        np.asarray(sets[name]) for name in ("n_docs", "block", "partner_block")
    )
    n_links = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for probe in range(1, len(sets)):
        linked = tile.verified(
            probe, tile.candidates(probe, blocks == partner_blocks[probe])
        )
        n_links[probe] += n_docs[linked].sum()
        n_links[linked] += n_docs[probe]
        is_merged = np.zeros(len(sets), bool)
        is_merged[roots[linked]] = True
        roots[is_merged[roots]] = probe
    ids = sets["set_id"]
    return pa.table(
        {"set_id": ids, "root": ids.take(roots), "n_links": n_links}
    ).filter(n_links > 0)
