"""Inverted index with block-max WAND search, based on Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes" (2011). The threshold is fixed, so a search returns every entry that scores at or above it.

Weights are integers, so upper bounds and scores are exact regardless of summation order.
"""

import numpy as np

from tallyhouse.llm.arrays import get_segment_ids, concat_ranges, find_run_starts

POSTINGS_PER_BLOCK = 8

# Most corpus words have no posting list. A lookup table on each term's leading bits filters them out early.
PREFILTER_BITS = 22


class BlockMaxIndex:
    """Posting lists mapping 64-bit terms to zero-based entry ids, with the maximum weight per list and block."""

    def __init__(self, terms: np.ndarray, entry_ids: np.ndarray, weights: np.ndarray):
        self._terms, list_ids = np.unique(terms, return_inverse=True)
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[self._terms >> (64 - PREFILTER_BITS)] = True

        # End each list with a sentinel posting past the last entry, so cursors cannot overrun into the next list.
        self._end = int(entry_ids.max(initial=0)) + 1
        sentinels = np.arange(len(self._terms))
        keys = self._address(
            np.r_[list_ids, sentinels],
            np.r_[entry_ids, np.full(len(sentinels), self._end)],
        )
        order = np.argsort(keys)
        self._addresses = keys[order]
        self._weights = np.r_[weights, np.zeros_like(sentinels)][order]
        self._lists, self._entries = np.divmod(self._addresses, self._end + 1)

        self._list_starts = find_run_starts(self._lists)
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_starts)
        positions_in_list = concat_ranges(
            0, np.diff(self._list_starts, append=len(order))
        )
        block_starts = np.flatnonzero(positions_in_list % POSTINGS_PER_BLOCK == 0)
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_ends = np.maximum.reduceat(self._addresses, block_starts)

    def find_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the terms that have a posting list, and the corresponding list ids."""
        indices = np.flatnonzero(
            self._sieve.take((terms >> (64 - PREFILTER_BITS)).view(np.int64))
        )
        list_ids = np.searchsorted(self._terms, terms[indices])
        is_indexed = self._terms.take(list_ids, mode="clip") == terms[indices]
        return indices[is_indexed], list_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, entry, score) row for every score at or above ``threshold``, which must be positive.

        ``query_ids`` and ``list_ids`` are parallel arrays with one element per query term. Duplicate terms
        in a query count once. All queries are processed in lockstep, with one cursor per term.
        """
        cursor_keys = np.sort(query_ids * len(self._terms) + list_ids)
        query_ids, list_ids = np.divmod(
            cursor_keys[find_run_starts(cursor_keys)], max(len(self._terms), 1)
        )
        cursors = self._list_starts[list_ids]
        hits = [np.zeros((0, 3), np.int64)]
        while True:
            query_ids, cursors, pivots = self._find_pivots(
                query_ids, cursors, threshold
            )
            if not len(query_ids):
                return np.concatenate(hits)
            hits.append(self._try_pivots(query_ids, cursors, pivots, threshold))

    def _address(self, list_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Return a composite sort key that orders postings by list, then by entry."""
        return list_ids * (self._end + 1) + entry_ids

    def _find_pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Sort each query's cursors by entry and find the first entry where cumulative list maxima reach the threshold.

        Returns the cursors that are still active, each with its query's pivot.
        """
        order = np.argsort(query_ids * (self._end + 1) + self._entries[cursors])
        query_ids = query_ids[order]
        cursors = cursors[order]
        query_starts = find_run_starts(query_ids)
        entry_ids = self._entries[cursors]
        segment_ids = get_segment_ids(np.diff(query_starts, append=len(query_ids)))
        max_weights = self._list_maxima[self._lists[cursors]]
        bounds = np.cumsum(max_weights)
        bounds -= (bounds - max_weights)[query_starts][segment_ids]
        pivots = np.minimum.reduceat(
            np.where(bounds >= threshold, entry_ids, self._end), query_starts
        )[segment_ids]
        is_active = (pivots < self._end) & (entry_ids < self._end)
        return query_ids[is_active], cursors[is_active], pivots[is_active]

    def _try_pivots(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score the pivots that pass the block-max check, and advance ``cursors`` in place past pruned entries."""
        query_starts = find_run_starts(query_ids)
        entry_ids = self._entries[cursors]
        lead_indices = np.flatnonzero(entry_ids <= pivots)
        lead_starts = find_run_starts(query_ids[lead_indices])
        segment_ids = get_segment_ids(np.diff(lead_starts, append=len(lead_indices)))
        list_ids = self._lists[cursors[lead_indices]]
        pivot_keys = self._address(list_ids, pivots[lead_indices])

        block_ids = np.searchsorted(self._block_ends, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_maxima[block_ids], lead_starts) >= threshold
        )
        candidates = np.flatnonzero(is_candidate[segment_ids])
        positions = np.searchsorted(self._addresses, pivot_keys[candidates])
        weights = np.zeros(len(lead_indices), np.int64)
        weights[candidates] = self._weights[positions] * (
            self._addresses[positions] == pivot_keys[candidates]
        )
        scores = np.add.reduceat(weights, lead_starts)

        # If the block-max bound is below the threshold, no entry can match until a block ends or another list overlaps.
        entry_ids[lead_indices] = self._block_ends[block_ids] % (self._end + 1) + 1
        skip_targets = np.minimum(
            np.minimum.reduceat(entry_ids, query_starts), self._end
        )
        targets = np.where(is_candidate, pivots[query_starts] + 1, skip_targets)
        cursors[lead_indices] = np.searchsorted(
            self._addresses, self._address(list_ids, targets[segment_ids])
        )
        return np.column_stack([query_ids[query_starts], pivots[query_starts], scores])[
            scores >= threshold
        ]
