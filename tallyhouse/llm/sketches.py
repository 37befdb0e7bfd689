"""Shingle sets and their bottom-k sketches (the k smallest values under a single hash function).

Hash values are positive and even, which frees the lowest bit to flag the sketch values
that are used as the document's inverted index keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    get_segment_ids,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from tallyhouse.llm.duplicates import get_comparison_starts
from tallyhouse.llm.texts import hash_ngrams, split_on_spaces

# Padding value for sketches of sets with fewer than k values.
ABSENT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each text is represented by its set of word n-grams of length ``shingle_words``, with A-Z lowercased;
    a shorter text forms a single shingle. Two sets match if their Jaccard similarity is at least
    ``threshold``. Sketch filtering has a false negative probability of at most ``miss_chance`` per pair,
    and never misses a match if both sets together have at most ``sketch_size`` values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.tolerated_misses() >= self.sketch_size:
            raise ValueError("this threshold and miss chance need a larger sketch")

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def tolerated_misses(self) -> int:
        """Return how many mismatches to allow in a union sketch to keep false negatives within ``miss_chance``."""
        k = self.sketch_size
        p_shared = self.threshold
        tail_probability = 0.0
        for mismatches in range(k, 0, -1):
            tail_probability += (
                math.comb(k, mismatches)
                * (1 - p_shared) ** mismatches
                * p_shared ** (k - mismatches)
            )
            if tail_probability > self.miss_chance:
                return mismatches
        return 0

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_on_spaces(pc.ascii_lower(texts))
        n = self.shingle_words
        # Zero-pad between texts so that shingles never span two texts and a short text still forms one shingle.
        padded_offsets = lengths_to_offsets(words.counts + n - 1)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
        hashes = (
            hash_ngrams(padded_hashes, n)[concat_ranges(padded_offsets[:-1], counts)]
            >> 2
            << 1
        ).view(np.int64)

        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.diff(hashes, prepend=-1) != 0
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return to_list_array(
            lengths_to_offsets(is_first_occurrence)[offsets],
            hashes[is_first_occurrence],
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``size``, 128-bit ``digest`` and bottom-k ``sketch`` of each text's full shingle set."""
        offsets, hashes = from_list_array(self.shingle_sets(texts))
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        sketch_lengths = np.minimum(np.diff(offsets), self.sketch_size)
        sketch = to_list_array(
            lengths_to_offsets(sketch_lengths),
            hashes[concat_ranges(offsets[:-1], sketch_lengths)],
        )
        return to_struct_array(
            size=np.diff(offsets), digest=pa.array(digests, pa.binary()), sketch=sketch
        )


class TileMatcher:
    """Compares the documents within one tile of a posting list.

    Each row has a ``key``, the ``size`` of its shingle set, its flagged ``sketch``, and a component
    ``label`` shared by rows already known to be connected. Pairs that are both indexed under a hash below
    ``settled_below`` are skipped, because that hash's posting list handles them.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._sketch_size = similarity.sketch_size
        self._tolerated_misses = similarity.tolerated_misses()
        self._part, self._whole = similarity.ratio()

    def screen(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of rows that pass the sketch filter and need their full shingle sets for verification."""
        has_candidate = np.zeros(len(tile), bool)
        # Put rows that are already selected in one group to skip comparisons between them.
        groups = np.arange(len(tile))
        for row, candidates in self._candidates(tile, groups):
            has_candidate[row] = has_candidate[candidates] = True
            groups[has_candidate] = -1
        return has_candidate

    def verify(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates on the full sets in ``shingles``, and return label pairs that connect all matches."""
        offsets, hashes = from_list_array(tile["shingles"])
        sizes = np.diff(offsets)
        labels = tile["label"].to_numpy()
        groups = labels.copy()
        for row, candidates in self._candidates(tile, groups):
            left = hashes[offsets[row] : offsets[row + 1]]
            right = hashes[concat_ranges(offsets[candidates], sizes[candidates])]
            in_both = left.take(np.searchsorted(left, right), mode="clip") == right
            overlap = np.add.reduceat(
                in_both, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self._whole * overlap
                >= self._part * (sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                groups_to_merge = groups[np.r_[row, matches]]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return labels[labels != groups], groups[labels != groups]

    def _candidates(
        self, tile: pa.RecordBatch, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their candidates from other groups. The caller updates ``groups`` between yields."""
        offsets, hashes = from_list_array(tile["sketch"])
        sketches = np.full((len(tile), self._sketch_size), ABSENT)
        sketches[
            get_segment_ids(np.diff(offsets)), concat_ranges(0, np.diff(offsets))
        ] = hashes
        sizes = tile["size"].to_numpy()
        labels = tile["label"].to_numpy()
        settled_below = tile["settled_below"][0].as_py()
        for row, start in enumerate(get_comparison_starts(tile).tolist()):
            is_unconnected = (groups[start:] != groups[row]) & (
                labels[start:] != labels[row]
            )
            candidates = start + np.flatnonzero(is_unconnected)
            if len(candidates):
                candidates = candidates[
                    self._plausible(sketches, sizes, row, candidates, settled_below)
                ]
            if len(candidates):
                yield row, candidates

    def _plausible(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        row: int,
        candidates: np.ndarray,
        settled_below: int,
    ) -> np.ndarray:
        """Return a mask of the candidates that may match ``row``, based on their union sketches.

        The k smallest values across two sketches are also the k smallest in the union of the sets, so they
        sample it uniformly. The fraction present in both sketches estimates the Jaccard similarity.
        """
        k = self._sketch_size
        row_size = sizes[row]
        candidate_sizes = sizes[candidates]
        merged = np.empty((len(candidates), 2 * k), np.int64)
        merged[:, :k], merged[:, k:] = sketches[row], sketches[candidates]
        merged.sort(axis=1)
        lower, upper = merged[:, :-1], merged[:, 1:]
        in_both = ((lower ^ upper) <= 1) & (lower != ABSENT)
        rank_in_union = np.arange(2, 2 * k + 1) - np.cumsum(in_both, axis=1)
        sample_sizes = np.minimum(
            min(row_size, k) + np.minimum(candidate_sizes, k) - in_both.sum(axis=1), k
        )
        mismatches = sample_sizes - (in_both & (rank_in_union <= k)).sum(axis=1)

        # Upper bound on the symmetric difference of matching sets of these sizes, regardless of sampling.
        max_mismatches = (
            (row_size + candidate_sizes)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )
        handled_elsewhere = (in_both & (lower & 1 == 1) & (lower < settled_below)).any(
            axis=1
        )
        similar_size = np.abs(row_size - candidate_sizes) <= max_mismatches
        return (
            similar_size
            & (mismatches <= np.minimum(max_mismatches, self._tolerated_misses))
            & ~handled_elsewhere
        )
