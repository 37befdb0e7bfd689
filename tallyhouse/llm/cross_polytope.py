"""Multiprobe cross-polytope LSH, from Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each hash randomly rotates a vector and returns the nearest of the 2d signed axes. The rotation is approximated
by three rounds of random sign flips and Hadamard transforms, which takes O(d log d) instead of O(d^2).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import from_list_array, concat_ranges, to_list_array
from tallyhouse.llm.texts import extend_hashes

ROTATION_PASSES = 3

# Elements per rotation batch, sized to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 2**16


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` independent tables, each concatenating enough hashes for ``2**bucket_bits`` buckets.

    In each table a vector probes ``probes`` buckets: its primary bucket and the next most likely ones.
    Two vectors are a candidate pair if either probes the other's primary bucket. In 64 dimensions the
    defaults concatenate four hashes, giving recall above 0.999 at cosine similarity 0.95. Each additional
    hash reduces random collisions by a factor of about twice the dimension and needs about 1.7x the tables.
    """

    tables: int = 15
    bucket_bits: int = 24
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return the bucket ids each vector probes, ordered by table with the primary bucket first.

        The high bits of an id hold the table index, so ids never collide across any number of tables
        and sort in table order. The remaining bits are a hash of the axes and the vector's dimension.
        """
        offsets, values = from_list_array(vectors)
        dims = np.diff(offsets)
        buckets = np.empty((len(dims), self.tables * self.probes), np.int64)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            for batch_rows in np.array_split(
                rows, min(len(rows), len(rows) * dim // MAX_BATCH_ELEMENTS + 1)
            ):
                matrix = values[
                    concat_ranges(offsets[batch_rows], dims[batch_rows])
                ].reshape(-1, dim)
                buckets[batch_rows] = self._probe(normalize_rows(matrix))
        return to_list_array(
            np.arange(len(dims) + 1) * buckets.shape[1], buckets.ravel()
        )

    def _probe(self, unit_vectors: np.ndarray) -> np.ndarray:
        num_vectors, dim = unit_vectors.shape
        # Pad low-dimensional vectors, which would otherwise have too few axes and distinct rotations.
        padded_dim = 1 << (max(dim, self.probes, 32) - 1).bit_length()
        columns = np.zeros((padded_dim, num_vectors), np.float32)
        columns[:dim] = unit_vectors.T
        num_hashes = math.ceil(self.bucket_bits / math.log2(2 * padded_dim))
        shape = (self.tables, num_hashes, ROTATION_PASSES, padded_dim, 1)
        all_signs = np.random.default_rng([self.seed, dim]).choice(
            np.float32([-1, 1]), shape
        )

        table_buckets = []
        table_bits = self.tables.bit_length() + 1
        for table, table_signs in enumerate(all_signs):
            bucket_ids = extend_hashes(
                np.full((num_vectors, 1), dim, np.uint64) << 32, np.uint64(table)
            )
            costs = np.zeros((num_vectors, 1), np.float32)
            for signs in table_signs:
                # Pruning after each hash is safe: the lowest-cost combinations extend the lowest-cost prefixes.
                axes, gaps = self._nearest_axes(rotate(columns, signs).T)
                bucket_ids = extend_hashes(
                    bucket_ids[:, :, None], axes[:, None, :]
                ).reshape(num_vectors, -1)
                costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                    num_vectors, -1
                )
                top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                bucket_ids = np.take_along_axis(bucket_ids, top_indices, 1)
                costs = np.take_along_axis(costs, top_indices, 1)
            table_buckets.append(
                np.uint64(table << (64 - table_bits)) | bucket_ids >> table_bits
            )
        return np.hstack(table_buckets).view(np.int64)

    def _nearest_axes(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's ``probes`` nearest signed axes and their magnitude gaps to the nearest one."""
        magnitudes = np.abs(rotated, order="C")
        rows = np.arange(len(rotated))
        axes = np.empty((len(rotated), self.probes), np.int64)
        for rank in range(self.probes):
            axes[:, rank] = magnitudes.argmax(axis=1)
            magnitudes[rows, axes[:, rank]] = -1
        nearest = np.take_along_axis(rotated, axes, 1)
        return (2 * axes + (nearest < 0)).view(np.uint64), np.abs(
            nearest[:, :1]
        ) - np.abs(nearest)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by rounds of sign flips and Hadamard transforms. The dimension must be a power of two."""
    dim, num_vectors = columns.shape
    for sign_flips in signs:
        columns = columns * (sign_flips * np.float32(dim**-0.5))
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
    return columns


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, scaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
