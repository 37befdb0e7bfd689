"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embeddings
from tallyhouse.llm.cross_polytope import CrossPolytopeHash, rotate, normalize_rows
from tests.llm.support import (
    make_df_with_clashing_columns,
    reference_connected_components,
)
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def test_link_counts_and_groups_match_brute_force(spark, monkeypatch, nothing_is_small):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 32)
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(200, 64)))
    cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (150, 1)), rng.uniform(0.985, 0.999, (150, 1))
    )
    neighbors = make_vectors_at_cosine(
        rng, base_vectors[:100], rng.uniform(0.93, 0.97, (100, 1))
    )
    current = base_vectors[-1:]
    chain = [current := make_vectors_at_cosine(rng, current, 0.96) for _ in range(20)]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            neighbors,
            *chain,
            base_vectors[[0, 0, 0, 150]],
            7 * base_vectors[[151]],
        ]
    )
    ids = rng.permutation(len(vectors))

    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = sorted(
        (vec_id, row.sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in zip(ids.tolist(), adjacency)
    )
    embeddings_df = make_df_with_clashing_columns(
        spark, zip(ids.tolist(), vectors.tolist()), SCHEMA
    )
    assert rows_of(embeddings.group_similar_embeddings(embeddings_df)) == expected


def test_pairs_colliding_in_either_direction_are_counted_once(spark):
    rng = np.random.default_rng(7)
    lsh = CrossPolytopeHash(tables=3)
    vectors = make_vectors_at_cosine(
        rng, np.repeat(normalize_rows(rng.normal(size=(150, 64))), 4, axis=0), 0.98
    )
    bucket_ids = (
        lsh.buckets(pa.array(list(vectors)))
        .values.to_numpy()
        .reshape(len(vectors), -1, lsh.probes)
    )
    probe_hits = (bucket_ids[:, None] == bucket_ids[None, :, :, :1]).any(axis=(2, 3))
    is_similar = vectors @ vectors.T >= 0.95
    adjacency = is_similar & (probe_hits | probe_hits.T)
    assert len(vectors) < adjacency.sum() < is_similar.sum()

    result_df = embeddings.group_similar_embeddings(
        make_df_with_clashing_columns(spark, enumerate(vectors.tolist()), SCHEMA),
        0.95,
        lsh,
    )
    assert rows_of(result_df, "vec_id", "n_links") == list(
        enumerate(adjacency.sum(axis=1) - 1)
    )


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0, 0.0]),
        (23, [1.0] * 4),
        (23, [1.0] * 4),
        (24, [-1.0, 0.0]),
        (25, [0.5] * 3000),
    ]
    lsh = CrossPolytopeHash(tables=30, bucket_bits=1)
    assert rows_of(
        embeddings.group_similar_embeddings(
            make_df_with_clashing_columns(spark, rows, SCHEMA), 0.5, lsh
        )
    ) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 2, 22, True),
        (23, 2, 22, False),
        (23, 2, 22, False),
        (24, 0, 24, True),
        (25, 0, 25, True),
    ]


@pytest.mark.parametrize(("dimension", "least_recall"), [(64, 0.998), (384, 0.97)])
def test_pairs_at_threshold_collide_and_random_pairs_do_not(dimension, least_recall):
    rng = np.random.default_rng(4)
    lsh = CrossPolytopeHash()
    unit_vectors = normalize_rows(rng.normal(size=(1500, dimension)))
    base_buckets, neighbor_buckets = (
        lsh.buckets(pa.array(list(rows)))
        .values.to_numpy()
        .reshape(len(rows), -1, lsh.probes)
        for rows in (unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.95))
    )

    def compute_collision_rate(other_buckets: np.ndarray) -> float:
        return (
            (
                (base_buckets == other_buckets[:, :, :1])
                | (other_buckets == base_buckets[:, :, :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert compute_collision_rate(neighbor_buckets) >= least_recall
    assert compute_collision_rate(neighbor_buckets[::-1]) <= 0.002


@pytest.mark.parametrize("tables", [2, 15, 16, 33])
def test_hash_tables_use_disjoint_bucket_id_ranges(tables):
    lsh = CrossPolytopeHash(tables=tables)
    vectors = pa.array(list(np.random.default_rng(6).normal(size=(200, 48))))
    bucket_ids = (
        lsh.buckets(vectors).values.to_numpy().reshape(len(vectors), tables, lsh.probes)
    )
    assert (bucket_ids.max(axis=(0, 2))[:-1] < bucket_ids.min(axis=(0, 2))[1:]).all()


def test_fast_transform_matches_hadamard_matrix_product():
    hadamard = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    rng = np.random.default_rng(5)
    columns = rng.normal(size=(16, 3))
    signs = rng.choice([-1.0, 1.0], (1, 16, 1))
    np.testing.assert_allclose(
        rotate(columns, signs), hadamard @ (signs[0] * columns), atol=1e-12
    )
