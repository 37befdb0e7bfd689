"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine similarity.

Only bucket ids and keys are shuffled to find collisions; vectors are sent only to buckets that can yield
new candidate pairs. Large buckets are compared in tiles, so no bucket is truncated or held by a single task.

In each hash table, a vector's first probe is its primary bucket and the remaining probes are its secondary
buckets. The ``homes`` and ``guests`` columns count a bucket's primary and secondary members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from tallyhouse.llm.duplicates import (
    TILE_COLUMNS,
    get_comparison_starts,
    assign_tiles,
    map_tiles,
    with_component_id,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.tables import Scratch, store

VECTORS_PER_BLOCK = 512


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    lsh: CrossPolytopeHash = CrossPolytopeHash(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, returning the id, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two vectors are linked if they collide in a bucket and their double-precision cosine similarity is at
    least ``threshold``. Identical vectors are always linked. ``n_links`` is the number of other rows linked
    to a row, ``component_id`` is the smallest id in its connected component (including its own), and
    ``kept`` is true for the row with that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked.
    Rows with a null id are not linked either; they are kept and have a null component. Vectors of different
    lengths are never linked. A duplicate row counts as an additional copy.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector")
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
        & F.exists("vector", lambda x: x != 0)
    )
    digest = F.array(*[F.xxhash64(F.lit(salt), "vector") for salt in range(2)])
    vectors = vectors.withColumn("digest", F.when(is_valid, digest))

    def compute_buckets(batch: pa.Array) -> pa.Array:
        return lsh.buckets(batch)

    with transient_shuffles(spark), Scratch(spark) as scratch:
        representatives = scratch.keep(
            vectors.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
            .withColumn(
                "buckets", F.arrow_udf(compute_buckets, "array<long>")("vector")
            )
            .withColumn("key", F.monotonically_increasing_id())
        )
        compare = partial(_compare_tile, threshold=threshold, probes=lsh.probes)
        matches = scratch.keep(
            map_tiles(
                _build_tiles(representatives, lsh, scratch),
                compare,
                ["key", "links", "root"],
            )
        )

        components = connected_components(
            matches.selectExpr("key AS a", "root AS b"), scratch
        )
        degrees = matches.groupBy("key").agg(F.sum("links").alias("links"))
        with_degrees = representatives.select("key", "digest", "id", "copies").join(
            degrees, "key", "left"
        )
        groups = with_component_id(with_degrees, components, scratch).drop("key", "id")
        component_id = F.coalesce("component_id", "id")
        return store(
            lookup_join(scratch.keep(vectors.drop("vector")), groups, "digest").select(
                F.col("id").alias(id_column),
                (coalesce_zero(F.col("copies") - 1) + coalesce_zero("links")).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def _build_tiles(
    representatives: DataFrame, lsh: CrossPolytopeHash, scratch: Scratch
) -> DataFrame:
    """Build tiles that pair each bucket's primary members with each other and with its secondary members."""
    is_primary = F.col("place") % lsh.probes == 0
    assignments = representatives.select(
        "key", F.posexplode("buckets").alias("place", "bucket")
    )
    members = _drop_redundant_buckets(assignments, is_primary, scratch).join(
        representatives, "key"
    )
    n_primary_blocks, n_secondary_blocks = (
        F.ceil(F.col(name) / VECTORS_PER_BLOCK) for name in ("homes", "guests")
    )
    n_tables_seen = F.expr(f"place div {lsh.probes} + 1").cast("int")
    buckets = F.slice("buckets", 1, n_tables_seen * lsh.probes).alias("buckets")
    tiles = assign_tiles(members, is_primary, n_primary_blocks, n_secondary_blocks)
    return tiles.select(*TILE_COLUMNS, "block", "key", "copies", "vector", buckets)


def _drop_redundant_buckets(
    assignments: DataFrame, is_primary: Column, scratch: Scratch
) -> DataFrame:
    """Keep assignments to buckets where a pair may first collide, adding the ``homes`` and ``guests`` counts.

    Near-duplicates collide in many buckets with identical membership, and only the first of those is needed.
    """
    bucket_counts = scratch.keep(
        assignments.groupBy("bucket")
        .agg(
            F.count_if(is_primary).alias("homes"),
            F.count_if(~is_primary).alias("guests"),
        )
        .filter("homes > 0 AND homes + guests > 1")
    )
    members = scratch.keep(lookup_join(assignments, bucket_counts, "bucket", "inner"))
    # Secondary members skip only each other, so a lone one is compared with all members, like a primary member.
    pairs_with_all = is_primary | (F.col("guests") == 1)
    membership_hash = F.array(
        *[
            F.bit_xor(F.xxhash64(F.lit(salt), "key", pairs_with_all))
            for salt in range(2)
        ]
    )
    distinct_buckets = scratch.keep(
        members.groupBy("bucket")
        .agg(membership_hash.alias("company"))
        .groupBy("company")
        .agg(F.min("bucket").alias("bucket"))
        .drop("company")
    )
    return lookup_join(members, distinct_buckets, "bucket", "left_semi")


def _compare_tile(
    tile: pa.RecordBatch, threshold: float, probes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, linked copy count and root key of each vector with a link first found in this tile."""
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = normalize_rows(
        tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
    )
    starts = get_comparison_starts(tile)
    left, right = np.nonzero(
        (unit_vectors[: len(starts)] @ unit_vectors.T >= threshold)
        & (np.arange(len(tile)) >= starts[:, None])
    )
    if len(left):
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1, probes)
        left, right = _filter_first_collisions(buckets, left, right)
    if not len(left):
        return left, left, left
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    linked = np.flatnonzero(degrees)
    return (
        keys[linked],
        degrees[linked].astype(np.int64),
        keys[_find_roots(len(tile), left, right)[linked]],
    )


def _filter_first_collisions(
    buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that first collide in this bucket, so each is counted once without materializing all pairs.

    The last table in ``buckets[row, table, probe]`` is this tile's, where the ``left`` rows are primary members.
    """

    def probes_primary_bucket(
        table: int, queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return (buckets[queries, table] == buckets[targets, table, :1]).any(axis=1)

    for table in range(buckets.shape[1] - 1):
        no_collision = ~(
            probes_primary_bucket(table, left, right)
            | probes_primary_bucket(table, right, left)
        )
        left = left[no_collision]
        right = right[no_collision]
        if not len(left):
            break
    # If two vectors probe each other's primary buckets, count the pair in the bucket with the smaller id.
    counted_elsewhere = probes_primary_bucket(-1, left, right) & (
        buckets[right, -1, 0] < buckets[left, -1, 0]
    )
    return left[~counted_elsewhere], right[~counted_elsewhere]


def _find_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
