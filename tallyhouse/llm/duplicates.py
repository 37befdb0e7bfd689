"""Helpers shared by both near-duplicate searches: tiled comparison of large buckets and component labeling.

Both searches first collapse exact duplicates into one representative with a unique ``key`` and link only
the representatives. Pairs exist only as arrays within a task, which emits at most one row per member.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import Scratch

# A tile holds blocks ``low`` and ``high`` of a bucket. The two are equal for diagonal tiles.
TILE_COLUMNS = ["bucket", "low", "high"]


def assign_tiles(
    members: DataFrame, is_core: Column, n_core_blocks: Column, n_other_blocks: Column
) -> DataFrame:
    """Replicate bucket members across tiles so that each pair with a core member falls in exactly one tile.

    Core and non-core members are hashed into separate blocks. Each core block is paired with itself
    and with every later block. Adds the columns ``block``, ``low`` and ``high``.
    """
    row_hash = F.xxhash64("key", "bucket")
    block = F.when(is_core, F.pmod(row_hash, n_core_blocks)).otherwise(
        n_core_blocks + F.pmod(row_hash, n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_core, n_core_blocks + n_other_blocks).otherwise(n_core_blocks) - 1,
    )
    return (
        members.withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def map_tiles(
    members: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
) -> DataFrame:
    """Apply a kernel that returns integer ``columns`` to each tile, with rows sorted by block and key.

    Most tiles have only two or three rows, so many are packed into each input and output Arrow batch.
    """

    def apply_kernel(tiles: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tiles:
            by_column = zip(*map(kernel, tiles))
            yield pa.record_batch(
                [np.concatenate(arrays, dtype=np.int64) for arrays in by_column],
                columns,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            is_boundary = np.any(
                [np.diff(batch[name].to_numpy()) for name in TILE_COLUMNS], axis=0
            )
            offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
            *complete_tiles, last_tile = (
                batch[start:stop] for start, stop in pairwise(offsets)
            )
            pending = [last_tile]
            yield from apply_kernel(complete_tiles)
        yield from apply_kernel(pending)

    partitioned = members.repartition(*TILE_COLUMNS).sortWithinPartitions(
        *TILE_COLUMNS, "block", "key"
    )
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in columns)
    )


def get_comparison_starts(tile: pa.RecordBatch) -> np.ndarray:
    """Return, for each row in the low block, the start of its comparison range, which runs to the end of the tile."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_low_rows = np.count_nonzero(blocks == low)
    return (
        np.arange(1, n_low_rows + 1) if low == high else np.full(n_low_rows, n_low_rows)
    )


def with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``, the smallest key in each row's connected component, defaulting to the row's own ``key``."""
    labels = components.selectExpr("node AS key", "component AS label")
    return df.join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )


def with_component_id(
    representatives: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` among the representatives in the component of each ``key``."""
    labeled = scratch.keep(with_component_label(representatives, components))
    component_ids = labeled.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("members")
    )
    joined = lookup_join(
        labeled, component_ids.filter("members > 1").drop("members"), "label"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "id")).drop(
        "label"
    )
