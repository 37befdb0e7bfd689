"""Skew-resistant window and ranking operations.

A standard window sorts each group in a single task. These functions instead split groups into blocks,
process the blocks in parallel, and propagate only one summary row per block across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import find_hot_keys, lookup_join, union_all
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import store

ROWS_PER_CHUNK = 10_000
HASH_BLOCKS = 8192


def top_k(
    rows: DataFrame, k: int, by: Sequence[Column | str], key: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows in descending ``by`` order, breaking ties by ascending ``key``, nulls last."""
    return rows.orderBy(*map(F.desc_nulls_last, by), *map(F.asc_nulls_last, key)).limit(
        k
    )


def hash_block(key: str) -> Column:
    """Hash ``key`` into evenly sized blocks. Use when any deterministic ordering is acceptable."""
    return F.pmod(F.xxhash64(key), F.lit(HASH_BLOCKS))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    *,
    by: Sequence[str] = (),
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the running sum, min or max of ``value`` over the group's preceding rows (null for the first row).

    Rows are ordered by ``block``, then by ``order``. For ``block``, use a coarse prefix of the
    sort key or ``hash_block``.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    with_blocks = rows.withColumns(
        {"_block": block, "_value": value, "_is_row": F.lit(True)}
    )
    group_window = (
        Window.partitionBy(*by).orderBy("_block").rowsBetween(*preceding_frame)
    )
    prefix_aggs = (
        with_blocks.groupBy(*by, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(group_window), "_is_row": F.lit(False)}
        )
    )
    # Seed each block with a synthetic first row holding the aggregate of all preceding blocks.
    block_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        union_all([with_blocks, prefix_aggs])
        .withColumn(name, agg_func("_value").over(block_window))
        .filter("_is_row")
        .select(*rows.columns, name)
    )


def with_row_index(
    rows: DataFrame,
    name: str,
    *,
    by: Sequence[str] = (),
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``block`` and then ``order``."""
    indexed = with_running_aggregate(
        rows, name, F.sum, F.lit(1), by=by, block=block, order=order
    )
    return indexed.withColumn(name, coalesce_zero(name))


def with_previous_values(
    rows: DataFrame,
    name: str,
    column: str,
    count: int,
    *,
    by: Sequence[str] = (),
    block: Column,
    order: Sequence[str],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add an array of the ``column`` values from up to ``count`` preceding rows in the group.

    Groups are split into fixed-size chunks, each overlapping the previous chunk by ``count`` rows.
    """
    chunk_size = max(rows_per_chunk, count)
    chunk_id = F.expr(f"_position div {chunk_size}")
    last_chunk_id = F.expr(f"(_position + {count}) div {chunk_size}")
    chunk_window = (
        Window.partitionBy(*by, "_chunk").orderBy("_position").rowsBetween(-count, -1)
    )
    return (
        with_row_index(rows, "_position", by=by, block=block, order=order)
        .withColumn("_chunk", F.explode(F.sequence(chunk_id, last_chunk_id)))
        .withColumn(name, F.collect_list(column).over(chunk_window))
        .filter(F.col("_chunk") == chunk_id)
        .select(*rows.columns, name)
    )


def with_adjacent_value(
    rows: DataFrame,
    name: str,
    value: Column,
    step: Literal[1, -1],
    *,
    by: Sequence[str],
    order: Sequence[str],
    probe: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = store,
) -> DataFrame:
    """Add the lead (``step=1``) or lag (``step=-1``) of ``value`` within each group.

    Uses a standard window unless there are hot keys. In that case all rows are range-partitioned,
    and each partition gets a copy of the adjacent partition's boundary row. ``keep`` materializes
    the partitions, and ``probe`` replaces ``rows`` for skew detection (see ``lookup_join``).
    """
    if not any(find_hot_keys(rows if probe is None else probe, by)):
        return rows.withColumn(
            name, F.lead(value, step).over(Window.partitionBy(*by).orderBy(*order))
        )

    # Range bounds are sampled, so materialize the partitions to keep both downstream reads consistent.
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *by, *order
    )
    with_blocks = keep(
        partitioned.withColumns(
            {"_block": F.spark_partition_id(), "_is_row": F.lit(True)}
        )
    )
    boundary_agg = (F.min_by if step > 0 else F.max_by)(
        F.struct(*rows.columns), F.struct(*by, *order)
    )
    boundary_rows = (
        with_blocks.groupBy("_block")
        .agg(boundary_agg.alias("_row"))
        .select(
            "_row.*",
            F.lag("_block", step).over(Window.orderBy("_block")).alias("_block"),
        )
    )
    return (
        union_all([with_blocks, boundary_rows])
        .withColumn(
            name,
            F.lead(value, step).over(Window.partitionBy("_block", *by).orderBy(*order)),
        )
        .filter("_is_row")
        .select(*rows.columns, name)
    )


def compute_exact_quantiles(
    rows: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    *,
    by: Sequence[str],
    block_width: float,
) -> DataFrame:
    """Compute one column per named quantile for each group, interpolating at rank q * (n - 1).

    Spark's ``percentile`` holds all of a group's values in one task's memory. This ranks values in
    blocks of ``block_width`` instead, and interpolates between the two around each target rank.
    Groups with only null values are omitted.
    """
    value, frequency = F.col(column), F.col("count")
    # Wrap the grouping columns in a struct so the equi-join matches even when some are null.
    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(F.struct(*by).alias("_group"), column)
        .count()
    )
    group_sizes = value_counts.groupBy("_group").agg(F.sum(frequency).alias("_size"))
    ranked = with_running_aggregate(
        value_counts,
        "_below",
        F.sum,
        frequency,
        by=["_group"],
        block=F.floor(value / block_width),
        order=[column],
    )

    def interpolate_quantile(q: float) -> Column:
        # Each value spans ranks starting at ``first_rank``; its weight decreases with distance from the target.
        target_rank = q * (F.col("_size") - 1)
        first_rank = coalesce_zero("_below")
        distance = F.greatest(
            first_rank - target_rank,
            target_rank - (first_rank + frequency - 1),
            F.lit(0),
        )
        return F.sum(F.when(distance < 1, (1 - distance) * value))

    return (
        lookup_join(ranked, group_sizes, "_group", probe=value_counts)
        .groupBy("_group")
        .agg(*[interpolate_quantile(q).alias(name) for name, q in quantiles.items()])
        .select("_group.*", *quantiles)
    )
