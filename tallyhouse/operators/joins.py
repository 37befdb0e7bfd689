"""Union and join helpers, including a many-to-one join that handles key skew."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import named
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.sizes import fits_broadcast

# Fraction of rows sampled to detect hot keys. Affects only the query plan, never the result.
PROBE_FRACTION = 0.01

# A hot key is salted until it adds at most this fraction of the average partition size to any partition.
HOT_KEY_LOAD_FACTOR = 0.1

# Hot key hashes, grouped by the number of partitions each key needs.
HotKeys = dict[int, list[int]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates with different measures into one row, or one per group. Null keys form a group."""
    unioned = union_all(aggregates)
    return unioned.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in by]
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Null keys never match.

    The lookup table is broadcast if it is known to be small enough. Otherwise a small sampling job finds
    the keys, including null, that would skew a shuffle partition. Those keys are salted across partitions,
    and only their lookup rows are replicated. Adaptive query execution cannot handle this alone,
    since it does not split a skewed join whose other side is an aggregate.

    ``probe`` is an optional DataFrame that is cheaper to sample and has the same key distribution as ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = None
    if not fits_broadcast(lookup_df):
        probe = df if probe is None else probe
        if how in ("inner", "left_semi"):
            df = df.dropna(subset=join_keys)
            probe = probe.dropna(subset=join_keys)
        (hot_keys,) = find_hot_keys(probe, join_keys)
    return _broadcast_or_shuffle_join(df, lookup_df, join_keys, how, hot_keys)


def lookup_join_all(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    never_broadcast: Collection[str] = (),
) -> DataFrame:
    """Left join each table in ``lookups`` on its key like ``lookup_join``, detecting hot keys in one pass.

    Tables whose join key is in ``never_broadcast`` are never collected to the driver, regardless of size.
    """
    shuffle_keys = [
        key
        for key, lookup_df in lookups.items()
        if key in never_broadcast or not fits_broadcast(lookup_df)
    ]
    hot_keys = (
        dict(zip(shuffle_keys, find_hot_keys(df, *[[key] for key in shuffle_keys])))
        if shuffle_keys
        else {}
    )
    for key, lookup_df in lookups.items():
        df = _broadcast_or_shuffle_join(
            df,
            lookup_df.hint("merge") if key in never_broadcast else lookup_df,
            [key],
            "left",
            hot_keys.get(key),
        )
    return df


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """For each set of key columns, find the keys estimated to exceed half the average partition size."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashes = df.select(F.array(*[F.xxhash64(*keys) for keys in key_sets]).alias("keys"))
    hashes = (
        hashes.sample(PROBE_FRACTION, seed=0)
        .select(F.posexplode("keys"))
        .select(F.struct("*").alias("key"))
    )
    # The rollup's grand total has a null key and sorts first. The limit covers the maximum number of hot keys.
    counts = (
        hashes.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(2 * num_partitions * len(key_sets) + 1)
    )
    hot_keys: list[HotKeys] = [{} for _ in key_sets]
    for (key_set_index, key_hash), count in counts[1:]:
        partitions_filled = count * len(key_sets) / counts[0]["count"] * num_partitions
        if partitions_filled > 0.5:
            num_salts = min(
                num_partitions,
                2 ** math.ceil(math.log2(partitions_filled / HOT_KEY_LOAD_FACTOR)),
            )
            hot_keys[key_set_index].setdefault(num_salts, []).append(key_hash)
    return hot_keys


def _broadcast_or_shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Use a broadcast join if ``hot_keys`` is None, otherwise a shuffle join that salts any hot keys."""
    if hot_keys:
        joined = _salted_join(df, lookup_df, join_keys, how, hot_keys)
    else:
        joined = df.join(
            F.broadcast(lookup_df) if hot_keys is None else lookup_df, join_keys, how
        )
    # Restore the column order, since a join moves its keys to the front.
    return joined.select(*map(named, dict.fromkeys([*df.columns, *joined.columns])))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join on the keys plus ``_slot``, a salted partition ID that spreads each hot key over several partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Equal numbers of different widths hash differently, so cast both sides to the key types of ``df``.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    )
    num_salts = F.coalesce(
        *[F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()],
        F.lit(1),
    )

    def repartition_by_salt(side: DataFrame, salt: Column) -> DataFrame:
        # Map salts directly to partition IDs. Hashing them would cause partition collisions.
        partition_id = (
            F.pmod(key_hash, F.lit(num_partitions)).cast("int") + F.col("_slot")
        ) % num_partitions
        return (
            side.withColumn("_slot", salt)
            .withColumn("_slot", partition_id)
            .repartitionById(num_partitions, "_slot")
        )

    # Salting by input partition ID distributes even identical rows and is deterministic across task retries.
    salted = repartition_by_salt(df, F.spark_partition_id() % num_salts)
    replicated = repartition_by_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_slot"], how).drop("_slot")
