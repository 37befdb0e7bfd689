"""Pre-filter rows with a Bloom filter to avoid shuffling those that cannot match a set of keys.

The filter is a table of at most ``FILTER_WORDS`` 64-bit words, so it can be broadcast regardless of the
number of keys. It only selects candidates for an exact match. Many tens of millions of keys saturate
the filter, which causes more rows to be shuffled but does not affect results.

The input rows and keys are evaluated more than once, so both must be deterministic.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.sizes import fits_broadcast

FILTER_WORDS = 2**20

# Offsets of the three bit positions within a key's hash. The low-order bits select the word.
BIT_NUMBER_OFFSETS = (40, 46, 52)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, include_condition: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates, which may match ``keys_df`` or satisfy ``include_condition``, and definite non-matches.

    The columns of ``keys_df`` define the key, and matching is null-safe. Rows with the same key always get
    the same Bloom filter result.
    """
    # Equal numbers of different widths hash differently, so cast both sides to the types of ``df``.
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    low_bit = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in BIT_NUMBER_OFFSETS
    ]
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", low_bit, pos) for pos in bit_positions],
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )

    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    if include_condition is not None:
        is_candidate |= F.coalesce(include_condition, F.lit(False))
    return joined_df.filter(is_candidate).drop(*bloom_df.columns), joined_df.filter(
        ~is_candidate
    ).drop(*bloom_df.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``. Null keys never match."""
    return _join_on_keys(
        df if fits_broadcast(keys_df) else split_by_keys(df, keys_df)[0],
        keys_df,
        "left_semi",
    )


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``filter_by_keys``."""
    if fits_broadcast(keys_df):
        return _join_on_keys(df, keys_df, "left_anti")
    candidates_df, unmatched_df = split_by_keys(df, keys_df)
    return unmatched_df.union(_join_on_keys(candidates_df, keys_df, "left_anti"))


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (join_key,) = keys_df.columns
    return df.join(keys_df.toDF("_listed"), F.col(join_key) == F.col("_listed"), how)
