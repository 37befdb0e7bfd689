"""Deterministic weighted sampling with replacement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.ordering import hash_block, with_running_aggregate
from tallyhouse.sources.tables import store

# Fractional weights are scaled to integers, with the maximum weight mapped to this value.
WEIGHT_RESOLUTION = 2**26


def weighted_sample(
    df: DataFrame, key: str, weight_col: str, n: int, seed: int
) -> DataFrame:
    """Draw ``n`` independent samples with probability proportional to ``weight_col``. ``key`` must be unique.

    Each row covers an interval of the cumulative weight, and each draw hashes to a point in the
    total range. Splitting that range into ``n`` buckets turns the range join into an equi-join.
    The sample depends on the data and the seed, but not on the input partitioning.
    """
    population = store(df.filter(F.col(weight_col) > 0))
    weight = F.col(weight_col)
    if not isinstance(df.schema[weight_col].dataType, IntegralType):
        weight = F.ceil(
            weight
            / F.lit(population.agg(F.max(weight_col)).first()[0])
            * WEIGHT_RESOLUTION
        )
    total_weight = population.agg(F.sum(weight)).first()[0] or 1
    bucket_width = total_weight // max(n, 1) + 1

    intervals = (
        with_running_aggregate(
            population, "_before", F.sum, weight, block=hash_block(key), order=[key]
        )
        .withColumns(
            {
                "_first": coalesce_zero("_before"),
                "_last": coalesce_zero("_before") + weight - 1,
            }
        )
        .withColumn(
            "_cell",
            F.expr(
                f"explode(sequence(_first div {bucket_width}, _last div {bucket_width}))"
            ),
        )
    )
    draws = (
        df.sparkSession.range(1, n + 1)
        .toDF("draw_no")
        .withColumn(
            "_point", F.pmod(F.xxhash64(F.lit(seed), "draw_no"), F.lit(total_weight))
        )
        .withColumn("_cell", F.expr(f"_point div {bucket_width}"))
    )
    sampled = draws.join(intervals, "_cell").filter("_point BETWEEN _first AND _last")
    return sampled.select("draw_no", *df.columns)
