import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.sizes import fits_broadcast
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_table, rows_of


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third are duplicates with one hot key, a third have null keys, and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(60_000, numPartitions=16).selectExpr("'x' AS payload", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(30_000).selectExpr("id AS key", "concat('name', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(nothing_is_small, skewed, names, how):
    actual = lookup_join(skewed, names, "key", how)
    assert actual.columns[:2] == skewed.columns
    assert_same_table(actual, skewed.join(names, "key", how).select(*actual.columns))


def test_salted_lookup_matches_int_and_bigint_join_keys(
    nothing_is_small, skewed, names
):
    int_key_lookup = names.withColumn("key", F.col("key").cast("int"))
    assert_same_table(
        lookup_join(skewed, int_key_lookup, "key"), lookup_join(skewed, names, "key")
    )


def test_salted_lookup_balances_hot_and_null_keys_across_partitions(
    nothing_is_small, setting, skewed, names
):
    setting("spark.sql.adaptive.enabled", "false")
    sizes = [
        size
        for _, size in lookup_join(skewed, names, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 1.2 * 60_000 / 8


def test_fits_broadcast_respects_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1_000_000))
    assert not fits_broadcast(spark.range(1_000_000).distinct())


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randrange(-20, 40))
        for position in range(300)
    ]
    return literal_table(spark, rows, "name string, place bigint, value bigint")


@pytest.mark.parametrize("combine", [F.sum, F.max, F.min])
def test_running_aggregate_matches_window_function(series, combine):
    window_args = {
        "by": ["name"],
        "block": F.floor(F.col("place") / 7),
        "order": ["place"],
    }
    actual = ordering.with_running_aggregate(
        series, "before", combine, F.col("value"), **window_args
    )
    window = (
        Window.partitionBy("name")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_table(
        actual, series.withColumn("before", combine("value").over(window))
    )


@pytest.mark.parametrize("rows_per_chunk", [1, 5, 13, 1000])
def test_previous_values_cross_chunk_boundaries(series, rows_per_chunk):
    window_args = {
        "by": ["name"],
        "block": F.floor(F.col("place") / 3),
        "order": ["place"],
    }
    actual = ordering.with_previous_values(
        series, "last", "value", 5, rows_per_chunk=rows_per_chunk, **window_args
    )
    window = Window.partitionBy("name").orderBy("place").rowsBetween(-5, -1)
    assert_same_table(
        actual, series.withColumn("last", F.collect_list("value").over(window))
    )


@pytest.mark.parametrize("step", [1, -1])
def test_adjacent_values_for_hot_key_cross_range_partitions(spark, step):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id div 9 END AS key", "id"
    )
    actual = ordering.with_adjacent_value(
        df, "neighbor", F.col("id"), step, by=["key"], order=["id"]
    )
    assert len(actual.inputFiles()) == 8
    expected = df.withColumn(
        "neighbor", F.lead("id", step).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_table(actual, expected)


def test_quantiles_are_exact_with_ties_and_null_groups(series):
    levels = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    actual = rows_of(
        ordering.compute_exact_quantiles(
            series, "value", levels, by=["name"], block_width=4
        )
    )
    assert [name for name, *_ in actual] == [None, "a", "b"]
    for name, *quantiles in actual:
        values = [
            value for group, value in rows_of(series, "name", "value") if group == name
        ]
        assert quantiles == pytest.approx(np.quantile(values, list(levels.values())))
