"""Tests for the physical plan properties that queries need in order to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import cleanup
from tallyhouse.queries import catalog
from tallyhouse.sources import tables

QUERIES = catalog()

# Reports that combine several aggregates or a parameter grid, and so risk introducing a cross join.
AGGREGATE_QUERIES = [
    "overview_kpis",
    "network_kpis",
    "quality_signals",
    "engagement_by_user_type",
    "forecast_scenarios",
    "redemption_curve",
    "daily_volume_anomalies",
    "active_users_approx",
    "feature_retention",
    "weighted_user_sample",
    "run_history",
    "schema_drift",
]

# Queries that run in multiple passes or reuse an intermediate result.
MULTI_STAGE_QUERIES = [
    "abuse_rings",
    "referral_downline",
    "fct_network_effects_school",
    "fct_rewards",
    "onboarding_dropoff",
    "product_history",
    "snapshot_reconciliation",
]

# The event log columns each query is expected to read after column pruning.
EVENT_COLUMNS = {
    "daily_activity": "event_type, event_at",
    "network_kpis": "user_id, event_type",
    "retention_cohorts": "user_id, event_type, event_at",
    "referral_funnel": "user_id, event_type, event_at, referral_id",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_reports_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, awkward_dir, nothing_is_small, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas",
        plan_of(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", EVENT_COLUMNS)
def test_event_log_is_scanned_once_with_column_pruning(
    spark, awkward_dir, plan_of, name
):
    nodes = plan_of(QUERIES[name](spark, awkward_dir), "formatted").split("\n\n")
    (scan,) = [node for node in nodes if "app_events.parquet" in node]
    assert f"[{EVENT_COLUMNS[name]}]" in scan
    assert "PushedFilters" in scan


def test_log_search_does_not_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(QUERIES["log_search"](spark, awkward_dir))


def test_top_k_avoids_global_sort(spark, awkward_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["top_referrers"](spark, awkward_dir)
    )


def test_run_artifacts_are_parsed_once(spark, awkward_dir, plan_of):
    assert plan_of(QUERIES["check_results"](spark, awkward_dir)).count("from_json") == 1


def test_cleanup_scans_event_log_once(spark, awkward_dir, nothing_is_small, plan_of):
    validated_df = cleanup.screen(
        tables.read_table(spark, awkward_dir, "app_events"), "app_events"
    )
    validated_df.collect()
    assert plan_of(validated_df).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [("onboarding_dropoff", "app_events", 1), ("fct_purchase", "purchases", 2)],
)
def test_large_table_scans_stay_within_limit(
    spark, data_dir, nothing_is_small, rows_scanned, name, table, scans
):
    scanned = rows_scanned(
        f"{table}.parquet", lambda: QUERIES[name](spark, data_dir).collect()
    )
    assert 0 < scanned <= scans * tables.read_table(spark, data_dir, table).count()


@pytest.mark.parametrize("name", MULTI_STAGE_QUERIES)
def test_unreferenced_intermediate_tables_are_deleted(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "shared_folder", lambda _spark: str(tmp_path))
    input_files = "".join(QUERIES[name](spark, awkward_dir).inputFiles())
    assert [
        folder.name for folder in tmp_path.iterdir() if folder.name not in input_files
    ] == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(100_000, numPartitions=8).select(
        F.lit(1).alias("day"), F.xxhash64("id").alias("value")
    )
    tables.store(df, str(tmp_path), partition_by="day")
    assert len(list(Path(tmp_path, "day=1").glob("part-*"))) >= 4
