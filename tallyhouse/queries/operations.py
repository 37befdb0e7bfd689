"""Operational queries on warehouse run history, for on-call troubleshooting."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import drift, runs
from tallyhouse.sources.tables import read_table


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every step of every past run with its status and duration."""
    return runs.run_history(read_table(spark, data_dir, "run_artifacts"))


def step_duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag steps that took more than twice their recent median duration, to catch slowdowns before an outage."""
    return runs.detect_step_duration_regressions(
        read_table(spark, data_dir, "run_artifacts")
    )


def check_results(
    spark: SparkSession,
    data_dir: str,
    resource_type: str = "test",
    status: str | None = None,
) -> DataFrame:
    """List test results across all past runs, to show when a test started failing."""
    return runs.check_results(
        read_table(spark, data_dir, "run_artifacts"),
        [resource_type],
        [status] if status else [],
    )


def check_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each past run's results by status, with pass, warning and failure totals."""
    return runs.check_result_summary(read_table(spark, data_dir, "run_artifacts"))


def log_search(
    spark: SparkSession, data_dir: str, text: str = "Error", max_lines: int = 1200
) -> DataFrame:
    """Search all run logs for ``text`` and return the matching lines with their line numbers."""
    return runs.search_logs(read_table(spark, data_dir, "run_logs"), text, max_lines)


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns for every past run."""
    return drift.build_schema_history(read_table(spark, data_dir, "run_artifacts"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column changes between consecutive runs, since they can break downstream consumers."""
    return drift.schema_drift(read_table(spark, data_dir, "run_artifacts"))


def schema_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and changed columns per run and table."""
    return drift.summarize_schema_drift(read_table(spark, data_dir, "run_artifacts"))
