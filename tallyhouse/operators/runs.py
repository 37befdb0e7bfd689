"""Reports over the manifests, check results and logs of all past warehouse runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    is_json_object,
    parse_json_envelope,
    split_lines,
)
from tallyhouse.operators.ordering import with_previous_values
from tallyhouse.sources.tables import store

MANIFEST_FIELDS = """
    status string, failed_step string, duration_seconds double,
    steps array<struct<
        name string, cmd array<string>, return_code int, duration_seconds double,
        row_count bigint, failed_checks bigint>>
"""

RESULTS_FIELDS = """
    results array<struct<
        unique_id string, status string, execution_time double, message string, failures bigint,
        thread_id string, node struct<unique_id string, name string, resource_type string>>>
"""

# Maps each run-level total column to the result statuses it counts.
STATUS_TOTALS = {
    "passed": ("pass", "success"),
    "warned": ("warn",),
    "failed": ("fail", "error"),
}

MAX_MESSAGE_LENGTH = 300


def run_day() -> Column:
    """Return the date prefix of ``run_id``, used to bucket consecutive runs (at most one per second)."""
    return F.substring("run_id", 1, len("yyyyMMdd"))


def documents(artifacts: DataFrame, kind: str, fields: str) -> DataFrame:
    """Parse artifacts of the given kind into ``run_id`` and ``fields``, keeping only valid JSON objects."""
    # The generator blocks predicate pushdown, which would otherwise parse the body a second time.
    parsed_once = F.explode(F.array(parse_json_envelope(F.col("body"), fields)))
    return (
        artifacts.filter(F.col("kind") == kind)
        .select("run_id", parsed_once.alias("envelope"))
        .filter(is_json_object(F.col("envelope")))
        .select("run_id", "envelope.document.*")
    )


def get_run_ids(artifacts: DataFrame) -> DataFrame:
    """Return the distinct IDs of all runs that have a manifest, even a malformed one."""
    return artifacts.filter("kind = 'manifest'").select("run_id").distinct()


def parse_run_steps(artifacts: DataFrame) -> DataFrame:
    """Flatten manifests to one row per run and step. A run without steps gets one row with null step columns."""
    return (
        documents(artifacts, "manifest", MANIFEST_FIELDS)
        .select("*", F.posexplode_outer("steps").alias("place", "step"))
        .selectExpr(
            "run_id",
            "coalesce(status, 'unknown') AS status",
            "if(status <=> 'success', '-', coalesce(failed_step, '-')) AS failed_step",
            "duration_seconds AS run_seconds",
            "place + 1 AS step_no",
            "step.name AS step_name",
            "step.cmd",
            "step.return_code",
            "step.duration_seconds AS step_seconds",
            "step.row_count",
            "step.failed_checks",
        )
    )


def run_history(artifacts: DataFrame, recent: int = 25) -> DataFrame:
    """Return all runs and their steps, flagging the latest ``recent`` runs with ``is_recent``."""
    cutoff_run_id = (
        get_run_ids(artifacts)
        .orderBy(F.desc("run_id"))
        .limit(recent)
        .agg(F.min("run_id"))
        .scalar()
    )
    return parse_run_steps(artifacts).select(
        "run_id",
        "status",
        "failed_step",
        "run_seconds",
        (F.col("run_id") >= cutoff_run_id).alias("is_recent"),
        "step_no",
        "step_name",
        "cmd",
        "return_code",
        "step_seconds",
    )


def detect_step_duration_regressions(
    artifacts: DataFrame, history: int = 10, min_history: int = 5, factor: float = 2.0
) -> DataFrame:
    """Compare each successful step's duration with the median of its previous ``history`` successful runs."""
    steps = store(
        parse_run_steps(artifacts)
        .filter(
            "return_code = 0 AND step_name IS NOT NULL AND step_seconds IS NOT NULL"
        )
        .select("run_id", "step_no", "step_name", "step_seconds")
    )
    with_history = with_previous_values(
        steps,
        "earlier",
        "step_seconds",
        history,
        by=["step_name"],
        block=run_day(),
        order=["run_id", "step_no"],
    )
    median = F.expr(
        "(earlier[(size(earlier) - 1) div 2] + earlier[size(earlier) div 2]) / 2"
    )
    is_slow = F.col("step_seconds") > factor * F.col("baseline_seconds")
    return (
        with_history.withColumn("earlier", F.sort_array("earlier"))
        .select(
            *steps.columns,
            F.when(F.size("earlier") >= max(min_history, 1), median).alias(
                "baseline_seconds"
            ),
        )
        .withColumn("is_regression", F.coalesce(is_slow, F.lit(False)))
    )


def compute_row_count_deltas(artifacts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compare each table's recorded row count with its count in the previous run that wrote it.

    An increase or decrease of at least ``threshold`` times the previous count is flagged as an anomaly.
    """
    counts = (
        documents(
            artifacts, "manifest", "steps array<struct<table_rows map<string, bigint>>>"
        )
        .select("run_id", F.inline("steps"))
        .select("run_id", F.explode("table_rows").alias("relation", "row_count"))
    )
    lagged = with_previous_values(
        counts,
        "last",
        "row_count",
        1,
        by=["relation"],
        block=run_day(),
        order=["run_id"],
    )
    prev_count = F.get("last", 0)
    delta = F.col("row_count") - prev_count
    return lagged.select(
        *counts.columns,
        prev_count.alias("prev_row_count"),
        delta.alias("delta"),
        F.try_divide(delta, prev_count).alias("change_ratio"),
        ((delta != 0) & (F.abs(delta) >= threshold * prev_count))
        .eqNullSafe(True)
        .alias("is_anomaly"),
    )


def check_results(
    artifacts: DataFrame,
    resource_types: Sequence[str] = (),
    statuses: Sequence[str] = (),
    unique_ids: Sequence[str] = (),
) -> DataFrame:
    """Return each run's check results, sorted by status and then slowest first. Empty filters are ignored.

    Results without node metadata take their name from the ID, formatted as ``type.package.name[.hash]``.
    """
    results = (
        documents(artifacts, "results", RESULTS_FIELDS)
        .select("run_id", F.posexplode("results").alias("place", "result"))
        .withColumn(
            "unique_id", F.coalesce("result.node.unique_id", "result.unique_id")
        )
        .selectExpr(
            "run_id",
            "place + 1 AS result_no",
            "unique_id",
            "coalesce(result.node.name, get(split(unique_id, '[.]'), 2)) AS name",
            "coalesce(result.node.resource_type, substring_index(unique_id, '.', 1)) AS resource_type",
            "result.status",
            "result.execution_time AS execution_time_s",
            f"coalesce(left(result.message, {MAX_MESSAGE_LENGTH}), '') AS message",
            "result.failures",
            "result.thread_id",
        )
    )
    for column, values in (
        ("resource_type", resource_types),
        ("status", statuses),
        ("unique_id", unique_ids),
    ):
        if values:
            results = results.filter(F.col(column).isin(*values))
    return results.sortWithinPartitions("run_id", "status", F.desc("execution_time_s"))


def check_result_summary(artifacts: DataFrame) -> DataFrame:
    """Count check results per run and status, with run-level totals on every row."""
    run_window = Window.partitionBy("run_id")
    totals = {
        name: F.sum(
            F.when(F.col("status").isin(*statuses), F.col("cnt")).otherwise(0)
        ).over(run_window)
        for name, statuses in STATUS_TOTALS.items()
    }
    return (
        documents(artifacts, "results", "results array<struct<status string>>")
        .select("run_id", F.explode("results.status").alias("status"))
        .groupBy("run_id", "status")
        .agg(F.count("*").alias("cnt"))
        .withColumns({"total": F.sum("cnt").over(run_window), **totals})
    )


def search_logs(logs: DataFrame, text: str = "", max_lines: int = 1200) -> DataFrame:
    """Return the first ``max_lines`` lines of each log that contain the trimmed ``text``, ignoring case.

    Each log is searched within a single row, which avoids a shuffle.
    """
    term = F.lower(F.lit(text.strip()))

    def match_line(line: Column, index: Column) -> Column:
        numbered_line = F.struct((index + 1).alias("line_no"), line.alias("line_text"))
        return F.when(F.lower(line).contains(term), numbered_line)

    matches = F.array_compact(F.transform(split_lines(F.col("log_text")), match_line))
    return logs.filter(F.lower("log_text").contains(term)).select(
        "run_id", F.inline(F.slice(matches, 1, max_lines))
    )
