"""Data quality gate: run checks on a set of relations and persist the results."""

import time
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.checks import Check, check_relation, build_standard_checks
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import literal_table, store

RESULT_SCHEMA = "relation string, check_type string, column_name string, failures bigint, status string, seconds double"


class CheckResult(NamedTuple):
    """The result of one check. Checks on the same relation run together and report the same ``seconds``."""

    relation: str
    check_type: str
    column_name: str
    failures: int
    status: str
    seconds: float

    def __str__(self) -> str:
        return f"{self.check_type}({self.relation}.{self.column_name}): {self.failures} failures"


class GateReport(NamedTuple):
    """The stored result of each check, and whether all of them passed."""

    results: DataFrame
    passed: bool


def run_checks(
    spark: SparkSession, relations: Mapping[str, DataFrame], checks: Iterable[Check]
) -> list[CheckResult]:
    """Run all checks, even if some fail. Relations are checked concurrently."""
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        by_relation.setdefault(check.relation, []).append(check)

    def run_timed_checks(name: str) -> list[CheckResult]:
        start_time = time.perf_counter()
        result_rows = check_relation(relations[name], by_relation[name]).collect()
        elapsed_seconds = time.perf_counter() - start_time
        return [CheckResult(*row, elapsed_seconds) for row in result_rows]

    return [
        result
        for results in map_concurrently(spark, run_timed_checks, by_relation).values()
        for result in results
    ]


def run_gate(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    results_dir: str,
    run_id: str,
    checks: Iterable[Check] | None = None,
) -> GateReport:
    """Run ``checks`` (the standard checks by default) and write the results to the ``run_id`` partition.

    To add custom checks, pass ``[*build_standard_checks(), Check(..., failing_rows=...)]``.
    """
    results = run_checks(
        spark, relations, build_standard_checks() if checks is None else checks
    )
    results_df = store(
        literal_table(spark, results, RESULT_SCHEMA), f"{results_dir}/run_id={run_id}"
    )
    return GateReport(
        results_df.drop("seconds"), not any(result.failures for result in results)
    )
