"""Data quality checks, data contracts and data health metrics."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.operators import checks, contracts, health, marts, runs
from tallyhouse.operators.deliveries import filter_by_ingestion_time
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.cleanup import clean_sources, summarize_cleanup
from tallyhouse.plans.gate import run_checks, run_gate
from tallyhouse.plans.records import RunRecords
from tallyhouse.plans.star_schema import MARTS, RAW, StarSchema
from tallyhouse.sources.run_files import read_contracts, read_run_artifacts
from tallyhouse.sources.tables import (
    new_folder_path,
    read_sources,
    read_table,
    read_tables,
    store,
)

logger = logging.getLogger(__name__)

# Evaluation time (UTC) for the reporting period's data contracts.
CONTRACTS_AS_OF = datetime(2024, 7, 4, 12)


def quality_gate(
    spark: SparkSession, data_dir: str, out: str | None = None, run_id: str = "r1"
) -> DataFrame:
    """Run the 30 standard checks on staging views and marts, and write the results under ``run_id``.

    A failed gate is logged; the ``gate`` command also reports it through its exit code.
    """
    report = run_gate(
        spark,
        StarSchema(spark, data_dir),
        out or new_folder_path(spark, "checks"),
        run_id,
    )
    if not report.passed:
        logger.warning("the quality gate failed for run %s", run_id)
    return report.results


def check_results_capture(
    spark: SparkSession, data_dir: str, out: str | None = None, run_id: str = "r1"
) -> DataFrame:
    """Run and time the 30 standard checks, write the run's results file, and read it back.

    The file uses the format that ``check_results`` reports on. Files from earlier runs are preserved.
    """
    out = out or new_folder_path(spark, "records")
    results = run_checks(
        spark, StarSchema(spark, data_dir), checks.build_standard_checks()
    )
    RunRecords(spark, out, run_id).write_results(results)
    return runs.check_results(
        read_run_artifacts(spark, out).filter(F.col("run_id") == run_id)
    ).select(
        "run_id",
        "unique_id",
        "name",
        "resource_type",
        "status",
        "failures",
        "execution_time_s",
        "message",
    )


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    relation: str = "fct_rewards",
    column: str = "reward_id",
) -> DataFrame:
    """Return the rows of ``relation`` where ``column`` is null."""
    return checks.check_not_null(StarSchema(spark, data_dir)[relation], column)


def check_unique(
    spark: SparkSession,
    data_dir: str,
    relation: str = "fct_rewards",
    column: str = "reward_id",
) -> DataFrame:
    """Return the duplicate values of ``column`` in ``relation``."""
    return checks.check_unique(StarSchema(spark, data_dir)[relation], column)


def check_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source IDs that are duplicated or missing a required value, to debug a failed quality gate."""
    return checks.find_failing_records(read_sources(spark, data_dir))


def events_window_check(
    spark: SparkSession,
    data_dir: str,
    start: datetime = program.WINDOW_START,
    end: datetime = program.WINDOW_END,
) -> DataFrame:
    """Measure the share of events outside the analytics window, which indicates clock skew or incorrect files."""
    return checks.check_events_in_window(
        read_table(spark, data_dir, "app_events"), start, end
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and key values for each foreign key between source tables."""
    return health.foreign_key_check(read_sources(spark, data_dir))


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: date = program.WINDOW_START.date(),
    end: date = program.WINDOW_END.date(),
) -> DataFrame:
    """Flag dates on which a source's row count changed by more than 50%, e.g. during an outage or a campaign."""
    return health.daily_volume_anomalies(
        read_sources(spark, data_dir, health.ACTIVITY_TIME_COLUMNS), start, end
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag to help size the lookback window of incremental jobs."""
    return health.late_arrival_profile(
        read_sources(spark, data_dir, health.ACTIVITY_TIME_COLUMNS)
    )


def quality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key referral, scan and purchase rates and totals for a manual sanity check."""
    star_schema = StarSchema(spark, data_dir)
    return health.quality_signals(
        star_schema["fct_referral"],
        star_schema["stg_app_events"],
        star_schema["stg_purchases"],
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every raw table and mart."""
    return health.count_table_rows(
        StarSchema(spark, data_dir).only([*RAW, *MARTS])
    ).orderBy("table_name")


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest load time of every raw table."""
    return union_all(
        contracts.measure_table_freshness(df).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in read_sources(spark, data_dir).items()
    )


def _terms(spark: SparkSession, data_dir: str, contracts_file: str | None) -> DataFrame:
    return (
        read_contracts(spark, contracts_file)
        if contracts_file
        else read_table(spark, data_dir, "data_contracts")
    )


def contract_evaluation(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = CONTRACTS_AS_OF,
    contracts_file: str | None = None,
) -> DataFrame:
    """Evaluate each dataset against the volume and freshness requirements of its data contract.

    Writes the results with their contract definitions, plus a summary of counts by status.
    """
    out = out or new_folder_path(spark, "contracts")
    contracts_df = _terms(spark, data_dir, contracts_file)
    results = store(
        contracts.evaluate_contracts(StarSchema(spark, data_dir), contracts_df, as_of),
        f"{out}/verdicts",
    )
    store(contracts.contract_summary(results), f"{out}/summary")
    return results.drop("primary_key", "description", "critical_tests")


def contract_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CONTRACTS_AS_OF,
    contracts_file: str | None = None,
) -> DataFrame:
    """Count the data contracts that pass, fail or cannot be evaluated."""
    contracts_df = _terms(spark, data_dir, contracts_file)
    return contracts.contract_summary(
        contracts.evaluate_contracts(StarSchema(spark, data_dir), contracts_df, as_of)
    )


def contract_critical_tests(
    spark: SparkSession, data_dir: str, contracts_file: str | None = None
) -> DataFrame:
    """Run the not-null and uniqueness tests marked as critical in the data contracts."""
    return contracts.run_critical_tests(
        StarSchema(spark, data_dir), _terms(spark, data_dir, contracts_file)
    )


def source_cleanup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write cleaned source tables that pass the key checks, and return a summary covering all excluded rows.

    Records are deduplicated to their latest version; invalid rows are quarantined with a rejection reason.
    """
    return summarize_cleanup(
        clean_sources(
            spark,
            read_sources(spark, data_dir),
            out or new_folder_path(spark, "cleaned"),
        )
    )


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, old_as_of: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """List the referral fact rows and columns that differ between the ``old_as_of`` and current snapshots.

    Run this before switching snapshots to see which referrals would change eligibility.
    """
    tables = read_tables(spark, data_dir, "referrals", "app_events", "purchases")
    old_snapshot = marts.build_current_referral_fact(
        *[filter_by_ingestion_time(df, before=old_as_of) for df in tables]
    )
    return health.compare_tables(
        old_snapshot, marts.build_current_referral_fact(*tables), "referral_id"
    ).selectExpr(
        "referral_id",
        "change",
        "changed_columns",
        "old.eligible_referral AS was_eligible",
        "new.eligible_referral AS is_eligible",
    )
