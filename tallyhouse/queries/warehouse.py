"""Queries that load sources, build the star schema and read snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import drift
from tallyhouse.operators.checks import build_standard_checks
from tallyhouse.plans import loading
from tallyhouse.plans.records import RunRecords
from tallyhouse.plans.release import CleanedRun, LandingRun, compare_runs
from tallyhouse.plans.run import RunFailed
from tallyhouse.plans.star_schema import STAGING, StarSchema, StoredStarSchema
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.run_files import read_run_artifacts
from tallyhouse.sources.tables import (
    Scratch,
    new_folder_path,
    read_sources,
    read_table,
    store,
)

MONTHLY_SPEND_IN_STATE = """
    SELECT trunc(purchase_date, 'month') AS month_start,
           product_category,
           count(*) AS purchases,
           count(DISTINCT user_id) AS buyers,
           sum(price_paid) AS spend
    FROM fct_purchase JOIN dim_school USING (school_id)
    WHERE state = :state AND purchase_date BETWEEN :start AND :end
    GROUP BY month_start, product_category
"""


def raw_csv_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    loaded_at: datetime = datetime(2024, 7, 2, 6),
) -> DataFrame:
    """Export the six sources as CSV, load them as raw tables, and profile each stored table.

    Row, null and character counts reveal any data loss or corruption in the CSV round trip.
    """
    with Scratch(spark) as export_dir:
        loading.export_sources(
            spark, read_sources(spark, data_dir), export_dir.path, gzip=True
        )
        sources = loading.read_exports(spark, export_dir.path)
        return loading.profile_raw(
            loading.ingest_raw(
                spark, sources, out or new_folder_path(spark, "raw"), loaded_at
            )
        )


def stg_events_from_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the event log as CSV and reload it into a typed table.

    Event metadata is JSON with embedded quotes, commas and newlines, which makes it the hardest source to
    round-trip through CSV.
    """
    with Scratch(spark) as export_dir:
        loading.export_sources(
            spark,
            read_sources(spark, data_dir, ["app_events"]),
            export_dir.path,
            gzip=True,
        )
        return store(loading.read_export(spark, export_dir.path, "app_events"), out)


def _build_star_schema(
    spark: SparkSession, data_dir: str, marts_dir: str
) -> StoredStarSchema:
    star_schema = StoredStarSchema(spark, data_dir, marts_dir)
    star_schema.create_views(STAGING)
    star_schema.build_marts()
    return star_schema


def star_schema_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the staging views, materialize the six marts, and return row counts for all 18 relations.

    This does not run data quality checks or publish; the batch run in ``plans.run`` does both.
    """
    return _build_star_schema(
        spark, data_dir, out or new_folder_path(spark, "marts")
    ).sizes()


def schema_snapshot_capture(
    spark: SparkSession, data_dir: str, out: str | None = None, run_id: str = "r1"
) -> DataFrame:
    """Build the star schema, snapshot every relation's schema under a run id, and return the recorded columns.

    Two snapshots can later be compared to detect schema drift between runs.
    """
    warehouse = Warehouse(spark, out or new_folder_path(spark, "warehouse"))
    star_schema = _build_star_schema(spark, data_dir, warehouse.draft(run_id).marts_dir)
    RunRecords(spark, warehouse.records_dir, run_id).write_schemas(star_schema)
    return drift.build_schema_history(
        read_run_artifacts(spark, warehouse.records_dir).filter(
            F.col("run_id") == run_id
        )
    )


def landing_to_release(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    window_end: datetime = datetime(2024, 7, 4, 23, 59, 59),
) -> DataFrame:
    """Build a snapshot of the cleaned tables, patch it with the landing data, and count the changes.

    Each of the two runs is published only if it passes its checks; ``current_run`` identifies the current one.
    """
    warehouse = Warehouse(spark, out or new_folder_path(spark, "warehouse"))
    landing_df = read_table(spark, data_dir, "landing_lines")
    for run in (
        CleanedRun(warehouse, "r1", lambda: read_sources(spark, data_dir)),
        LandingRun(
            warehouse,
            "r2",
            landing_df,
            base_run="r1",
            checks=build_standard_checks(end=window_end),
        ),
    ):
        try:
            run.execute()
        except RunFailed as exc:
            # Check failures belong in the report, so only re-raise errors from inside a step.
            if exc.__cause__:
                raise
    return compare_runs(warehouse, "r1", "r2")


def snapshot_sql(
    spark: SparkSession,
    data_dir: str,
    state: str = "CA",
    start: date = date(2024, 3, 1),
    end: date = date(2024, 5, 31),
) -> DataFrame:
    """Publish a snapshot of schools and purchases, then query it with SQL for a state's monthly spend."""
    warehouse = Warehouse(spark, new_folder_path(spark, "warehouse"))
    warehouse.publish_marts(
        "spend", StarSchema(spark, data_dir).only(["dim_school", "fct_purchase"])
    )
    return warehouse.sql(
        MONTHLY_SPEND_IN_STATE, {"state": state, "start": start, "end": end}
    )
