"""Incrementally load fact and dimension tables, writing only what each load changes.

Every function takes the table's path and returns the table. Loads are idempotent and atomic:
an applied load is skipped and an interrupted one commits nothing, so any call is safe to retry.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import in_date_range
from tallyhouse.operators import engagement, landing, marts
from tallyhouse.operators.deliveries import (
    filter_by_ingestion_time,
    get_latest_by_key,
    get_latest_records,
    get_latest_matching_records,
)
from tallyhouse.operators.health import ACTIVITY_TIME_COLUMNS
from tallyhouse.operators.history import compute_scd2_changes
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.partitioned import PartitionedTable, IdRangeTable
from tallyhouse.sources.schemas import INGESTED_AT, INGESTED_ON, SOURCES
from tallyhouse.sources.tables import Scratch

LOOKBACK_DAYS = 7
PRODUCT_ATTRIBUTES = ("name", "category", "price", "points_per_dollar")
SCHOOL_ATTRIBUTES = ("name", "address", "city", "state", "zip_code")
SCHOOL_DAY_INPUTS = ("purchased_at", "user_id", "price_paid", "points_earned")


def merge_purchase_load(
    path: str, load_id: str, purchases: DataFrame, users: DataFrame, products: DataFrame
) -> PartitionedTable:
    """Upsert a load into the purchase fact table, which has one row per purchase and is partitioned by date.

    Rows are versioned by ``_ingested_at``, so the latest record is kept even if loads arrive out of order.
    """
    fact = PartitionedTable(purchases.sparkSession, path, "purchase_date")
    if not fact.has_applied(load_id):
        with Scratch(purchases.sparkSession) as scratch:
            latest = scratch.keep(get_latest_records(purchases, "purchase_id"))
            updates = marts.fct_purchase(latest, users, products, INGESTED_AT)
            fact.upsert(load_id, updates, key=["purchase_id"], version=INGESTED_AT)
    return fact


def refresh_user_days(
    path: str, run_date: date, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> PartitionedTable:
    """Run the daily refresh of the per-user engagement fact table; see ``refresh_days``."""
    columns = ["event_id", "event_at", "user_id", "event_type"]
    return refresh_days(
        path, run_date, events, columns, engagement.user_days, lookback_days
    )


def refresh_school_days(
    path: str,
    run_date: date,
    purchases: DataFrame,
    users: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> PartitionedTable:
    """Run the daily refresh of the per-school fundraising fact table; see ``refresh_days``."""
    aggregate = partial(engagement.school_days, users=users)
    return refresh_days(
        path,
        run_date,
        purchases,
        ["purchase_id", *SCHOOL_DAY_INPUTS],
        aggregate,
        lookback_days,
    )


def refresh_days(
    path: str,
    run_date: date,
    records: DataFrame,
    columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    lookback_days: int,
) -> PartitionedTable:
    """Run the daily refresh of a fact table that aggregates the latest records by its partition date ``d``.

    ``columns`` lists the key, the event time, and then any other columns that ``aggregate`` needs.

    The first run builds every partition. Later runs overwrite only those from ``lookback_days`` before
    ``run_date`` onward, which captures most late-arriving data. If the previous run is older than the
    lookback window, the refresh starts from that run's date instead, so that no date is skipped.

    Incremental runs read only records ingested in that window, since ingestion normally follows event time.
    The few records that are future-dated due to clock skew are carried between runs in a small side table.
    """
    spark = records.sparkSession
    load_id = run_date.isoformat()
    key, time_col, *_ = columns
    fact = PartitionedTable(spark, path, "d")
    future_dated = PartitionedTable(
        spark, f"{path}/ahead", "century", f"year({time_col}) div 100"
    )
    if future_dated.has_applied(load_id):
        return fact
    start_date = None
    if future_dated.exists:
        if load_id < future_dated.loads[-1]:
            raise ValueError(
                f"the run of {load_id} cannot follow that of {future_dated.loads[-1]}"
            )
        start_date = min(
            run_date - timedelta(days=lookback_days),
            date.fromisoformat(future_dated.loads[-1]),
        )
        records = union_all(
            [
                filter_by_ingestion_time(records, since=start_date),
                filter_by_ingestion_time(future_dated.read(), before=start_date),
            ]
        )
    with Scratch(spark) as scratch:
        latest = get_latest_records(records.select(*columns, INGESTED_AT), key)
        in_window = scratch.keep(latest.filter(in_date_range(time_col, start_date)))
        fact.replace_dates(
            load_id,
            aggregate(in_window).withColumn("built_on", F.lit(run_date)),
            start_date or date.min,
        )
        future_dated.replace_all(
            load_id, in_window.filter(F.to_date(time_col) > F.to_date(INGESTED_AT))
        )
    return fact


def build_school_days(
    path: str, load_id: str, purchases: DataFrame, users: DataFrame
) -> PartitionedTable:
    """Run a full refresh of the per-school fundraising fact table, which is partitioned by date."""
    fact = PartitionedTable(purchases.sparkSession, path, "d")
    latest = get_latest_records(purchases, "purchase_id", *SCHOOL_DAY_INPUTS)
    fact.replace_all(
        load_id,
        engagement.school_days(latest, users).withColumn("is_backfilled", F.lit(False)),
    )
    return fact


def backfill_school_days(
    path: str, purchases: DataFrame, users: DataFrame, start_date: date, end_date: date
) -> PartitionedTable:
    """Backfill an inclusive date range of the per-school fact table after late or corrected purchases.

    Any record may move a purchase into or out of the range, so this requires one full scan.
    """
    fact = PartitionedTable(purchases.sparkSession, path, "d")
    latest = get_latest_matching_records(
        purchases,
        "purchase_id",
        in_date_range("purchased_at", start_date, end_date),
        SCHOOL_DAY_INPUTS,
    )
    backfilled = engagement.school_days(latest, users).withColumn(
        "is_backfilled", F.lit(True)
    )
    fact.replace_dates(None, backfilled, start_date, end_date)
    return fact


def append_raw_load(
    folder: str, source: str, run_id: str, df: DataFrame
) -> PartitionedTable:
    """Append a load as received to the append-only raw table ``<folder>/<source>``.

    Each load is partitioned by event date ``d``, so ``read_dates``, ``read_loads`` and the
    daily refreshes read only the files they need.
    """
    table = PartitionedTable(df.sparkSession, f"{folder}/{source}", "d")
    date_columns = {
        INGESTED_ON: F.to_date(INGESTED_AT),
        "d": F.to_date(ACTIVITY_TIME_COLUMNS[source]),
    }
    table.append(run_id, df.withColumns({"run_id": F.lit(run_id), **date_columns}))
    return table


def merge_extracts(
    path: str,
    extracts: DataFrame,
    key: str = "product_id",
    attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
) -> PartitionedTable:
    """Merge full extracts into an SCD Type 2 dimension. Extracts must arrive in chronological order."""
    history = IdRangeTable(extracts.sparkSession, path, key)
    with Scratch(extracts.sparkSession) as scratch:
        changes = compute_scd2_changes(
            extracts,
            key,
            attributes,
            history.read() if history.exists else None,
            scratch.keep,
        )
        history.upsert(None, changes, key=[key, "version_no"])
    return history


def init_purchases_table(folder: str, purchases: DataFrame) -> PartitionedTable:
    """Initialize the merge target for landing files with the latest record of each purchase."""
    table = IdRangeTable(purchases.sparkSession, f"{folder}/purchases", "purchase_id")
    latest = get_latest_records(purchases, *SOURCES["purchases"].names)
    table.append("start", latest.withColumn("merge_action", F.lit("kept")))
    return table


def merge_landed_purchases(
    folder: str, load_id: str, lines: DataFrame
) -> PartitionedTable:
    """Upsert the latest valid line for each purchase, replacing the whole row, and quarantine invalid lines.

    ``merge_action`` records whether the row was 'inserted' or 'updated' by its last merge.
    """
    spark = lines.sparkSession
    table = IdRangeTable(spark, f"{folder}/purchases", "purchase_id")
    if table.has_applied(load_id):
        return table
    with Scratch(spark) as scratch:
        validated = scratch.keep(landing.validate_lines(lines, "purchases"))
        rejected = landing.get_rejected_lines(validated).withColumn(
            "landed_on", F.to_date("landed_at")
        )
        PartitionedTable(spark, f"{folder}/quarantine", "landed_on").upsert(
            load_id, rejected, ["file_name", "line_no"]
        )

        accepted = landing.get_accepted_lines(validated)
        existing_keys = table.read_beside(accepted).select(
            "purchase_id", F.lit("updated").alias("merge_action")
        )
        changes = (
            get_latest_by_key(
                accepted, "purchase_id", F.struct("landed_at", "file_name", "line_no")
            )
            .join(existing_keys, "purchase_id", "left")
            .selectExpr(
                *SOURCES["purchases"].names,
                "coalesce(merge_action, 'inserted') AS merge_action",
            )
        )
        table.upsert(load_id, changes, key=["purchase_id"])
    return table
