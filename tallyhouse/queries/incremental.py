"""Jobs that update incremental tables from a data directory, one load at a time.

Each load covers an ingestion-time range. Rerunning with the same ``out`` skips loads already applied.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp
from tallyhouse.operators import health
from tallyhouse.operators.deliveries import filter_by_ingestion_time
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import incremental
from tallyhouse.plans.referral_fact import ReferralFact
from tallyhouse.plans.reward_fact import RewardFact
from tallyhouse.session import map_concurrently
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.schemas import INGESTED_AT
from tallyhouse.sources.tables import new_folder_path, read_table, read_tables

# Load schedule for the reporting period.
INITIAL_LOAD_DATE = date(2024, 6, 1)
LOAD_BOUNDARIES = (INITIAL_LOAD_DATE, date(2024, 6, 24))


def _get_max_timestamp(column: str, *tables: DataFrame) -> datetime | None:
    return union_all(df.select(column) for df in tables).agg(F.max(column)).first()[0]


def _split_into_loads(*tables: DataFrame) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield each load's ID and DataFrames. The last ID uses the max ingestion time, so newer rows form a new load."""
    for since, before in pairwise([None, *LOAD_BOUNDARIES, None]):
        load_id = f"{since or 'start'} to {before or _get_max_timestamp(INGESTED_AT, *tables)}"
        yield load_id, [filter_by_ingestion_time(df, since, before) for df in tables]


def _iter_daily_runs(
    source_df: DataFrame, first_run: date, last_run: date
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run date with the rows ingested by 00:00 on that date. The last run gets all rows."""
    for day_offset in range((last_run - first_run).days):
        run_date = first_run + timedelta(days=day_offset)
        yield run_date, source_df.filter(F.col(INGESTED_AT) <= timestamp(run_date))
    yield last_run, source_df


def raw_append_by_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each load to date-partitioned raw tables and return a profile of each date."""
    out = out or new_folder_path(spark, "raw")

    def append_and_profile(source: str) -> DataFrame:
        source_df = read_table(spark, data_dir, source)
        table = PartitionedTable(spark, f"{out}/{source}")
        # Unlike a merge, an append would duplicate rows that an earlier run wrote under a different load ID.
        watermark = (
            _get_max_timestamp(INGESTED_AT, table.read_loads(table.loads[-1:]))
            if table.exists
            else None
        )
        for load_id, (load_df,) in _split_into_loads(source_df):
            new_df = (
                load_df.filter(F.col(INGESTED_AT) > timestamp(watermark))
                if watermark
                else load_df
            )
            table = incremental.append_raw_load(out, source, load_id, new_df)
        return health.profile_by_date(table.read(), source)

    return union_all(
        map_concurrently(
            spark, append_and_profile, health.ACTIVITY_TIME_COLUMNS
        ).values()
    )


def fct_purchase_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each purchase load into a date-partitioned fact table, so corrections need no full rebuild."""
    out = out or new_folder_path(spark, "fct_purchase")
    purchases, users, products = read_tables(
        spark, data_dir, "purchases", "app_users", "products"
    )
    for load_id, (load_df,) in _split_into_loads(purchases):
        fact = incremental.merge_purchase_load(out, load_id, load_df, users, products)
    return fact.read().drop(INGESTED_AT)


def fct_referral_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the referral fact table incrementally, recomputing only the referrals affected by each load."""
    fact = ReferralFact(spark, out or new_folder_path(spark, "fct_referral"))
    for load_id, tables in _split_into_loads(
        *read_tables(spark, data_dir, "referrals", "app_events", "purchases")
    ):
        fact.apply(load_id, *tables)
    return fact.read()


def fct_rewards_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the reward ledger incrementally, quarantining rewards that arrive more than a week late."""
    fact = RewardFact(spark, out or new_folder_path(spark, "fct_rewards"))
    events = read_table(spark, data_dir, "app_events")
    for load_number, (since, before) in enumerate(
        pairwise([None, *LOAD_BOUNDARIES, None]), 1
    ):
        lookback_start = since and since - timedelta(days=incremental.LOOKBACK_DAYS)
        fact.apply(
            load_number, filter_by_ingestion_time(events, since, before), lookback_start
        )
    return fact.ledger.read()


def fct_user_day_incremental(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run: date = date(2024, 6, 30),
    last_run: date = date(2024, 7, 2),
) -> DataFrame:
    """Refresh the per-user activity fact table for each run date, using a one-week lookback window.

    Events that arrive after the window are missed; ``late_arrival_profile`` reports how many.
    """
    out = out or new_folder_path(spark, "fct_user_day")
    for run_date, events in _iter_daily_runs(
        read_table(spark, data_dir, "app_events"), first_run, last_run
    ):
        fact = incremental.refresh_user_days(out, run_date, events)
    return fact.read()


def fct_school_day_incremental(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run: date = date(2024, 6, 30),
    last_run: date = date(2024, 7, 2),
) -> DataFrame:
    """Refresh the per-school fundraising fact table for each run date, using a one-week lookback window."""
    out = out or new_folder_path(spark, "fct_school_day")
    users = read_table(spark, data_dir, "app_users")
    for run_date, purchases in _iter_daily_runs(
        read_table(spark, data_dir, "purchases"), first_run, last_run
    ):
        fact = incremental.refresh_school_days(out, run_date, purchases, users)
    return fact.read()


def fct_school_day_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date = date(2024, 5, 20),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Build the per-school daily totals, then backfill a date range to include late and corrected purchases."""
    out = out or new_folder_path(spark, "fct_school_day")
    purchases, users = read_tables(spark, data_dir, "purchases", "app_users")
    incremental.build_school_days(
        out,
        "first build",
        filter_by_ingestion_time(purchases, before=INITIAL_LOAD_DATE),
        users,
    )
    return incremental.backfill_school_days(out, purchases, users, first, last).read()


def product_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 product history from weekly catalog extracts, for point-in-time price lookups."""
    out = out or new_folder_path(spark, "product_history")
    extracts = read_table(spark, data_dir, "product_extracts")
    is_initial_load = F.col("extracted_at") < timestamp(INITIAL_LOAD_DATE)
    incremental.merge_extracts(out, extracts.filter(is_initial_load))
    return incremental.merge_extracts(out, extracts.filter(~is_initial_load)).read()


def school_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the schools export into an SCD Type 2 history, for point-in-time name and address lookups.

    Use the same ``out`` for every new export. A version is valid from the load in which it first appeared.
    """
    export = read_table(spark, data_dir, "schools").withColumnRenamed(
        INGESTED_AT, "extracted_at"
    )
    out = out or new_folder_path(spark, "school_history")
    return incremental.merge_extracts(
        out, export, "school_id", incremental.SCHOOL_ATTRIBUTES
    ).read()


def landing_purchases_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge valid lines from purchase landing files into the purchases table and quarantine the rest."""
    out = out or new_folder_path(spark, "purchases")
    purchases, lines = read_tables(spark, data_dir, "purchases", "landing_lines")
    incremental.init_purchases_table(out, purchases)
    return incremental.merge_landed_purchases(
        out, f"landed by {_get_max_timestamp('landed_at', lines)}", lines
    ).read()
