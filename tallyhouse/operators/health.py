"""Informational warehouse health metrics that do not block a release."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import sum_dollars, share, total
from tallyhouse.functions.rules import is_converted
from tallyhouse.functions.times import explode_date_range, in_date_range
from tallyhouse.operators.checks import FAIL, PASS
from tallyhouse.operators.engagement import count_funnel_steps
from tallyhouse.operators.joins import combine_aggregates, union_all
from tallyhouse.sources.schemas import INGESTED_AT, id_column


class ForeignKey(NamedTuple):
    """A child table column that references the ID column of a parent table."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("app_users", "school_id", "schools"),
    ForeignKey("purchases", "product_id", "products"),
    ForeignKey("purchases", "user_id", "app_users"),
    ForeignKey("referrals", "referrer_user_id", "app_users"),
    ForeignKey("referrals", "referred_user_id", "app_users"),
    ForeignKey("app_events", "user_id", "app_users"),
    ForeignKey("app_events", "referral_id", "referrals"),
)

# Event-time column of each source that receives new rows daily.
ACTIVITY_TIME_COLUMNS = {
    "purchases": "purchased_at",
    "referrals": "sent_at",
    "app_events": "event_at",
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("cnt"))
        for name, df in tables.items()
    )


def quality_signals(
    referral_fact: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return a single row of rates and totals for sanity-checking a load."""
    referral_rates = referral_fact.agg(
        share(is_converted()).alias("referral_conversion_rate"),
        share(F.col("eligible_referral")).alias("eligible_rate"),
        share(F.col("within_48h_window")).alias("within_48h_rate"),
    )
    scan_metrics = events.agg(
        *count_funnel_steps("scan_started", "scan_completed")
    ).withColumn("scan_completion_rate", F.try_divide("scan_completed", "scan_started"))
    purchase_totals = purchases.agg(
        sum_dollars("price_paid").alias("purchase_spend"),
        F.sum("points_earned").alias("points_earned"),
    )
    return combine_aggregates(referral_rates, scan_metrics, purchase_totals)


def foreign_key_check(
    sources: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key. Nulls are not violations.

    Child rows are pre-aggregated by value, so each join has one row per key on both sides.
    """
    is_orphan = F.col("found").isNull()
    results = []
    for fk in foreign_keys:
        child_counts = (
            sources[fk.child_table].groupBy(F.col(fk.child_column).alias("id")).count()
        )
        parent_ids = (
            sources[fk.parent_table]
            .select(F.col(id_column(fk.parent_table)).alias("id"))
            .distinct()
        )
        results.append(
            child_counts.filter("id IS NOT NULL")
            .join(parent_ids.withColumn("found", F.lit(True)), "id", "left")
            .agg(
                *[F.lit(value).alias(name) for name, value in fk._asdict().items()],
                total("count").alias("checked_rows"),
                total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_values"),
            )
        )
    return union_all(results).withColumn(
        "status", F.when(F.col("orphan_rows") == 0, PASS).otherwise(FAIL)
    )


def daily_volume_anomalies(
    sources: Mapping[str, DataFrame],
    start_date: date = program.WINDOW_START.date(),
    end_date: date = program.WINDOW_END.date(),
    max_change: float = 0.5,
) -> DataFrame:
    """Count rows by source and date, flagging relative day-over-day changes larger than ``max_change``.

    Dates without rows are reported as zero, since an outage is the most important anomaly to detect.
    """
    activity_dfs = [
        sources[name]
        .filter(in_date_range(time_col, start_date, end_date))
        .select(
            F.lit(name).alias("table_name"),
            F.to_date(time_col).alias("d"),
            F.lit(1).alias("n"),
        )
        for name, time_col in ACTIVITY_TIME_COLUMNS.items()
    ]
    date_spine = (
        activity_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(ACTIVITY_TIME_COLUMNS))).alias("table_name"))
        .withColumn("d", explode_date_range(start_date, end_date))
    )
    previous_count = F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("d")
    )
    delta = F.col("row_count") - previous_count
    return (
        union_all([*activity_dfs, date_spine])
        .groupBy("table_name", "d")
        .agg(F.count("n").alias("row_count"))
        .withColumns(
            {
                "delta": delta,
                "change_ratio": F.try_divide(delta, previous_count),
                "is_anomaly": F.coalesce(
                    F.abs(delta) > previous_count * max_change, F.lit(False)
                ),
            }
        )
    )


def late_arrival_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each source's records by the calendar days between event time and first ingestion.

    ``cumulative_share`` is the fraction an incremental job captures with a lookback of that many days.
    Future-dated records (clock skew) count as on time, and records with no event time are excluded.
    """

    def compute_delays(name: str, time_col: str) -> DataFrame:
        days_late = F.datediff(
            F.to_date(F.min(INGESTED_AT)), F.to_date(F.min_by(time_col, INGESTED_AT))
        )
        per_record = (
            sources[name]
            .groupBy(id_column(name))
            .agg(days_late.alias("days"))
            .filter("days IS NOT NULL")
        )
        return per_record.select(
            F.lit(name).alias("table_name"),
            F.greatest("days", F.lit(0)).alias("days_late"),
        )

    source_window = Window.partitionBy("table_name")
    cumulative_records = F.sum("records").over(source_window.orderBy("days_late"))
    return (
        union_all(
            compute_delays(name, time_col)
            for name, time_col in ACTIVITY_TIME_COLUMNS.items()
        )
        .groupBy("table_name", "days_late")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "cumulative_share",
            cumulative_records / F.sum("records").over(source_window),
        )
    )


def profile_by_date(raw: DataFrame, source: str) -> DataFrame:
    """Return row, distinct ID and load (``run_id``) counts and the latest ingestion time for each date ``d``."""
    return raw.groupBy(F.lit(source).alias("table_name"), "d").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(id_column(source)).alias("distinct_ids"),
        F.count_distinct("run_id").alias("loads"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )


def compare_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return a null-safe, row-level diff of two versions of a table with a unique ``key``.

    ``change`` is 'added', 'removed' or 'changed', ``changed_columns`` lists the columns that differ, and
    the ``old`` and ``new`` structs hold the two versions of the row.
    """
    value_cols = [name for name in new_df.columns if name != key]
    old_row, new_row = F.col("old"), F.col("new")
    changed_cols = [
        F.when(~old_row[name].eqNullSafe(new_row[name]), name) for name in value_cols
    ]
    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.select(key, F.struct(*value_cols).alias("old"))
        .join(new_df.select(key, F.struct(*value_cols).alias("new")), key, "full")
        .filter(~old_row.eqNullSafe(new_row))
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns",
            F.when(F.col("change") == "changed", F.concat_ws(",", *changed_cols)),
        )
        .select(key, "change", "changed_columns", "old", "new")
    )


def summarize_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Summarize row counts, inserts, updates and deletes for two versions of a table with a unique ``key``."""
    old_row, new_row = F.col("old"), F.col("new")
    return (
        old_df.select(key, F.struct(*new_df.columns).alias("old"))
        .join(new_df.select(key, F.struct(*new_df.columns).alias("new")), key, "full")
        .agg(
            F.count(old_row).alias("rows_before"),
            F.count_if(old_row.isNull()).alias("inserted"),
            F.count_if(old_row != new_row).alias("updated"),
            F.count_if(new_row.isNull()).alias("deleted"),
            F.count(new_row).alias("rows_after"),
        )
    )
