"""Product analytics queries: app usage, funnel drop-off and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import engagement, journeys
from tallyhouse.operators.deliveries import get_latest_records
from tallyhouse.sources.tables import Scratch, read_table, read_tables, store


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, schools, purchase rows and referral rows as headline dashboard KPIs."""
    return engagement.overview_kpis(
        *read_tables(spark, data_dir, "app_users", "schools", "purchases", "referrals")
    )


def fundraising_rollup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write fundraising totals and subtotals by state, city, school, month and category for dashboards."""
    purchases, *dimensions = read_tables(
        spark, data_dir, "purchases", "app_users", "schools", "products"
    )
    columns = ["user_id", "product_id", "purchased_at", "price_paid", "points_earned"]
    with Scratch(spark) as scratch:
        latest_purchases = scratch.keep(
            get_latest_records(purchases, "purchase_id", *columns).select(columns)
        )
        return store(engagement.fundraising_rollup(latest_purchases, *dimensions), out)


def top_schools_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` schools by user spend, which drives their fundraising."""
    return engagement.top_schools_by_spend(
        *read_tables(spark, data_dir, "purchases", "app_users"), k
    )


def event_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event timestamps."""
    return engagement.event_time_bounds(read_table(spark, data_dir, "app_events"))


def engagement_funnel(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row of event counts for the funnel steps from app open to scan completion."""
    return engagement.engagement_funnel(
        read_table(spark, data_dir, "app_events"), start, end
    )


def daily_activity(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count app opens, started scans and completed scans per date, to chart usage over time."""
    return engagement.daily_activity(
        read_table(spark, data_dir, "app_events"), start, end
    )


def funnel_conversion_rates(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute daily open-to-scan and scan-to-completion conversion rates."""
    return engagement.with_funnel_conversion_rates(
        daily_activity(spark, data_dir, start, end)
    )


def engagement_by_user_type(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compare purchase frequency and spend across parents, teachers and supporters.

    ``start`` and ``end`` default to the date range of the event log.
    """
    purchases, users, events = read_tables(
        spark, data_dir, "purchases", "app_users", "app_events"
    )
    bounds = engagement.event_time_bounds(events)
    min_date, max_date = (
        bounds.select(F.to_date(column)).scalar() for column in bounds.columns
    )
    return engagement.engagement_by_user_type(
        purchases, users, start or min_date, end or max_date
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 30-day active users per date from app opens.

    Cardinality sketches need only one pass over the log and have a standard error below 1%.
    """
    return engagement.active_users_approx(read_table(spark, data_dir, "app_events"))


def onboarding_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered onboarding and scan funnels to find the step with the highest drop-off."""
    return journeys.compute_ordered_funnels(read_table(spark, data_dir, "app_events"))


def scan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of scans completed within 30 minutes of starting, per date.

    A falling completion rate is the first sign of a broken scanner.
    """
    return journeys.summarize_scan_attempts(read_table(spark, data_dir, "app_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each signup-week cohort, based on app opens."""
    return journeys.retention_cohorts(
        *read_tables(spark, data_dir, "app_users", "app_events")
    )


def time_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hours to a new user's first purchase or school link, by signup month and channel.

    The median and the 90th percentile are exact.
    """
    return journeys.time_to_value(
        *read_tables(spark, data_dir, "app_users", "purchases", "app_events")
    )


def feature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fifth-week retention between each feature's first-week adopters and all other users.

    A high lift suggests a feature is worth surfacing early, but does not prove causation.
    """
    return journeys.feature_retention(
        *read_tables(spark, data_dir, "app_users", "app_events")
    )
