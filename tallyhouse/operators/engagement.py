"""Overview KPIs and app engagement metrics. Date ranges are inclusive calendar dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import MICROS_PER_DOLLAR, micros, sum_dollars
from tallyhouse.functions.rules import is_event
from tallyhouse.functions.times import month_start, in_date_range
from tallyhouse.operators.joins import lookup_join, combine_aggregates
from tallyhouse.operators.ordering import top_k

# Engagement funnel steps, mapping each metric name to the event type it counts.
FUNNEL_STEPS = {
    "app_opens": program.APP_OPEN,
    "incentive_views": program.INCENTIVE_VIEWED,
    "scan_started": program.SCAN_STARTED,
    "scan_completed": program.SCAN_COMPLETED,
}

# Funnel steps included in the daily activity report.
DAILY_STEPS = ("app_opens", "scan_started", "scan_completed")

# Lookback window in days for each active-user metric.
ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def count_funnel_steps(*steps: str) -> list[Column]:
    """Build an event count aggregate for each given funnel step."""
    return [F.count_if(is_event(FUNNEL_STEPS[step])).alias(step) for step in steps]


def overview_kpis(
    users: DataFrame, schools: DataFrame, purchases: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return one row with the number of users, schools, purchases and referrals."""
    tables = {
        "users": users,
        "schools": schools,
        "purchases": purchases,
        "referrals": referrals,
    }
    return combine_aggregates(
        *[df.agg(F.count("*").alias(name)) for name, df in tables.items()]
    )


def _aggregate_spend_by_buyer(purchases: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per buyer so that high-volume buyers do not skew joins."""
    return purchases.groupBy("user_id").agg(
        sum_dollars("price_paid").alias("spend"),
        F.sum("points_earned").alias("points"),
        F.count("*").alias("purchases"),
    )


def top_schools_by_spend(
    purchases: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` schools by spend. Buyers without a known school are ranked as one null school."""
    school_totals = (
        _aggregate_spend_by_buyer(purchases)
        .join(users.select("user_id", "school_id"), "user_id", "left")
        .groupBy("school_id")
        .agg(
            sum_dollars("spend").alias("total_spend"),
            F.sum("points").alias("total_points"),
            F.sum("purchases").alias("purchases"),
        )
    )
    return top_k(school_totals, k, by=[F.round("total_spend", 2)], key=["school_id"])


def _time_bounds() -> list[Column]:
    return [F.min("event_at").alias("min_dt"), F.max("event_at").alias("max_dt")]


def event_time_bounds(events: DataFrame) -> DataFrame:
    """Return the earliest and latest event times, which set the default date range for engagement reports."""
    return events.agg(*_time_bounds())


def with_funnel_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Add the two funnel conversion rates to step counts. Denominators are at least 1; a rate may exceed 1."""
    return funnel.withColumns(
        {
            "open_to_scan_rate": F.col("scan_started")
            / F.greatest("app_opens", F.lit(1)),
            "scan_completion_rate": F.col("scan_completed")
            / F.greatest("scan_started", F.lit(1)),
        }
    )


def engagement_funnel(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row with event counts per funnel step and conversion rates. Event order is ignored."""
    filtered_events = events.filter(in_date_range("event_at", start, end))
    return with_funnel_conversion_rates(
        filtered_events.agg(*_time_bounds(), *count_funnel_steps(*FUNNEL_STEPS))
    )


def daily_activity(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count app opens and scans for each date that has an event of any type."""
    return (
        events.filter(in_date_range("event_at", start, end))
        .groupBy(F.to_date("event_at").alias("d"))
        .agg(*count_funnel_steps(*DAILY_STEPS))
        .orderBy("d")
    )


def engagement_by_user_type(
    purchases: DataFrame, users: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Aggregate known buyers' purchases and spend in a date range by user type, ordered by descending spend."""
    return (
        _aggregate_spend_by_buyer(
            purchases.filter(F.to_date("purchased_at").between(start, end))
        )
        .join(users.select("user_id", "user_type"), "user_id")
        .groupBy("user_type")
        .agg(F.sum("purchases").alias("purchases"), sum_dollars("spend").alias("spend"))
        .orderBy(F.desc("spend"), "user_type")
    )


def user_days(events: DataFrame) -> DataFrame:
    """Count events by user and date, in total and per funnel step."""
    return (
        events.filter("user_id IS NOT NULL AND event_at IS NOT NULL")
        .groupBy("user_id", F.to_date("event_at").alias("d"))
        .agg(F.count("*").alias("events"), *count_funnel_steps(*FUNNEL_STEPS))
    )


def school_days(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers, spend and points by school and date."""
    daily_buyer_totals = (
        purchases.filter(F.col("purchased_at").isNotNull())
        .groupBy("user_id", F.to_date("purchased_at").alias("d"))
        .agg(
            F.count("*").alias("purchases"),
            sum_dollars("price_paid").alias("spend"),
            F.sum("points_earned").alias("points"),
        )
    )
    return (
        daily_buyer_totals.join(users.select("user_id", "school_id"), "user_id", "left")
        .groupBy("school_id", "d")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("user_id").alias("buyers"),
            sum_dollars("spend").alias("spend"),
            F.sum("points").alias("points"),
        )
    )


def fundraising_rollup(
    purchases: DataFrame, users: DataFrame, schools: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up purchases, distinct buyers, spend and points at four geo levels, with and without month and category.

    Each buyer has one school, so distinct buyer counts are additive across schools, cities and states. Only month
    and category are therefore expanded per buyer (four grouping sets instead of sixteen), with no COUNT DISTINCT.
    """
    flags = ["by_month", "by_category"]
    dims = ["month_start", "product_category"]
    geo_dims = ["state", "city", "school_id"]
    sums = [F.sum(name).alias(name) for name in ("purchases", "micros", "points")]
    buyer_totals = (
        lookup_join(
            purchases,
            products.selectExpr("product_id", "category AS product_category"),
            "product_id",
        )
        .groupBy(
            "user_id",
            month_start("purchased_at").alias("month_start"),
            "product_category",
        )
        .agg(F.count("*"), F.sum(micros("price_paid")), F.sum("points_earned"))
        .toDF(
            "user_id",
            "month_start",
            "product_category",
            "purchases",
            "micros",
            "points",
        )
        .groupingSets(
            [["user_id", *subset] for subset in ([], dims[:1], dims[1:], dims)],
            "user_id",
            *dims
        )
        .agg(
            *[
                (F.grouping(column) == 0).alias(flag)
                for flag, column in zip(flags, dims)
            ],
            *sums
        )
    )
    geo_level = F.element_at(
        F.lit(["school", "city", "state", "all"]),
        sum(map(F.grouping, geo_dims), F.lit(1)),
    )
    return (
        buyer_totals.join(users.select("user_id", "school_id"), "user_id", "left")
        .groupBy("school_id", *flags, *dims)
        .agg(F.count("user_id").alias("buyers"), *sums)
        .join(schools.select(*geo_dims), "school_id", "left")
        .groupingSets(
            [[*flags, *dims, *geo_dims[:depth]] for depth in range(len(geo_dims) + 1)],
            *flags,
            *dims,
            *geo_dims
        )
        .agg(geo_level.alias("geo_level"), F.sum("buyers").alias("buyers"), *sums)
        .withColumn("spend", F.col("micros") / MICROS_PER_DOLLAR)
        .select(
            "geo_level",
            *flags,
            *geo_dims,
            *dims,
            "purchases",
            "buyers",
            "spend",
            "points"
        )
    )


def active_users_approx(events: DataFrame) -> DataFrame:
    """Estimate distinct users who opened the app in the 1, 7 and 30 days ending on each active date.

    Events are reduced to one HyperLogLog sketch per date in a single pass; only sketches are shuffled and merged.
    """
    daily_sketches = (
        events.filter(is_event(program.APP_OPEN))
        .filter("user_id IS NOT NULL AND event_at IS NOT NULL")
        .groupBy(F.to_date("event_at").alias("active_on"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(name)
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    ]
    return (
        daily_sketches.withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOW_DAYS.values()) - 1))
            ),
        )
        .groupBy(F.date_add("active_on", "age").alias("d"))
        .agg(*estimates, F.min("age").alias("days_since_activity"))
        .filter("days_since_activity = 0")
        .select("d", *ACTIVITY_WINDOW_DAYS)
    )
