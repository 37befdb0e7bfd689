"""User journey analytics: ordered funnels, scan attempts, activation and retention."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions import times
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.functions.rules import is_event
from tallyhouse.operators.deliveries import get_latest_matching_records
from tallyhouse.operators.joins import lookup_join, combine_aggregates, union_all
from tallyhouse.operators.ordering import compute_exact_quantiles, with_adjacent_value
from tallyhouse.sources.tables import Scratch, literal_table, store


class Funnel(NamedTuple):
    """An ordered sequence of event types, optionally restricted to events linked to a referral."""

    name: str
    steps: Sequence[str]
    referred_only: bool = False

    def is_step(self, step_no: int) -> Column:
        """Return whether an event matches the given step (1-based)."""
        matches_type = is_event(self.steps[step_no - 1])
        return (
            matches_type & F.isnotnull("referral_id")
            if self.referred_only
            else matches_type
        )


FUNNELS = (
    Funnel(
        "onboarding",
        (program.INSTALL, program.ONBOARDING_COMPLETE, program.SCHOOL_LINKED),
        referred_only=True,
    ),
    Funnel(
        "scanning",
        (
            program.INSTALL,
            program.APP_OPEN,
            program.SCAN_STARTED,
            program.SCAN_COMPLETED,
        ),
    ),
)
FEATURES = (
    program.INCENTIVE_VIEWED,
    program.SCAN_COMPLETED,
    program.INVITE_SENT,
    program.SCHOOL_LINKED,
)

# Length of the time slices used to pair a user's scan events, as a multiple of the timeout.
TIMEOUTS_PER_SLICE = 4


def compute_ordered_funnels(
    events: DataFrame, funnels: Sequence[Funnel] = FUNNELS
) -> DataFrame:
    """Count the users who reach each funnel step in order, with the drop-off rate from the previous step.

    A user reaches a step at their earliest matching event at or after reaching the previous step.
    All funnels are evaluated together with one lookup join and min aggregate per step, which avoids collecting
    or sorting a user's events. The event log is read once into a narrow table partitioned by event type.
    """
    step_events = events.filter(
        is_event(*{step for funnel in funnels for step in funnel.steps})
    )
    valid_events = step_events.dropna(subset=["user_id", "event_at"]).select(
        "user_id", "event_at", "referral_id", "event_type"
    )
    with Scratch(events.sparkSession) as scratch:
        return store(
            _compute_funnel_steps(scratch.keep(valid_events, "event_type"), funnels)
        )


def _compute_funnel_steps(events: DataFrame, funnels: Sequence[Funnel]) -> DataFrame:
    join_keys = ["funnel_no", "user_id"]
    reached, step_counts = None, []
    for step_no in range(1, max(len(funnel.steps) for funnel in funnels) + 1):
        conditions = {
            n: funnel.is_step(step_no)
            for n, funnel in enumerate(funnels)
            if step_no <= len(funnel.steps)
        }
        candidates = (
            events.filter(reduce(or_, conditions.values()))
            .withColumn(
                "funnel_no",
                F.explode(
                    F.array(
                        *[F.when(condition, n) for n, condition in conditions.items()]
                    )
                ),
            )
            .filter("funnel_no IS NOT NULL")
            .select(*join_keys, "event_at")
        )
        if reached is not None:
            candidates = lookup_join(candidates, reached, join_keys, "inner").filter(
                "event_at >= reached_at"
            )
        reached = candidates.groupBy(join_keys).agg(
            F.min("event_at").alias("reached_at")
        )
        # Count ``reached_at`` rather than rows so the count can share a shuffle with the next step.
        user_count = F.count("reached_at").alias("users")
        step_counts.append(
            reached.groupBy("funnel_no").agg(
                F.lit(step_no).alias("step_no"), user_count
            )
        )

    steps = literal_table(
        events.sparkSession,
        [
            (n, funnel.name, *step)
            for n, funnel in enumerate(funnels)
            for step in enumerate(funnel.steps, 1)
        ],
        "funnel_no int, funnel string, step_no int, event_type string",
    )
    previous_count = F.lag("users").over(
        Window.partitionBy("funnel").orderBy("step_no")
    )
    return (
        combine_aggregates(steps, *step_counts, by=["funnel_no", "step_no"])
        .select(
            "funnel", "step_no", "event_type", coalesce_zero("users").alias("users")
        )
        .withColumn(
            "drop_rate", F.try_divide(previous_count - F.col("users"), previous_count)
        )
    )


def summarize_scan_attempts(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute daily scan attempts, completions, completion rate and average duration.

    An attempt is completed if the user's next scan event is a completion within ``timeout``.
    Events are partitioned by user and time slice to avoid skew, because a single kiosk account can
    produce much of the log. Each slice overlaps the next by ``timeout``.
    """
    is_scan = (
        is_event(program.SCAN_STARTED, program.SCAN_COMPLETED)
        & F.col("user_id").isNotNull()
        & F.col("event_at").isNotNull()
    )
    flagged_events = events.withColumn("is_start", is_event(program.SCAN_STARTED))
    scans = get_latest_matching_records(
        flagged_events, "event_id", is_scan, ["user_id", "event_at", "is_start"]
    )

    timeout_seconds = timeout.total_seconds()
    epoch_seconds = (F.col("event_at") - times.timestamp(times.EPOCH)).cast("bigint")
    event_slice = F.floor(epoch_seconds / (timeout_seconds * TIMEOUTS_PER_SLICE))
    # ``epoch_seconds`` truncates fractional seconds, so extend the overlap by one second.
    first_slice = F.floor(
        (epoch_seconds - timeout_seconds - 1) / (timeout_seconds * TIMEOUTS_PER_SLICE)
    )
    slices = F.explode(F.sequence(first_slice, event_slice))
    paired = with_adjacent_value(
        scans.withColumn("slice", slices),
        "completed_at",
        F.when(~F.col("is_start"), F.col("event_at")),
        step=1,
        by=["user_id", "slice"],
        order=["event_at", "event_id"],
        probe=events.filter(is_scan).withColumn("slice", event_slice),
    )
    duration = times.seconds_between("event_at", "completed_at")
    return (
        paired.filter(F.col("is_start") & (F.col("slice") == event_slice))
        .select(
            F.to_date("event_at").alias("d"),
            F.when(duration <= timeout_seconds, duration).alias("seconds"),
        )
        .groupBy("d")
        .agg(
            F.count("*").alias("attempts"),
            F.count("seconds").alias("completed"),
            (F.count("seconds") / F.count("*")).alias("completion_rate"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )


def retention_cohorts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute app-open retention by signup week and weeks since signup. Weeks start on Monday."""
    cohorts = users.filter(F.col("created_at").isNotNull()).select(
        "user_id", times.week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = (
        events.filter(is_event(program.APP_OPEN))
        .select("user_id", times.week_start("event_at").alias("week"))
        .distinct()
    )
    return (
        active_weeks.join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_offset", "cohort_size", "active_users")
        .withColumn("retention_rate", F.col("active_users") / F.col("cohort_size"))
    )


def time_to_value(
    users: DataFrame, purchases: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize hours from signup to first purchase or school link, by signup month and marketing channel."""
    group_cols = ["cohort_month", "marketing_channel"]
    accounts = users.filter(F.col("created_at").isNotNull())
    actions = purchases.selectExpr("user_id", "purchased_at AS acted_at").unionByName(
        events.filter(is_event(program.SCHOOL_LINKED)).selectExpr(
            "user_id", "event_at AS acted_at"
        )
    )
    first_actions = (
        lookup_join(
            actions, accounts.select("user_id", "created_at"), "user_id", "inner"
        )
        .filter("acted_at >= created_at")
        .groupBy("user_id")
        .agg(F.min("acted_at").alias("acted_at"))
    )
    # Materialize one narrow row per user, since both the totals and the quantiles read this table.
    activation_hours = store(
        accounts.join(first_actions, "user_id", "left").select(
            times.month_start("created_at").alias("cohort_month"),
            "marketing_channel",
            times.hours_between("created_at", "acted_at").alias("hours"),
        )
    )
    totals = activation_hours.groupBy(*group_cols).agg(
        F.count("*").alias("users"),
        F.count("hours").alias("activated_users"),
        F.avg("hours").alias("avg_hours"),
    )
    quantiles = compute_exact_quantiles(
        activation_hours,
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        by=group_cols,
        block_width=1.0,
    )
    return combine_aggregates(totals, quantiles, by=group_cols)


def feature_retention(
    users: DataFrame,
    events: DataFrame,
    features: Sequence[str] = FEATURES,
    adoption_days: int = 7,
    retention_days: tuple[int, int] = (28, 35),
    period: tuple[datetime, datetime] = (program.WINDOW_START, program.PERIOD_CLOSE),
) -> DataFrame:
    """Compare retention of users who adopted each feature within ``adoption_days`` with those who did not.

    A user is retained if they open the app in the ``retention_days`` window after signup. Only users whose
    full observation window lies in ``period`` are included. All intervals are half-open: [start, end).
    """
    eligible_users = users.filter(
        (F.col("created_at") >= times.timestamp(period[0]))
        & (
            F.col("created_at")
            < times.timestamp(period[1] - timedelta(days=retention_days[1]))
        )
    ).select("user_id", "created_at")

    def has_event_between(event_type: str, start_day: int, end_day: int) -> Column:
        account_age = F.col("event_at") - F.col("created_at")
        in_window = (account_age >= F.lit(timedelta(days=start_day))) & (
            account_age < F.lit(timedelta(days=end_day))
        )
        return F.count_if(is_event(event_type) & in_window) > 0

    relevant_events = events.filter(is_event(program.APP_OPEN, *features)).select(
        "user_id", "event_type", "event_at"
    )
    adoptions = [
        F.struct(
            F.lit(feature).alias("feature"),
            has_event_between(feature, 0, adoption_days).alias("adopted"),
        )
        for feature in features
    ]
    # Union the eligible users with their events so that users with no events are still counted.
    per_user = (
        union_all(
            [
                lookup_join(relevant_events, eligible_users, "user_id", "inner"),
                eligible_users,
            ]
        )
        .groupBy("user_id")
        .agg(
            has_event_between(program.APP_OPEN, *retention_days).alias("retained"),
            F.array(*adoptions).alias("adoptions"),
        )
        .select(F.col("retained").cast("int"), F.inline("adoptions"))
    )
    all_features = literal_table(users.sparkSession, zip(features), "feature string")
    return (
        union_all([per_user, all_features])
        .groupBy("feature")
        .agg(
            F.count("adopted").alias("users"),
            F.count_if("adopted").alias("adopters"),
            F.avg(F.when(F.col("adopted"), F.col("retained"))).alias(
                "adopter_retention"
            ),
            F.avg(F.when(~F.col("adopted"), F.col("retained"))).alias(
                "other_retention"
            ),
        )
        .withColumn("lift", F.try_divide("adopter_retention", "other_retention"))
    )
