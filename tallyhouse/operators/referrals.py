"""Referral program metrics: conversion funnel, rule compliance and rewards."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import share
from tallyhouse.functions.rules import eligibility_status, is_converted, is_event
from tallyhouse.functions.times import hours_between, timestamp
from tallyhouse.operators.deliveries import (
    conversions,
    get_latest_records,
    get_latest_matching_records,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.marts import (
    fct_referral,
    fct_rewards,
    with_referral_lifecycle,
)
from tallyhouse.sources.schemas import INGESTED_AT

# Accuracy for ``percentile_approx``; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _count_by_group_desc(
    df: DataFrame, group_column: Column | str, *measures: Column
) -> DataFrame:
    counts = df.groupBy(group_column).agg(F.count("*").alias("cnt"), *measures)
    return counts.orderBy(F.desc("cnt"), counts.columns[0])


def count_referrals_by_status(referrals: DataFrame) -> DataFrame:
    """Count referrals by status. Statuses are mutually exclusive, not cumulative funnel stages."""
    return _count_by_group_desc(referrals, "status")


def referral_funnel(referral_fact: DataFrame) -> DataFrame:
    """Count referrals by status, with the fractions applied on time and eligible for a reward."""
    return _count_by_group_desc(
        referral_fact,
        "status",
        share(F.col("within_48h_window")).alias("pct_within_48h"),
        share(F.col("eligible_referral")).alias("pct_eligible"),
    )


def compliance_buckets(referral_fact: DataFrame) -> DataFrame:
    """Count converted referrals by compliance bucket: code applied on time, applied late, or missing events."""
    is_on_time = F.col("within_48h_window")
    bucket = (
        F.when(is_on_time, "within_48h")
        .when(~is_on_time, "over_48h")
        .otherwise("missing_events")
    )
    return _count_by_group_desc(
        referral_fact.filter(is_converted()), bucket.alias("bucket")
    )


def count_referrals_by_eligibility(referral_fact: DataFrame) -> DataFrame:
    """Count referrals by eligibility status, grouping ineligible ones by the first rule they fail."""
    return _count_by_group_desc(referral_fact, eligibility_status().alias("bucket"))


def conversion_by_segment(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the cumulative sent, clicked and converted funnel, overall and by four referrer dimensions."""
    stages = ("sent", "clicked", "converted")
    segments = {
        "all": F.lit("all"),
        "channel": F.col("marketing_channel"),
        "cohort": F.date_format(F.to_date("created_at"), "yyyy-MM"),
        "school": F.col("school_id").cast("string"),
        "user_type": F.col("user_type"),
    }
    latest_referrals = get_latest_records(
        referrals,
        "referral_id",
        F.col("referrer_user_id").alias("user_id"),
        F.col("status").isin(program.CLICKED, program.CONVERTED).alias("clicked"),
        is_converted().alias("converted"),
    )
    referrer_counts = latest_referrals.groupBy("user_id").agg(
        F.count("*").alias("sent"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("converted").alias("converted"),
    )
    return (
        referrer_counts.join(users, "user_id", "left")
        .select(*stages, *[segment.alias(name) for name, segment in segments.items()])
        .unpivot(list(stages), list(segments), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*[F.sum(stage).alias(stage) for stage in stages])
        .withColumn("click_rate", F.col("clicked") / F.col("sent"))
        .withColumn("conversion_rate", F.col("converted") / F.col("sent"))
    )


def build_rewards_timeline(ledger: DataFrame) -> DataFrame:
    """Count awards and redemptions per date, with running totals. Undated awards are accumulated last."""

    def build_entry(time_column: str, is_award: bool) -> Column:
        return F.struct(
            F.to_date(time_column).alias("d"), F.lit(is_award).alias("is_award")
        )

    daily_counts = (
        ledger.select(
            F.inline(
                F.array(
                    build_entry("awarded_at", True), build_entry("redeemed_at", False)
                )
            )
        )
        .filter("is_award OR d IS NOT NULL")
        .groupBy("d")
        .agg(
            F.count_if("is_award").alias("awards"),
            F.count_if(~F.col("is_award")).alias("redeems"),
        )
    )
    # An unpartitioned window is safe here: there is one row per date, regardless of ledger size.
    date_window = Window.orderBy(F.asc_nulls_last("d")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.withColumns(
        {
            "cum_awards": F.sum("awards").over(date_window),
            "cum_redeems": F.sum("redeems").over(date_window),
        }
    )


def outstanding_rewards(ledger: DataFrame) -> DataFrame:
    """Count unredeemed awards by reward type."""
    counts = _count_by_group_desc(
        ledger.filter(F.col("redeemed_at").isNull()), "reward_type"
    )
    return counts.withColumnRenamed("cnt", "outstanding_rewards")


def unearned_rewards(
    events: DataFrame, referrals: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return awards whose referral is unknown or lacks onboarding or a qualifying action, with the reason."""
    awards = get_latest_matching_records(
        events,
        "event_id",
        is_event(program.REWARD_AWARDED),
        ["referral_id", "user_id", "event_at"],
    )
    latest_referrals = get_latest_records(referrals, "referral_id", "referred_user_id")
    lifecycle_flags = with_referral_lifecycle(
        latest_referrals, events, purchases, probe=referrals
    ).select(
        "referral_id",
        F.col("onboarding_completed_at").isNotNull().alias("onboarded"),
        F.col("qualifying_action_at").isNotNull().alias("qualified"),
    )
    reason = (
        F.when(F.col("onboarded").isNull(), "unknown_referral")
        .when(~F.col("onboarded"), "missing_onboarding")
        .when(~F.col("qualified"), "missing_qualifying_action")
    )
    return (
        lookup_join(
            awards,
            lifecycle_flags,
            "referral_id",
            probe=events.filter(is_event(program.REWARD_AWARDED)),
        )
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .selectExpr(
            "event_id", "referral_id", "user_id", "event_at AS awarded_at", "reason"
        )
    )


def pending_rewards(
    referrals: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    as_of: datetime = program.PERIOD_CLOSE,
    sla_hours: float = program.AWARD_WITHIN_HOURS,
) -> DataFrame:
    """Return parties to eligible referrals whose award took, or has been pending, more than ``sla_hours``."""
    latest_referrals = get_latest_records(
        referrals, "referral_id", "referrer_user_id", "referred_user_id", "status"
    )
    expected_awards = (
        fct_referral(latest_referrals, events, purchases, probe=referrals)
        .filter("eligible_referral")
        .select(
            "referral_id",
            F.greatest("onboarding_completed_at", "qualifying_action_at").alias(
                "earned_at"
            ),
            F.col("referrer_user_id").alias("referrer"),
            F.col("referred_user_id").alias("referred"),
        )
        .unpivot(
            ["referral_id", "earned_at"], ["referrer", "referred"], "party", "user_id"
        )
    )
    first_awards = (
        events.filter(is_event(program.REWARD_AWARDED))
        .groupBy("referral_id", "user_id")
        .agg(F.min("event_at").alias("awarded_at"))
    )
    return (
        expected_awards.join(first_awards, ["referral_id", "user_id"], "left")
        .select("referral_id", "party", "user_id", "earned_at", "awarded_at")
        .withColumn(
            "hours_pending",
            hours_between("earned_at", F.coalesce("awarded_at", timestamp(as_of))),
        )
        .filter(F.col("hours_pending") > sla_hours)
    )


def latencies(referrals: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Return conversion, redemption and ingestion latencies, each as a DataFrame with an ``hours`` column."""
    intervals = {
        "conversion": (
            conversions(referrals, "sent_at", "converted_at"),
            "sent_at",
            "converted_at",
        ),
        "redemption": (fct_rewards(events), "awarded_at", "redeemed_at"),
        "ingestion": (events, "event_at", INGESTED_AT),
    }
    return {
        measure: df.select(hours_between(start, end).alias("hours"))
        for measure, (df, start, end) in intervals.items()
    }


def estimate_latency_quantiles(
    measures: Mapping[str, DataFrame], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of each measure's ``hours``, using one mergeable sketch per task."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = union_all(
        df.agg(
            F.lit(measure).alias("measure"),
            F.count("hours").alias("n"),
            F.percentile_approx("hours", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for measure, df in measures.items()
    )
    return summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    ).select("measure", "pct", "n", F.get("quantiles", "place").alias("hours"))
