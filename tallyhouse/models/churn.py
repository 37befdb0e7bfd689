"""Churn prediction for active users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import in_date_range
from tallyhouse.models.classifier import fit_classifier, with_probability
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import Scratch, store

# A user is active if they have an event in this period before a cutoff, and churned if they have none in the next.
PERIOD_DAYS = 30

# Lookback windows for counting active days before the cutoff.
LOOKBACK_DAYS = (7, 14, 30, 90)

FEATURES = (
    "days_idle",
    "log_days_idle",
    *[f"active_days_{days}" for days in LOOKBACK_DAYS],
    "purchase_days",
    "account_age",
    "user_type",
    "marketing_channel",
    "verified",
)


def get_active_days(
    events: DataFrame, purchases: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``had_event`` and ``had_purchase`` flags per user and active date in the date range."""

    def flag_activity(df: DataFrame, timestamp_column: str, flag: str) -> DataFrame:
        filtered = df.filter(
            F.isnotnull("user_id")
            & in_date_range(timestamp_column, start_date, end_date)
        )
        return filtered.select(
            "user_id", F.to_date(timestamp_column).alias("d"), F.lit(True).alias(flag)
        )

    return (
        union_all(
            [
                flag_activity(events, "event_at", "had_event"),
                flag_activity(purchases, "purchased_at", "had_purchase"),
            ]
        )
        .groupBy("user_id", "d")
        .agg(*[F.max(flag).alias(flag) for flag in ("had_event", "had_purchase")])
    )


def build_churn_features(
    daily_activity: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Build pre-cutoff features and the ``churned`` label for each user active at the start of ``cutoff``."""
    days_ago = F.datediff(F.lit(cutoff), "d")

    def log1p_day_count(flag: str, lookback: int) -> Column:
        return F.log1p(F.count_if(F.col(flag) & days_ago.between(1, lookback)))

    activity_features = daily_activity.groupBy("user_id").agg(
        F.min(F.when(F.col("had_event") & (days_ago >= 1), days_ago)).alias(
            "days_idle"
        ),
        *[
            log1p_day_count("had_event", lookback).alias(f"active_days_{lookback}")
            for lookback in LOOKBACK_DAYS
        ],
        log1p_day_count("had_purchase", PERIOD_DAYS).alias("purchase_days"),
        (
            F.count_if(F.col("had_event") & days_ago.between(1 - PERIOD_DAYS, 0)) == 0
        ).alias("churned"),
    )
    account_features = users.select(
        "user_id",
        "user_type",
        "marketing_channel",
        F.col("is_verified").cast("string").alias("verified"),
        F.log1p(
            F.greatest(F.datediff(F.lit(cutoff), F.to_date("created_at")), F.lit(0))
        ).alias("account_age"),
    )
    return (
        activity_features.filter(F.col("days_idle") <= PERIOD_DAYS)
        .withColumn("log_days_idle", F.log("days_idle"))
        .join(account_features, "user_id", "left")
    )


def score_churn(
    events: DataFrame, users: DataFrame, purchases: DataFrame, cutoff: date, folder: str
) -> DataFrame:
    """Score users active at ``cutoff``, training on the latest period whose labels are known by then.

    The model is saved alongside earlier versions in ``<folder>/models``, and ``<folder>/predictions`` is overwritten.
    """
    period = timedelta(days=PERIOD_DAYS)
    train_cutoff = cutoff - period
    with Scratch(events.sparkSession) as scratch:
        daily_activity = scratch.keep(
            get_active_days(
                events,
                purchases,
                train_cutoff - timedelta(days=max(LOOKBACK_DAYS)),
                cutoff + period,
            )
        )
        train_df = scratch.keep(
            build_churn_features(daily_activity, users, train_cutoff)
        )
        model_path = fit_classifier(train_df, FEATURES, "churned", f"{folder}/models")
        predictions = with_probability(
            build_churn_features(daily_activity, users, cutoff), model_path
        )
        return store(
            predictions.select("user_id", "probability", "churned"),
            f"{folder}/predictions",
        )
