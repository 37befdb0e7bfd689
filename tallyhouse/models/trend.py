"""Forecast daily referral conversions per state from the national trend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero, total
from tallyhouse.functions.times import explode_date_range
from tallyhouse.operators.deliveries import conversions
from tallyhouse.operators.joins import union_all

# Half-life of the observation weights when fitting the linear trend to the full history.
TREND_HALF_LIFE_DAYS = 21

# The slope is shrunk towards zero. With about this many days of history, it is halved.
SHRINKAGE_DAYS = 21

# Fraction of the trend's daily growth retained for each additional forecast day.
DAMPING = 0.95

# Half-life of the conversion weights when computing each state's share of the total.
SHARE_HALF_LIFE_DAYS = 60


def count_daily_conversions(
    referrals: DataFrame, user_dimension: DataFrame
) -> DataFrame:
    """Count ``actual`` conversions by date and the referrer's school state (null if unknown)."""
    return (
        conversions(referrals, "referrer_user_id", "converted_at")
        .filter(F.isnotnull("converted_at"))
        .groupBy(
            F.col("referrer_user_id").alias("user_id"),
            F.to_date("converted_at").alias("d"),
        )
        .count()
        .join(user_dimension, "user_id", "left")
        .groupBy(F.col("school_state").alias("state"), "d")
        .agg(F.sum("count").alias("actual"))
    )


def _fit_national_trend(
    history: DataFrame, cutoff: date, half_life: float, shrinkage_days: float
) -> tuple[float, float]:
    """Fit a weighted ridge regression and return the level on the day before ``cutoff`` and the daily slope."""
    end_date = F.lit(cutoff - timedelta(days=1))
    date_spine = history.agg(F.explode(F.sequence(F.min("d"), end_date)).alias("d"))
    national_totals = (
        union_all([history, date_spine]).groupBy("d").agg(total("actual").alias("y"))
    )
    x = F.datediff("d", end_date).cast("double")
    y = F.col("y")
    weight = F.pow(0.5, -x / half_life)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    # The sum of squared deviations of n consecutive days from their mean is approximately n^3 / 12.
    ridge_penalty = shrinkage_days**3 / 12 / F.sum(weight)
    slope = coalesce_zero(
        F.try_divide(
            mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) ** 2 + ridge_penalty
        )
    )
    return tuple(
        national_totals.agg(coalesce_zero(mean(y) - slope * mean(x)), slope).first()
    )


def forecast_conversions(
    daily_counts: DataFrame,
    cutoff: date,
    horizon_days: int = 30,
    half_life_days: float = TREND_HALF_LIFE_DAYS,
    shrinkage_days: float = SHRINKAGE_DAYS,
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` from ``cutoff`` onward for each state with an earlier conversion.

    Most states have too few conversions to fit their own trend, so each is allocated its recent share of a
    damped national trend. ``daily_counts``, from ``count_daily_conversions``, should be cheap to read.
    """
    history = daily_counts.filter(F.col("d") < cutoff)
    level, slope = _fit_national_trend(history, cutoff, half_life_days, shrinkage_days)
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "d") / SHARE_HALF_LIFE_DAYS)
    weight = F.sum(F.col("actual") * decay).alias("weight")
    share = coalesce_zero(F.try_divide("weight", history.agg(weight).scalar()))

    days_ahead = F.datediff("d", F.lit(cutoff)) + 1
    growth = slope * DAMPING * (1 - F.pow(DAMPING, days_ahead)) / (1 - DAMPING)
    forecast = (
        history.groupBy("state")
        .agg(weight)
        .withColumn(
            "d", explode_date_range(cutoff, cutoff + timedelta(days=horizon_days - 1))
        )
        .select(
            "state",
            "d",
            (share * F.greatest(level + growth, F.lit(0.0))).alias("forecast"),
        )
    )
    return (
        union_all([forecast, daily_counts.filter(F.col("d") >= cutoff)])
        .groupBy("state", "d")
        .agg(F.max("forecast").alias("forecast"), total("actual").alias("actual"))
        .filter(F.isnotnull("forecast"))
    )
