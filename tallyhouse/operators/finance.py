"""Reward liability and cash-out forecasts, and user acquisition cost."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import total
from tallyhouse.functions.rules import is_converted, is_event
from tallyhouse.functions.times import days_between, timestamp
from tallyhouse.operators.deliveries import get_latest_records

# Assumption ranges used for financial planning.
CONVERSION_PERCENTS = range(5, 61, 5)
REDEMPTION_PERCENTS = range(30, 96, 5)
REWARD_AMOUNTS = range(1, 21)
HORIZONS = (30, 60, 90)


@dataclass(frozen=True)
class Scenario:
    """A set of forecast assumptions. Time to redemption is exponentially distributed."""

    conv_rate: float = 0.25
    redeem_rate: float = 0.75
    avg_days_to_redeem: float = 14.0
    reward_amount: float = program.REWARD_AMOUNT
    horizon_days: int = 60
    awards_per_conversion: int = 1


def forecast_baseline(referrals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count referrals as the forecast baseline, with historical conversions for comparison."""
    return referrals.groupBy(*by).agg(
        F.count("*").alias("total_referrals"),
        F.count_if(is_converted()).alias("historical_conversions"),
    )


def school_baseline(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the baseline by referrer's school. Referrers with no known school are grouped under null."""
    referrer_schools = users.selectExpr("user_id AS referrer_user_id", "school_id")
    return (
        forecast_baseline(referrals, ["referrer_user_id"])
        .join(referrer_schools, "referrer_user_id", "left")
        .groupBy("school_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("total_referrals", "historical_conversions")
            ]
        )
    )


def with_scenarios(baseline: DataFrame, scenarios: Iterable[Scenario]) -> DataFrame:
    """Expand each baseline row into one row per scenario, with the assumptions as columns."""
    scenario_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in asdict(s).items()])
        for s in scenarios
    ]
    return baseline.select("*", F.inline(F.array(*scenario_structs)))


def with_scenario_grid(
    baseline: DataFrame,
    conversion_percents: Iterable[int] = CONVERSION_PERCENTS,
    redemption_percents: Iterable[int] = REDEMPTION_PERCENTS,
    reward_amounts: Iterable[float] = REWARD_AMOUNTS,
) -> DataFrame:
    """Expand each baseline row over all combinations of the three assumptions, using defaults for the rest."""
    return (
        with_scenarios(baseline, [Scenario()])
        .withColumn("conv_pct", F.explode(F.lit(list(conversion_percents))))
        .withColumn("redeem_pct", F.explode(F.lit(list(redemption_percents))))
        .withColumn("reward_amount", F.explode(F.lit(list(reward_amounts))))
        .withColumns(
            {
                "conv_rate": F.col("conv_pct") / 100,
                "redeem_rate": F.col("redeem_pct") / 100,
            }
        )
    )


def forecast_scenarios(scenarios: DataFrame) -> DataFrame:
    """Add expected awards, redemptions, liability and cash-out to baseline rows with scenario columns."""
    expected_awards = (
        F.col("total_referrals") * F.col("conv_rate") * F.col("awards_per_conversion")
    )
    expected_redemptions = expected_awards * F.col("redeem_rate")
    return scenarios.withColumns(
        {
            "expected_awards": expected_awards,
            "expected_redeems": expected_redemptions,
            "total_liability": expected_awards * F.col("reward_amount"),
            "expected_cash_out": expected_redemptions * F.col("reward_amount"),
        }
    )


def redemption_curve(forecast: DataFrame) -> DataFrame:
    """Expand each forecast into one row per day, from day 0 through its horizon.

    Awards never expire, so the redeemed amount and remaining liability always sum to the total liability.
    """
    redeemed = F.col("expected_cash_out") * (
        1 - F.exp(-F.col("day") / F.col("avg_days_to_redeem"))
    )
    return forecast.withColumn(
        "day", F.explode(F.sequence(F.lit(0), "horizon_days"))
    ).withColumns(
        {
            "cumulative_redeemed": redeemed,
            "remaining_liability": F.col("total_liability") - redeemed,
        }
    )


def weekly_forecast(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the weekly maximum of each measure: end-of-week redemptions and start-of-week liability."""
    return curve.groupBy(*by, F.floor(F.col("day") / 7).cast("int").alias("week")).agg(
        *[
            F.max(name).alias(name)
            for name in ("cumulative_redeemed", "remaining_liability")
        ]
    )


def _redemption_probability(age_days: Column, scenario: Scenario) -> Column:
    """Return the probability that an award still outstanding after ``age_days`` is eventually redeemed."""
    p_redeem_later = scenario.redeem_rate * F.exp(
        -age_days / scenario.avg_days_to_redeem
    )
    return F.coalesce(
        F.try_divide(p_redeem_later, 1 - scenario.redeem_rate + p_redeem_later),
        F.lit(1.0),
    )


def outstanding_reward_forecast(
    ledger: DataFrame,
    as_of: datetime = program.PERIOD_CLOSE,
    scenario: Scenario = Scenario(horizon_days=90),
) -> DataFrame:
    """Forecast cash-out by reward type and day for awards outstanding at ``as_of``.

    The longer an award has been outstanding, the less likely it is to ever be redeemed.
    """
    cutoff = timestamp(as_of)
    is_outstanding = (F.col("awarded_at") < cutoff) & (
        F.col("redeemed_at").isNull() | (F.col("redeemed_at") >= cutoff)
    )
    probability = _redemption_probability(days_between("awarded_at", cutoff), scenario)
    forecast = (
        ledger.filter(is_outstanding)
        .groupBy("reward_type")
        .agg(
            F.count("*").alias("outstanding"),
            (F.count("*") * scenario.reward_amount).alias("total_liability"),
            (F.sum(probability) * scenario.reward_amount).alias("expected_cash_out"),
            F.lit(scenario.avg_days_to_redeem).alias("avg_days_to_redeem"),
            F.lit(scenario.horizon_days).alias("horizon_days"),
        )
    )
    return redemption_curve(forecast).select(
        "reward_type",
        "day",
        "outstanding",
        "cumulative_redeemed",
        "remaining_liability",
    )


def acquisition_cost(
    users: DataFrame,
    referrals: DataFrame,
    events: DataFrame,
    ledger: DataFrame,
    reward_amount: float = program.REWARD_AMOUNT,
) -> DataFrame:
    """Compute the reward cost per acquired user who opened the app, by marketing channel.

    Both parties' awards, redeemed or not, are attributed to the referred user's channel.
    """
    referred_users = get_latest_records(
        referrals, "referral_id", F.col("referred_user_id").alias("user_id")
    )
    award_counts = (
        ledger.groupBy("referral_id")
        .count()
        .join(referred_users, "referral_id")
        .groupBy("user_id")
        .agg(F.sum("count").alias("awards"))
    )
    active_users = (
        events.filter(is_event(program.APP_OPEN))
        .select("user_id", F.lit(True).alias("active"))
        .distinct()
    )
    return (
        users.join(award_counts, "user_id", "left")
        .join(active_users, "user_id", "left")
        .groupBy("marketing_channel")
        .agg(
            F.count("*").alias("users"),
            F.count("active").alias("active_users"),
            (total("awards") * float(reward_amount)).alias("reward_cost"),
        )
        .withColumn("cost_per_active_user", F.try_divide("reward_cost", "active_users"))
    )
