"""Estimate the lifetime redemption rate of rewards and the time to redemption."""

from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.times import days_between, timestamp
from tallyhouse.models import likelihood
from tallyhouse.operators.finance import Scenario
from tallyhouse.operators.joins import lookup_join

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(likelihood)

# Open awards are binned by log age, with a bin width of 0.5%.
BINS_PER_LOG_DAY = 200


def fit_redemptions(
    ledger: DataFrame, as_of: datetime = program.PERIOD_CLOSE
) -> DataFrame:
    """Fit the redemption rate and the mean of an exponential delay per reward type by maximum likelihood.

    Averaging past redemptions would underestimate both, because recent awards are right-censored.
    The model accounts for this: an open award may be redeemed later or never.

    Spark aggregates each type into at most a few thousand bins, regardless of the number of awards. The
    reported ``log_likelihood`` is then summed over the individual awards.
    """
    cutoff = timestamp(as_of)
    awards = ledger.where(
        (F.col("awarded_at") < cutoff)
        & (F.isnull("redeemed_at") | (F.col("redeemed_at") >= F.col("awarded_at")))
    ).select(
        "reward_type",
        # JSON-encode the reward type to get a null-safe join key.
        F.to_json(F.array("reward_type")).alias("kind"),
        (F.least("redeemed_at", cutoff) == cutoff).alias("is_open"),
        days_between("awarded_at", F.least("redeemed_at", cutoff)).alias("days"),
    )
    age_bin = F.when(F.col("is_open"), F.floor(F.log1p("days") * BINS_PER_LOG_DAY))
    estimates = (
        awards.groupBy("kind", "is_open", age_bin.alias("bin"))
        .agg(F.count("*").alias("awards"), F.sum("days").alias("days"))
        .groupBy("kind")
        .applyInPandas(
            likelihood.maximize_likelihood,
            "kind string, redeem_rate double, avg_days_to_redeem double",
        )
    )
    rate = F.col("redeem_rate")
    mean_delay = F.col("avg_days_to_redeem")
    days = F.col("days")
    log_likelihood = F.when(
        F.col("is_open"), F.log1p(rate * F.expm1(-days / mean_delay))
    ).otherwise(F.log(rate / mean_delay) - days / mean_delay)
    return (
        lookup_join(awards, estimates, "kind")
        .groupBy("reward_type")
        .agg(
            F.count("*").alias("awards"),
            F.count_if(~F.col("is_open")).alias("redeemed"),
            F.max(rate).alias("redeem_rate"),
            F.max(mean_delay).alias("avg_days_to_redeem"),
            F.sum(log_likelihood).alias("log_likelihood"),
        )
    )


def build_fitted_scenario(
    estimates: DataFrame, reward_type: str | None, **assumptions: float
) -> Scenario:
    """Build a forecast scenario from the ``fit_redemptions`` estimates for one reward type."""
    row = estimates.where(F.col("reward_type").eqNullSafe(reward_type)).first()
    if row is None:
        raise LookupError(f"nothing was fitted for the reward type {reward_type!r}")
    return Scenario(
        redeem_rate=row.redeem_rate,
        avg_days_to_redeem=row.avg_days_to_redeem,
        **assumptions,
    )
