"""Finance queries for reward costs and payout forecasts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import program
from tallyhouse.operators import finance
from tallyhouse.operators.finance import Scenario
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.sources.tables import read_table, read_tables, store


def forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline referral and conversion counts used by the forecasts."""
    return finance.forecast_baseline(read_table(spark, data_dir, "referrals"))


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast referral program cost for every combination of conversion rate, redemption rate and reward."""
    return finance.forecast_scenarios(
        finance.with_scenario_grid(forecast_baseline(spark, data_dir))
    ).select(
        "conv_pct",
        "redeem_pct",
        "reward_amount",
        "total_referrals",
        "historical_conversions",
        "expected_awards",
        "expected_redeems",
        "total_liability",
        "expected_cash_out",
    )


def _build_redemption_curves(baseline: DataFrame, *scenarios: Scenario) -> DataFrame:
    return finance.redemption_curve(
        finance.forecast_scenarios(finance.with_scenarios(baseline, scenarios))
    )


def redemption_curve(
    spark: SparkSession, data_dir: str, scenario: Scenario = Scenario()
) -> DataFrame:
    """Forecast cumulative reward payout and remaining liability per school and day."""
    baseline = finance.school_baseline(
        *read_tables(spark, data_dir, "referrals", "app_users")
    )
    return _build_redemption_curves(baseline, scenario).select(
        "school_id", "day", "cumulative_redeemed", "remaining_liability"
    )


def weekly_forecast(
    spark: SparkSession, data_dir: str, scenario: Scenario = Scenario()
) -> DataFrame:
    """Summarize the program's expected payout by week, for horizons of 30, 60 and 90 days."""
    scenarios = [replace(scenario, horizon_days=days) for days in finance.HORIZONS]
    return finance.weekly_forecast(
        _build_redemption_curves(forecast_baseline(spark, data_dir), *scenarios),
        by=["horizon_days"],
    )


def fct_reward_forecast_day(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = program.PERIOD_CLOSE,
) -> DataFrame:
    """Write the 90-day payout forecast for awards outstanding at ``as_of``.

    Unlike the scenario forecasts, this is based on the ledger and discounts awards that have remained
    unredeemed for a long time.
    """
    ledger = StarSchema(spark, data_dir)["fct_rewards"]
    return store(finance.outstanding_reward_forecast(ledger, as_of), out)


def acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reward cost per acquired user who opened the app, by marketing channel."""
    users, referrals, events = read_tables(
        spark, data_dir, "app_users", "referrals", "app_events"
    )
    return finance.acquisition_cost(
        users, referrals, events, StarSchema(spark, data_dir)["fct_rewards"]
    )
