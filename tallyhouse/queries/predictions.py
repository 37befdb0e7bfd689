"""Queries that fit models on historical data and return predictions alongside actuals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import program
from tallyhouse.models import churn, conversion, redemption, trend
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.sources.tables import Scratch, new_folder_path, read_tables, store


def conversion_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Predict the conversion probability of invitations sent at or after ``cutoff``, training on earlier ones."""
    tables = read_tables(spark, data_dir, "referrals", "app_users")
    return conversion.score_invitations(
        *tables, cutoff, out or new_folder_path(spark, "conversion")
    )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = date(2024, 6, 1),
) -> DataFrame:
    """Predict the 30-day churn probability of each user active at ``cutoff``."""
    tables = read_tables(spark, data_dir, "app_events", "app_users", "purchases")
    return churn.score_churn(*tables, cutoff, out or new_folder_path(spark, "churn"))


def redemption_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = program.PERIOD_CLOSE,
) -> DataFrame:
    """Estimate the forecasts' two redemption parameters from the ledger, per reward type."""
    with Scratch(spark) as scratch:
        ledger = scratch.keep(
            StarSchema(spark, data_dir)["fct_rewards"].drop("reward_id")
        )
        return store(redemption.fit_redemptions(ledger, as_of), out)


def conversion_forecast(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = date(2024, 6, 1),
) -> DataFrame:
    """Write a 30-day forecast of daily conversions per state, alongside the actuals."""
    star_schema = StarSchema(spark, data_dir)
    with Scratch(spark) as scratch:
        daily_counts = scratch.keep(
            trend.count_daily_conversions(
                star_schema["raw.referrals"], star_schema["dim_user"]
            )
        )
        return store(trend.forecast_conversions(daily_counts, cutoff), out)
