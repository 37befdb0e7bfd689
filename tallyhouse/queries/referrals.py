"""Marketing and support queries on the referral program and its rewards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import program
from tallyhouse.operators import marts, referrals
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.sources.tables import read_table, read_tables


def referral_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referral rows by status."""
    return referrals.count_referrals_by_status(read_table(spark, data_dir, "referrals"))


def referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals by status, with their window compliance and reward eligibility rates."""
    return referrals.referral_funnel(StarSchema(spark, data_dir)["fct_referral"])


def compliance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions that met the 48-hour rule, violated it, or cannot be classified due to missing events."""
    star_schema = StarSchema(spark, data_dir)
    if star_schema.holds("fct_referral"):
        return referrals.compliance_buckets(star_schema["fct_referral"])
    return referrals.compliance_buckets(
        marts.with_window_compliance(
            star_schema["raw.referrals"], star_schema["raw.app_events"]
        )
    )


def eligibility_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals by their first failed eligibility rule, to show which rule disqualifies the most."""
    return referrals.count_referrals_by_eligibility(
        StarSchema(spark, data_dir)["fct_referral"]
    )


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare click and conversion rates across referrer segments: channel, signup month, school and user type."""
    return referrals.conversion_by_segment(
        *read_tables(spark, data_dir, "referrals", "app_users")
    )


def rewards_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily awards and redemptions with running totals, whose difference is the outstanding balance."""
    return referrals.build_rewards_timeline(StarSchema(spark, data_dir)["fct_rewards"])


def outstanding_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the awards that are still redeemable, by reward type."""
    return referrals.outstanding_rewards(StarSchema(spark, data_dir)["fct_rewards"])


def unearned_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List awards issued even though the invitee never onboarded or qualified, for clawback."""
    return referrals.unearned_rewards(
        *read_tables(spark, data_dir, "app_events", "referrals", "purchases")
    )


def pending_rewards(
    spark: SparkSession, data_dir: str, as_of: datetime = program.PERIOD_CLOSE
) -> DataFrame:
    """List users whose earned reward was, or still is, pending for more than 48 hours, for support follow-up."""
    return referrals.pending_rewards(
        *read_tables(spark, data_dir, "referrals", "app_events", "purchases"), as_of
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of conversion, redemption and ingestion latency."""
    return referrals.estimate_latency_quantiles(
        referrals.latencies(*read_tables(spark, data_dir, "referrals", "app_events"))
    )
