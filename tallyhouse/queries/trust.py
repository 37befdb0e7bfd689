"""Trust and safety queries for detecting multi-accounting and referral abuse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import program
from tallyhouse.operators import trust
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.sources.tables import Scratch, read_table, read_tables, store


def device_reuse(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` devices by account count, since one person with many accounts can farm rewards."""
    return trust.device_reuse(read_table(spark, data_dir, "app_users"), k)


def referral_velocity(
    spark: SparkSession,
    data_dir: str,
    min_per_day: int = program.BURST_INVITES,
    k: int = 50,
) -> DataFrame:
    """Return the top ``k`` single-day invitation bursts by individual referrers, a spam signal."""
    return trust.referral_velocity(
        read_table(spark, data_dir, "referrals"), min_per_day, k
    )


def suspicious_device_clusters(
    spark: SparkSession, data_dir: str, k: int = 25
) -> DataFrame:
    """Return the top ``k`` shared devices by conversion count, since conversions incur reward costs."""
    return trust.suspicious_device_clusters(
        *read_tables(spark, data_dir, "app_users", "referrals"), k
    )


def referral_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per conversion and violated rule, such as self-referral or referring an existing user."""
    return trust.referral_rule_violations(
        *read_tables(spark, data_dir, "referrals", "app_users")
    )


def rewards_to_withhold(
    spark: SparkSession, data_dir: str, amount: float = program.REWARD_AMOUNT
) -> DataFrame:
    """List unredeemed awards that can be withheld for a referral rule violation, with their dollar value."""
    with Scratch(spark) as scratch:
        unredeemed_rewards = scratch.keep(
            StarSchema(spark, data_dir)["fct_rewards"].filter("redeemed_at IS NULL")
        )
        return store(
            trust.rewards_to_withhold(
                unredeemed_rewards, referral_rule_violations(spark, data_dir), amount
            )
        )


def fct_trust_safety_signals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each user's device sharing, peak daily invitations and same-device conversions, with an overall flag."""
    return store(
        trust.compute_trust_safety_signals(
            *read_tables(spark, data_dir, "app_users", "referrals")
        ),
        out,
    )


def abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by device or email, with the conversions within each.

    Per-device analysis misses users who alternate between changing devices and emails.
    """
    return trust.abuse_rings(*read_tables(spark, data_dir, "app_users", "referrals"))
