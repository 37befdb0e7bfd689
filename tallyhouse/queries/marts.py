"""Queries for staging views, dimensions, facts and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import program
from tallyhouse.functions.rules import eligibility_status
from tallyhouse.operators import marts
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.sources.tables import read_table, read_tables, store


def stg_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schools conformed to the declared schema."""
    return StarSchema(spark, data_dir)["stg_schools"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products conformed to the declared schema."""
    return StarSchema(spark, data_dir)["stg_products"]


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users conformed to the declared schema, with lowercased emails."""
    return StarSchema(spark, data_dir)["stg_app_users"]


def stg_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral rows conformed to the declared schema, with lowercased emails."""
    return StarSchema(spark, data_dir)["stg_referrals"]


def stg_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase rows conformed to the declared schema."""
    return StarSchema(spark, data_dir)["stg_purchases"]


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event rows conformed to the declared schema."""
    return StarSchema(spark, data_dir)["stg_app_events"]


def dim_school(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the school dimension."""
    return store(StarSchema(spark, data_dir).compute_mart("dim_school"), out)


def dim_product(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    return store(StarSchema(spark, data_dir).compute_mart("dim_product"), out)


def dim_user(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the user dimension: one row per account, denormalized with its school so reports avoid a join."""
    return store(StarSchema(spark, data_dir).compute_mart("dim_user"), out)


def fct_purchase(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the purchase fact table: each receipt line with its attributed school, product category and date."""
    return store(StarSchema(spark, data_dir).compute_mart("fct_purchase"), out)


def fct_referral(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the referral fact table: each referral row with invitee milestones and reward eligibility."""
    return store(StarSchema(spark, data_dir).compute_mart("fct_referral"), out)


def fct_rewards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per award with its first redemption time. All liability metrics are based on this table."""
    return store(StarSchema(spark, data_dir).compute_mart("fct_rewards"), out)


def referral_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp of each milestone per user and referral."""
    return marts.get_referral_milestones(read_table(spark, data_dir, "app_events"))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first purchase timestamp for each buyer."""
    return marts.get_first_purchases(read_table(spark, data_dir, "purchases"))


def window_compliance(
    spark: SparkSession, data_dir: str, hours: int = program.APPLY_WITHIN_HOURS
) -> DataFrame:
    """Flag whether each referral row's code was applied within ``hours`` of the install."""
    compliance_df = marts.with_window_compliance(
        *read_tables(spark, data_dir, "referrals", "app_events"), hours
    )
    return compliance_df.select(
        "referral_id", "install_at", "referral_applied_at", "within_48h_window"
    )


def qualifying_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invitee's first purchase time, school link time and the earlier of the two, per referral row."""
    fact = StarSchema(spark, data_dir)["fct_referral"]
    return fact.select(
        "referral_id", "first_purchase_at", "school_linked_at", "qualifying_action_at"
    )


def referral_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral row's reward eligibility and, if ineligible, the first failed rule."""
    fact = StarSchema(spark, data_dir)["fct_referral"]
    return fact.select(
        "referral_id", "eligible_referral", eligibility_status().alias("reason")
    )


def reward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award and redemption events with the reward type extracted from their metadata."""
    return marts.reward_events(read_table(spark, data_dir, "app_events"))
