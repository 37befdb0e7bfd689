"""Star schema dimension and fact tables, built from staged sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions import rules
from tallyhouse.operators.deliveries import (
    get_latest_records,
    get_latest_matching_records,
)
from tallyhouse.operators.joins import lookup_join, lookup_join_all
from tallyhouse.operators.staging import stage
from tallyhouse.sources.schemas import SOURCES

PURCHASE_FACT_COLUMNS = (
    "purchase_id",
    "user_id",
    "school_id",
    "product_id",
    "product_category",
    "quantity",
    "price_paid",
    "points_earned",
    "purchased_at",
    "purchase_date",
    "day_of_week",
    "hour_of_day",
)

# Maps each milestone column of the referral fact table to its event type.
MILESTONES = {
    "install_at": program.INSTALL,
    "referral_applied_at": program.REFERRAL_APPLIED,
    "onboarding_completed_at": program.ONBOARDING_COMPLETE,
    "school_linked_at": program.SCHOOL_LINKED,
}

MILESTONE_EVENT_COLUMNS = ("referral_id", "user_id", "event_type", "event_at")

REWARD_EVENTS = (program.REWARD_AWARDED, program.REWARD_REDEEMED)

# Join key between an award and its redemptions.
REWARD_KEY = ("referral_id", "user_id", "reward_key")


def dim_school(schools: DataFrame) -> DataFrame:
    """Build the school dimension, with one row per school."""
    return schools.select(*SOURCES["schools"].names)


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, with one row per product in the current catalog."""
    return products.select(*SOURCES["products"].names)


def dim_user(users: DataFrame, schools: DataFrame) -> DataFrame:
    """Build the user dimension. School name and state are null if the school is unknown."""
    school_lookup = schools.selectExpr(
        "school_id", "name AS school_name", "state AS school_state"
    )
    return lookup_join(users, school_lookup, "school_id").select(
        "user_id",
        "first_name",
        "last_name",
        "email",
        "school_id",
        "school_name",
        "school_state",
        "created_at",
        "user_type",
        "is_verified",
        "device_id",
        "marketing_channel",
    )


def fct_purchase(
    purchases: DataFrame, users: DataFrame, products: DataFrame, *extra: str
) -> DataFrame:
    """Build the purchase fact table, adding the buyer's school, product category and purchase date.

    ``extra`` lists additional columns of ``purchases`` to include in the output.
    """
    categories = products.selectExpr("product_id", "category AS product_category")
    return (
        lookup_join_all(
            purchases,
            {"user_id": users.select("user_id", "school_id"), "product_id": categories},
        )
        .withColumn("purchase_date", F.to_date("purchased_at"))
        .select(*PURCHASE_FACT_COLUMNS, *extra)
    )


def is_milestone() -> Column:
    """Return a predicate that matches referral milestone events."""
    return rules.is_event(*MILESTONES.values()) & F.col("referral_id").isNotNull()


def get_referral_milestones(events: DataFrame) -> DataFrame:
    """Return the earliest timestamp of each milestone, per referral and user with a milestone event."""
    milestone_aggs = [
        F.min(F.when(rules.is_event(event_type), F.col("event_at"))).alias(name)
        for name, event_type in MILESTONES.items()
    ]
    return (
        events.filter(is_milestone())
        .groupBy("referral_id", "user_id")
        .agg(*milestone_aggs)
    )


def get_first_purchases(purchases: DataFrame) -> DataFrame:
    """Return each buyer's earliest purchase timestamp."""
    return purchases.groupBy("user_id").agg(
        F.min("purchased_at").alias("first_purchase_at")
    )


def with_window_compliance(
    referrals: DataFrame,
    events: DataFrame,
    hours: int = program.APPLY_WITHIN_HOURS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add milestone timestamps and ``within_48h_window``, using only the referred user's events."""
    milestones = get_referral_milestones(events).withColumnRenamed(
        "user_id", "referred_user_id"
    )
    with_milestones = lookup_join(
        referrals, milestones, ["referral_id", "referred_user_id"], probe=probe
    )
    return with_milestones.withColumn(
        "within_48h_window", rules.is_applied_within_window(hours)
    )


def with_referral_lifecycle(
    referrals: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    hours: int = program.APPLY_WITHIN_HOURS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``within_48h_window`` and the milestone, first purchase and qualifying action timestamps.

    The qualifying action is the earlier of linking a school and the referred user's first
    purchase, even if that purchase predates the invitation.
    """
    first_purchases = get_first_purchases(purchases).withColumnRenamed(
        "user_id", "referred_user_id"
    )
    with_milestones = with_window_compliance(referrals, events, hours, probe)
    joined = lookup_join(
        with_milestones,
        first_purchases,
        "referred_user_id",
        probe=referrals if probe is None else probe,
    )
    return joined.withColumn(
        "qualifying_action_at", F.least("first_purchase_at", "school_linked_at")
    )


def fct_referral(
    referrals: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    hours: int = program.APPLY_WITHIN_HOURS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Build the referral fact table, adding lifecycle columns and reward eligibility to each row.

    If ``referrals`` is expensive to compute, pass a cheaper ``probe`` for skew detection (see ``lookup_join``).
    """
    return with_referral_lifecycle(referrals, events, purchases, hours, probe).select(
        *referrals.columns,
        *MILESTONES,
        "first_purchase_at",
        "qualifying_action_at",
        "within_48h_window",
        (rules.eligibility_status() == rules.ELIGIBLE).alias("eligible_referral"),
    )


def build_current_referral_fact(
    referrals: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Build ``fct_referral`` from the latest record per key in each raw table, with one row per referral."""
    return fct_referral(
        stage(get_latest_records(referrals, "referral_id"), "referrals"),
        get_latest_matching_records(
            events, "event_id", is_milestone(), MILESTONE_EVENT_COLUMNS
        ),
        get_latest_records(purchases, "purchase_id", "user_id", "purchased_at"),
        probe=referrals,
    )


def reward_events(
    events: DataFrame, event_types: Sequence[str] = REWARD_EVENTS
) -> DataFrame:
    """Return reward events of the given types, with ``reward_type`` extracted from their metadata."""
    return events.filter(rules.is_event(*event_types)).select(
        "event_type",
        "referral_id",
        "user_id",
        rules.reward_type().alias("reward_type"),
        "event_at",
    )


def deduplicate_awards(rewards: DataFrame) -> DataFrame:
    """Return the distinct awards in the output of ``reward_events``."""
    return (
        rewards.filter(rules.is_event(program.REWARD_AWARDED))
        .selectExpr("referral_id", "user_id", "reward_type", "event_at AS awarded_at")
        .distinct()
    )


def get_earliest_redemptions(rewards: DataFrame) -> DataFrame:
    """Return the earliest redemption per referral, user and reward type from ``reward_events`` output."""
    return (
        rewards.filter(rules.is_event(program.REWARD_REDEEMED))
        .groupBy("referral_id", "user_id", rules.reward_key().alias("reward_key"))
        .agg(F.min("event_at").alias("redeemed_at"))
    )


def reward_ledger(rewards: DataFrame) -> DataFrame:
    """Join each distinct award from ``reward_events`` to its earliest redemption, if any."""
    awards = deduplicate_awards(rewards).withColumn("reward_key", rules.reward_key())
    probe = rewards.withColumn("reward_key", rules.reward_key())
    return lookup_join(
        awards, get_earliest_redemptions(rewards), REWARD_KEY, probe=probe
    ).select(
        rules.reward_id().alias("reward_id"),
        "referral_id",
        "user_id",
        "reward_type",
        "awarded_at",
        "redeemed_at",
    )


def fct_rewards(events: DataFrame) -> DataFrame:
    """Build the reward ledger from an event log.

    Business rules are not enforced: eligibility is not checked, a redemption may precede its
    award, and an award issued at two different times produces two rows with the same ``reward_id``.
    """
    return reward_ledger(reward_events(events))
