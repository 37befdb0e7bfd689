"""Referral program business rules as expressions on event and referral columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.times import epoch_hour

# Matches the reward type as the app serializes it in event metadata.
REWARD_TYPE_PATTERN = '"reward_type":"([^"]+)"'

ELIGIBLE = "eligible"


def is_event(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches any of the given types."""
    return F.col("event_type").isin(*event_types)


def is_converted() -> Column:
    """Check whether a referral's status is converted (exact match); null if the status is null."""
    return F.col("status") == program.CONVERTED


def reward_type() -> Column:
    """Extract the reward type from event metadata: '' if absent, null if the metadata is null.

    Uses a regex rather than a JSON parser, so it also works on truncated metadata.
    """
    return F.regexp_extract("metadata_json", REWARD_TYPE_PATTERN, 1)


def reward_key() -> Column:
    """Return the key for matching awards to redemptions: ``reward_type`` with null coalesced to ''."""
    return F.coalesce("reward_type", F.lit(""))


def reward_id() -> Column:
    """Return the MD5 of 'referral_id|user_id|reward_type', or null if either id is null."""
    return F.md5(
        F.concat("referral_id", F.lit("|"), "user_id", F.lit("|"), reward_key())
    )


def is_applied_within_window(hours: int = program.APPLY_WITHIN_HOURS) -> Column:
    """Check whether the code was applied within ``hours`` of the install; null if either timestamp is null.

    Both timestamps are truncated to the hour: with a 48-hour window and an install at 00:30,
    00:59 two days later passes but 01:10 does not.
    """
    return epoch_hour("referral_applied_at") - epoch_hour("install_at") <= hours


def eligibility_status() -> Column:
    """Return the first reason a referral is ineligible for a reward, or 'eligible'.

    A null status does not disqualify a referral; it is evaluated on its milestones alone.
    """
    within_window = F.col("within_48h_window")
    return (
        F.when(~is_converted(), "not_converted")
        .when(~within_window, "over_48h")
        .when(F.col("onboarding_completed_at").isNull(), "missing_onboarding")
        .when(F.col("qualifying_action_at").isNull(), "missing_qualifying_action")
        .when(within_window.isNull(), "missing_events")
        .otherwise(ELIGIBLE)
    )
