"""Separate valid source rows from those that would fail the marts' key checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions import rules
from tallyhouse.operators.checks import REQUIRED_COLUMNS
from tallyhouse.operators.deliveries import (
    get_latest_records,
    split_duplicates,
    time_sort_key,
)
from tallyhouse.sources.schemas import id_column

REASON_COLUMN = "quarantine_reason"
DUPLICATE_AWARD = "repeated_award"


def screen(df: DataFrame, source: str) -> DataFrame:
    """Return the latest record for each id, with a ``quarantine_reason`` that is null for valid rows.

    A row is invalid if a required column is null, or if it is an award that would produce a null or
    duplicate ledger key. Orphaned foreign keys are kept, since the marts tolerate them.
    """
    is_award = (
        rules.is_event(program.REWARD_AWARDED) if source == "app_events" else None
    )
    # Only awards and duplicate ids need comparing with other rows. The rest are validated without a shuffle.
    dedup_candidates, unique_df = split_duplicates(df, id_column(source), also=is_award)
    latest_df = get_latest_records(dedup_candidates, id_column(source))
    reasons = [
        F.when(F.isnull(column), f"null_{column}")
        for column in REQUIRED_COLUMNS.get(source, ())
    ]
    unique_df = unique_df.select(*df.columns, _coalesce_reasons(reasons))
    if is_award is not None:
        # Both sides have one row per event id, and the events are already partitioned by that join key.
        latest_df = latest_df.join(
            _get_first_awards(latest_df.filter(is_award)), "event_id", "left"
        )
        reasons += [
            F.when(is_award & F.isnull("referral_id"), "award_without_referral"),
            F.when(is_award & F.isnull("is_first"), DUPLICATE_AWARD),
        ]
    return unique_df.union(latest_df.select(*df.columns, _coalesce_reasons(reasons)))


def _coalesce_reasons(reasons: Sequence[Column]) -> Column:
    return F.coalesce(*reasons, F.lit(None).cast("string")).alias(REASON_COLUMN)


def _get_first_awards(awards: DataFrame) -> DataFrame:
    return (
        awards.withColumn("reward_type", rules.reward_type())
        .groupBy("referral_id", "user_id", rules.reward_key())
        .agg(
            F.min_by("event_id", time_sort_key("event_at", "event_id")).alias(
                "event_id"
            )
        )
        .select("event_id", F.lit(True).alias("is_first"))
    )


def cleaned(df: DataFrame, source: str) -> DataFrame:
    """Return the rows that pass ``screen``, with their original columns and values."""
    return screen(df, source).filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN)
