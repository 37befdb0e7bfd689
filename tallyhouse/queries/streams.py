"""Streaming jobs, seeded by replaying tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import BYTES_PER_BATCH, new_folder_path
from tallyhouse.streaming.ingest import EventDedup, LandingIngest
from tallyhouse.streaming.ledger import RewardLedger
from tallyhouse.streaming.metrics import DailyActivity, ReferralVelocity


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream event lines from landing files into a raw or quarantine table, and return each line's outcome."""
    return LandingIngest(spark, out or new_folder_path(spark, "ingest")).replay(
        data_dir, "landing_lines", batch_bytes
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream events into a deduplicated table that keeps the latest record for each event."""
    return EventDedup(spark, out or new_folder_path(spark, "events")).replay(
        data_dir, "app_events", batch_bytes
    )


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Aggregate the event stream into deduplicated daily counts of app opens and scans."""
    return DailyActivity(spark, out or new_folder_path(spark, "activity")).replay(
        data_dir, "app_events", batch_bytes
    )


def stream_referral_velocity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Emit alerts for invitation bursts in the referral stream, for same-day spam detection."""
    return ReferralVelocity(spark, out or new_folder_path(spark, "velocity")).replay(
        data_dir, "referrals", batch_bytes
    )


def stream_reward_ledger(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream reward events into the ledger to keep liability up to date between batch runs."""
    return RewardLedger(spark, out or new_folder_path(spark, "ledger")).replay(
        data_dir, "app_events", batch_bytes
    )
