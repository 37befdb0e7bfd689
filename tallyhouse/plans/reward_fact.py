"""Incremental maintenance of the reward ledger from awards and redemptions, which may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import in_date_range
from tallyhouse.operators import marts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.partitioned import PartitionedTable, IdRangeTable
from tallyhouse.sources.tables import Scratch

RECIPIENT_KEY = ["referral_id", "user_id"]


class RewardFact:
    """``fct_rewards`` over all events applied so far, with ``changed_in`` holding the load that last changed each row.

    All reward events are retained, so a redemption is matched however late its award arrives. Each load
    recomputes only the (referral, user) pairs it has events for and upserts the rows that
    changed. Load numbers must increase; a load numbered at or below the last applied one is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ledger = IdRangeTable(spark, f"{folder}/ledger", "referral_id")
        self.set_aside = PartitionedTable(spark, f"{folder}/set_aside", "load_no")
        self._events = IdRangeTable(spark, f"{folder}/reward_events", "referral_id")

    def apply(
        self, load_no: int, events: DataFrame, cutoff_date: date | None = None
    ) -> None:
        """Apply a load of raw events to the ledger.

        If ``cutoff_date`` is set, awards and redemptions that are older or undated are not applied. They are
        written to ``set_aside`` instead, so a backfill can pass them to ``count`` under a new load number.
        """
        rewards = marts.reward_events(events)
        if cutoff_date:
            is_recent = in_date_range("event_at", cutoff_date)
            self.set_aside.append(
                load_no,
                rewards.filter(~is_recent).withColumn("load_no", F.lit(load_no)),
            )
            rewards = rewards.filter(is_recent)
        self.count(load_no, rewards)

    def count(self, load_no: int, rewards: DataFrame) -> None:
        """Apply rows from ``marts.reward_events`` to the ledger."""
        if self.ledger.has_applied(load_no) and self._events.has_applied(load_no):
            return
        with Scratch(self.spark) as scratch:
            new_events = scratch.keep(rewards.drop("load_no").distinct())
            prior_events = lookup_join(
                self._events.read_beside(new_events),
                new_events.select(RECIPIENT_KEY).distinct(),
                RECIPIENT_KEY,
                "left_semi",
            )
            recomputed = scratch.keep(
                marts.reward_ledger(new_events.unionByName(prior_events))
            )
            existing = self.ledger.read_beside(recomputed).select(*recomputed.columns)
            updates = recomputed.subtract(existing).withColumn(
                "changed_in", F.lit(load_no)
            )
            # Reprocessing an event is idempotent, so the two tables can commit in either order.
            run_concurrently(
                self.spark,
                lambda: self.ledger.upsert(
                    load_no, updates, key=[*RECIPIENT_KEY, "reward_type", "awarded_at"]
                ),
                lambda: self._events.append(load_no, new_events),
            )
        self._events.compact()
