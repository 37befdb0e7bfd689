"""Streaming jobs that maintain daily counts and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.rules import is_event
from tallyhouse.operators.engagement import (
    DAILY_STEPS,
    FUNNEL_STEPS,
    count_funnel_steps,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.partitioned import PartitionedTable, IdRangeTable
from tallyhouse.sources.tables import Scratch
from tallyhouse.streaming.base import StreamJob


class DailyActivity(StreamJob):
    """Counts distinct opens and scans per date.

    A state table tracks the events already counted, so only new events increment the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = PartitionedTable(
            spark, f"{folder}/counts", "decade", "year(d) div 10"
        )
        self._counted = IdRangeTable(spark, f"{folder}/counted", "event_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counted.has_applied(batch_id):
            return
        # Other event types only ensure their date appears in the output, so they deduplicate to one row per date.
        is_counted = is_event(*[FUNNEL_STEPS[step] for step in DAILY_STEPS])
        events_df = batch_df.filter(F.isnotnull("event_at")).select(
            F.to_date("event_at").alias("d"),
            *[
                F.when(is_counted, F.col(name)).alias(name)
                for name in ("event_type", "event_id")
            ],
        )
        with Scratch(self.spark) as scratch:
            new_df = scratch.keep(events_df.distinct())
            if self._counted.exists:
                new_df = scratch.keep(
                    new_df.join(
                        self._counted.read_beside(new_df), new_df.columns, "left_anti"
                    )
                )
            counts_df = new_df.groupBy("d").agg(*count_funnel_steps(*DAILY_STEPS))
            if self.counts.exists:
                sums = [F.sum(step).alias(step) for step in DAILY_STEPS]
                counts_df = (
                    counts_df.unionByName(self.counts.read()).groupBy("d").agg(*sums)
                )
            # Commit the counts (one row per date) first, so a retry after a failure still sees these events as new.
            self.counts.replace_all(batch_id, counts_df)
            self._counted.append(batch_id, new_df.filter(F.isnotnull("event_id")))
        self._counted.compact()

    def read(self) -> DataFrame:
        return self.counts.read()


class ReferralVelocity(StreamJob):
    """Emits an alert in the micro-batch where a referrer's daily invitation count reaches the threshold."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = program.BURST_INVITES
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.alerts = PartitionedTable(
            spark, f"{folder}/alerts", "month", "trunc(d, 'month')"
        )
        self._invitations = PartitionedTable(
            spark, f"{folder}/invitations", "week", "trunc(d, 'week')"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["referrer_user_id", "d"]
        invitations_df = batch_df.select(
            "referrer_user_id",
            F.to_date("sent_at").alias("d"),
            "referral_id",
            "sent_at",
        )
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.keep(invitations_df.dropna().distinct())
            same_weeks_df = self._invitations.read_beside(incoming_df)
            existing_df = lookup_join(
                same_weeks_df,
                incoming_df.select(group_keys).distinct(),
                group_keys,
                "left_semi",
            )
            alerts_df = (
                incoming_df.unionByName(existing_df)
                .groupBy(group_keys)
                .agg(
                    F.count_distinct("referral_id").alias("invites_sent"),
                    F.min("sent_at").alias("first_sent_at"),
                    F.max("sent_at").alias("last_sent_at"),
                )
                .filter(F.col("invites_sent") >= self.threshold)
            )
            # Duplicate invitations do not affect the aggregates, so the tables can commit in either order.
            run_concurrently(
                self.spark,
                lambda: self.alerts.upsert(batch_id, alerts_df, key=group_keys),
                lambda: self._invitations.append(batch_id, incoming_df),
            )
        self._invitations.compact()

    def read(self) -> DataFrame:
        return self.alerts.read()
