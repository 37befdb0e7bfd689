"""Incremental maintenance of the referral fact table from status changes, milestones and purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import marts
from tallyhouse.operators.deliveries import get_latest_records
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.partitioned import IdRangeTable
from tallyhouse.sources.schemas import INGESTED_AT, TABLES
from tallyhouse.sources.tables import Scratch


class ReferralFact:
    """One row per referral, equivalent to ``fct_referral`` over the latest version of every input record.

    A milestone may arrive long before or after its referral, and a correction can move a first
    purchase either earlier or later, so running minimums are not enough. Two narrow state tables
    store the milestone events and purchase times, and each load uses them to recompute only
    the affected referrals. Loads must be applied in ingestion order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.fact = IdRangeTable(spark, f"{folder}/fact", "referral_id")
        self._affected = IdRangeTable(spark, f"{folder}/affected", "referral_id")
        self._milestones = IdRangeTable(spark, f"{folder}/milestones", "event_id")
        self._purchases = IdRangeTable(spark, f"{folder}/purchase_times", "purchase_id")

    def read(self) -> DataFrame:
        """Return the current fact table."""
        return self.fact.read().drop(INGESTED_AT)

    def apply(
        self,
        load_id: str,
        referrals: DataFrame,
        events: DataFrame,
        purchases: DataFrame,
    ) -> None:
        """Update the fact table with one load of the three raw tables."""
        if self.fact.has_applied(load_id):
            return
        if incomplete_loads := set(self._affected.loads) - {*self.fact.loads, load_id}:
            raise RuntimeError(
                f"load {incomplete_loads.pop()} stopped midway and must be applied again first"
            )

        purchase_times = purchases.select(
            "purchase_id", "user_id", "purchased_at", INGESTED_AT
        )
        with Scratch(self.spark) as scratch:
            new_events = scratch.keep(self._milestone_changes(events))
            new_purchases = scratch.keep(
                get_latest_records(purchase_times, "purchase_id")
            )
            # Finding the affected referrals requires the record versions that this load overwrites. Persist
            # those referrals before updating the state tables, so that an interruption cannot lose them.
            self._affected.replace_all(
                load_id,
                self._affected_by(referrals, new_events, new_purchases, scratch),
            )
            run_concurrently(
                self.spark,
                lambda: self._milestones.upsert(
                    load_id, new_events, key=["event_id"], version=INGESTED_AT
                ),
                lambda: self._purchases.upsert(
                    load_id, new_purchases, key=["purchase_id"], version=INGESTED_AT
                ),
            )
        self.fact.upsert(
            load_id, self._recomputed(self._affected.read()), key=["referral_id"]
        )

    def _milestone_changes(self, events: DataFrame) -> DataFrame:
        """Return the load's latest record per milestone event, or a tombstone if it is no longer a milestone."""
        columns = [
            F.when(marts.is_milestone(), F.col(name)).alias(name)
            for name in marts.MILESTONE_EVENT_COLUMNS
        ]
        ids = events.filter(marts.is_milestone()).select("event_id")
        if self._milestones.exists:
            ids = ids.union(self._milestones.read_beside(events).select("event_id"))
        changes = lookup_join(
            events.select("event_id", *columns, INGESTED_AT),
            ids.distinct(),
            "event_id",
            "left_semi",
        )
        return get_latest_records(changes, "event_id")

    def _affected_by(
        self,
        referrals: DataFrame,
        events: DataFrame,
        purchases: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Return the latest record of each referral affected by the incoming rows or the rows they replace."""
        versions = referrals.select(*TABLES["referrals"].names).withColumn(
            "referred_email", F.lower("referred_email")
        )
        if self.fact.exists:
            converted = (
                self.fact.read()
                .select("referral_id", "referred_user_id")
                .dropna(subset="referred_user_id")
            )
            replaced_events = self._milestones.read_beside(events).join(
                events, "event_id", "left_semi"
            )
            replaced_purchases = self._purchases.read_beside(purchases).join(
                purchases, "purchase_id", "left_semi"
            )
            buyers = (
                union_all([purchases, replaced_purchases])
                .selectExpr("user_id AS referred_user_id")
                .distinct()
            )
            affected_dfs = [
                versions,
                events,
                replaced_events,
                lookup_join(converted, buyers, "referred_user_id", "left_semi"),
            ]
            affected_ids = scratch.keep(
                union_all(df.select("referral_id") for df in affected_dfs).distinct()
            )
            existing = self.fact.read_beside(affected_ids).select(*versions.columns)
            versions = versions.unionByName(
                existing.join(affected_ids, "referral_id", "left_semi")
            )
        return get_latest_records(versions, "referral_id")

    def _recomputed(self, referrals: DataFrame) -> DataFrame:
        user_ids = referrals.selectExpr("referred_user_id AS user_id").distinct()
        history = [self._milestones.read(), self._purchases.read()]
        return marts.fct_referral(
            referrals,
            *[lookup_join(df, user_ids, "user_id", "left_semi") for df in history],
        )
