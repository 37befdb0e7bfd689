"""Streaming jobs that ingest events into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import landing
from tallyhouse.operators.deliveries import get_latest_records, split_duplicates
from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.partitioned import PartitionedTable, IdRangeTable
from tallyhouse.sources.schemas import INGESTED_AT, INGESTED_ON, SOURCES
from tallyhouse.sources.tables import Scratch
from tallyhouse.streaming.base import StreamJob


class LandingIngest(StreamJob):
    """Appends a feed's valid landing lines to a raw table and its invalid lines to a quarantine table.

    Both tables are partitioned by ingestion date and record each row's source file, line number and run ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: str = "events",
        run_id: str | None = None,
    ):
        super().__init__(spark, folder)
        self.feed = feed
        self.run_id = run_id or spark.sparkContext.applicationId
        self.raw = PartitionedTable(spark, f"{folder}/raw", INGESTED_ON)
        self.quarantine = PartitionedTable(spark, f"{folder}/quarantine", INGESTED_ON)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            lines_df = scratch.keep(landing.validate_lines(batch_df, self.feed))
            run_concurrently(
                self.spark,
                lambda: self.raw.append(
                    batch_id,
                    landing.with_ingestion_metadata(
                        landing.get_accepted_lines(lines_df), self.run_id
                    ),
                ),
                lambda: self.quarantine.append(
                    batch_id,
                    landing.with_ingestion_metadata(
                        landing.get_rejected_lines(lines_df), self.run_id
                    ),
                ),
            )
        run_concurrently(self.spark, self.raw.compact, self.quarantine.compact)

    def read(self) -> DataFrame:
        """Return every line with its validation outcome, plus its parsed fields if it was accepted."""
        accepted_df = self.raw.read().withColumn("outcome", F.lit(landing.ACCEPTED))
        rejected_df = self.quarantine.read().withColumnRenamed("reason", "outcome")
        fields = SOURCES[landing.FEEDS[self.feed].source].names
        return union_all([accepted_df, rejected_df]).select(
            "file_name", "line_no", "outcome", *fields, INGESTED_AT
        )


class EventDedup(StreamJob):
    """Deduplicates the at-least-once event stream by upserting the latest ingested record for each event."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = IdRangeTable(spark, f"{folder}/events", "event_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        duplicates_df, unique_df = split_duplicates(batch_df, "event_id")
        latest_df = unique_df.union(get_latest_records(duplicates_df, "event_id"))
        self.events.upsert(batch_id, latest_df, key=["event_id"], version=INGESTED_AT)

    def read(self) -> DataFrame:
        return self.events.read()
