"""Exactly-once ingestion of landing files into the raw tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import landing
from tallyhouse.operators.deliveries import get_latest_by_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import map_concurrently
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.schemas import INGESTED_AT, INGESTED_ON, TABLES, id_column
from tallyhouse.sources.tables import Scratch


class LandingIntake:
    """Append-only raw and quarantine tables per feed, recording each row's source file, run ID and ingestion time.

    Each run first claims all unclaimed files. If it is interrupted before appending them,
    the next call completes the append.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw, self.quarantine = (
            {
                feed: PartitionedTable(spark, f"{folder}/{feed}/{kind}", INGESTED_ON)
                for feed in landing.FEEDS
            }
            for kind in ("raw", "quarantine")
        )
        self._claims = PartitionedTable(spark, f"{folder}/files", "landed_on")

    @property
    def runs(self) -> list[str]:
        """The IDs of all ingestion runs, oldest first."""
        return self._claims.loads

    def take_in(self, run_id: str, lines: DataFrame) -> None:
        """Ingest lines from new files. Files are identified by name and must not change after landing."""
        lines = landing.with_line_numbers(lines)
        files = lines.groupBy("file_name").agg(
            F.to_date(F.min("landed_at")).alias("landed_on")
        )
        if self._claims.exists:
            files = files.join(self._claims.read(), "file_name", "left_anti")
        self._claims.append(run_id, files)
        for run in self.runs:
            if pending_feeds := [
                feed
                for feed, table in self.quarantine.items()
                if not table.has_applied(run)
            ]:
                claimed_lines = lookup_join(
                    lines, self._claims.read_loads([run]), "file_name", "left_semi"
                )
                map_concurrently(
                    self.spark, partial(self._append, run, claimed_lines), pending_feeds
                )

    def deliveries(self, feed: str, run_ids: Collection[str]) -> DataFrame:
        """Return the latest valid record per ID from the given runs, in the source table's schema."""
        source = landing.FEEDS[feed].source
        sort_key = F.struct(INGESTED_AT, "file_name", "line_no")
        return get_latest_by_key(
            self.raw[feed].read_loads(run_ids), id_column(source), sort_key
        ).select(*TABLES[source].names)

    def _append(self, run_id: str, lines: DataFrame, feed: str) -> None:
        with Scratch(self.spark) as scratch:
            validated = scratch.keep(landing.validate_lines(lines, feed))
            self.raw[feed].append(
                run_id,
                landing.with_ingestion_metadata(
                    landing.get_accepted_lines(validated), run_id
                ),
            )
            self.quarantine[feed].append(
                run_id,
                landing.with_ingestion_metadata(
                    landing.get_rejected_lines(validated), run_id
                ),
            )
