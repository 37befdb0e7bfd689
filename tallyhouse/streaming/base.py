"""Base class and helpers for streaming jobs.

Rows can arrive weeks late and clock skew can put timestamps years ahead, so any watermark would drop
valid rows. Without one, Spark's state store would retain every ID ever seen. The jobs therefore keep
their state in partitioned tables: each micro-batch reads only the affected partitions and writes
only the changed rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.schemas import TABLES
from tallyhouse.sources.tables import BYTES_PER_BATCH, file_stream, table_path


class StreamJob(ABC):
    """Updates the tables in ``folder`` from a stream, applying each micro-batch exactly once.

    The checkpoint is stored in the same directory, so a restarted job resumes where the previous run
    stopped. Spark then replays the unfinished batch, and tables that already committed it skip it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent so it can be retried after a failure at any point."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def replay(
        self, data_dir: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Backfill from a stored table by streaming it in place, in size-limited micro-batches."""
        # File streams require a directory or a glob. This glob matches only the table, whether file or directory.
        pattern = table_path(data_dir, f"{{{table}}}")
        return self.catch_up(
            read_table_stream(self.spark, pattern, table, bytes_per_batch)
        )


def read_table_stream(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the schema of input table ``name``."""
    return file_stream(spark, bytes_per_batch).schema(TABLES[name]).parquet(path)
