"""Helpers for reading and writing Parquet tables and materializing intermediate results in shared storage."""

import atexit
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.session import is_local
from tallyhouse.sources.files import Location, ManagedFolder
from tallyhouse.sources.patches import Patch
from tallyhouse.sources.schemas import SOURCES, TABLES

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Safety limit for driver-side collects. Metadata such as partition and contract lists is far smaller.
MAX_COLLECTED_ROWS = 100_000

BYTES_PER_BATCH = 64 * 2**30


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``. The table may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return Patch(spark, table_path(folder, name)).read(spark.read.schema(TABLES[name]))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the given raw source tables (all six by default) into a dict keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def file_stream(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, includes files older than a week.

    Each micro-batch contains as many files as fit in ``bytes_per_batch``, and always at least one.
    """
    return spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).option(
        "maxFileAge", "36500d"
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Local sessions fall back to a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tallyhouse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(Path(temp_dir.name).as_uri())
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer partitioned by ``column``, rebalanced to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", column).write.partitionBy(column)


def store(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, overwriting any table at ``path``, and read the result back.

    Defaults to a new path in the shared directory. This truncates lineage in a way that survives
    executor loss and, unlike a checkpoint, gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    if path:
        Location(spark, path).require_replaceable()
    path = path or new_folder_path(spark)
    writer = partitioned_writer(rows, partition_by) if partition_by else rows.write
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


class Scratch(ManagedFolder):
    """Context manager for temporary tables in the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(Location(spark, shared_folder(spark)), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` for reuse in later steps. ``partition_by`` should be a low-cardinality column."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(rows: DataFrame, limit: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect a small result, such as settings or partition names. Raise ``ValueError`` above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} rows of {rows.columns}")
    return collected
