"""Export the six sources to CSV and load CSV exports into raw tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import cast_to_source_schema
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_files import csv_path, find_export, read_csv, write_csv
from tallyhouse.sources.schemas import INGESTED_AT, SOURCES, TEXT
from tallyhouse.sources.tables import store, table_path


def export_sources(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    folder: str,
    gzip: bool = False,
) -> None:
    """Write each source's declared columns as CSV, in the layout that ``read_exports`` expects."""
    map_concurrently(
        spark,
        lambda name: write_csv(
            cast_to_source_schema(sources[name], name), csv_path(folder, name), gzip
        ),
        sources,
    )


def read_export(
    spark: SparkSession, folder: str, source: str, multiline: bool = True
) -> DataFrame:
    """Read a source's CSV export and cast it to the declared schema, matching columns by header name.

    Undeclared columns are appended as strings, so they reach the raw table and show up as schema drift.
    """
    return cast_to_source_schema(
        read_csv(spark, find_export(spark, folder, source), multiline=multiline),
        source,
        keep_others=True,
    )


def read_exports(
    spark: SparkSession, folder: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Read all six exports, failing fast on a missing file or column before any table is modified."""
    return map_concurrently(
        spark, lambda source: read_export(spark, folder, source, multiline), SOURCES
    )


def ingest_raw(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    raw_dir: str,
    loaded_at: datetime,
) -> dict[str, DataFrame]:
    """Overwrite and return the raw tables, setting each row's ingestion timestamp to ``loaded_at``."""

    def load_source(name: str) -> DataFrame:
        df = cast_to_source_schema(sources[name], name, keep_others=True).withColumn(
            INGESTED_AT, timestamp(loaded_at)
        )
        return store(df, table_path(raw_dir, name))

    return map_concurrently(spark, load_source, sources)


def profile_raw(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw table's row count, null count and total string length to help detect corrupt loads."""
    profiles = []
    for name, df in raw.items():
        null_count_sql = " + ".join(
            f"int({column} IS NULL)" for column in SOURCES[name].names
        )
        text_lengths = [
            total(F.length(field.name))
            for field in SOURCES[name]
            if field.dataType == TEXT
        ]
        profiles.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                total(F.expr(null_count_sql)).alias("null_cells"),
                sum(text_lengths, F.lit(0).cast("bigint")).alias("text_chars"),
                F.max(INGESTED_AT).alias("ingested_at"),
            )
        )
    return union_all(profiles)
