"""Line-level validation of landing CSV files before ingestion."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import split_csv_line, parse_value, unquote_csv_field
from tallyhouse.operators.ordering import with_row_index
from tallyhouse.sources.schemas import INGESTED_AT, INGESTED_ON, SOURCES, TABLES

ACCEPTED = "accepted"


class Feed(NamedTuple):
    """A feed definition: the source whose schema it follows and its required (non-null) columns."""

    source: str
    required: tuple[str, ...]


FEEDS = {
    "events": Feed("app_events", ("event_id", "user_id")),
    "purchases": Feed("purchases", ("purchase_id", "user_id", "product_id")),
}


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` if it is missing, in which case ``lines`` must come directly from ``read_landing_files``."""
    if "line_no" in lines.columns:
        return lines
    # A file scan always returns the lines within a split in order.
    with_read_order = lines.withColumn("_place", F.monotonically_increasing_id())
    indexed = with_row_index(
        with_read_order,
        "_before",
        by=["file_name"],
        block=F.col("split_start"),
        order=["_place"],
    )
    return indexed.withColumn("line_no", F.col("_before") + 1).select(
        *TABLES["landing_lines"].names
    )


def validate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Validate each non-header line of a feed, adding its ``outcome`` and, if accepted, its typed fields.

    The outcome is the first that applies: 'malformed' (invalid quoting or field count),
    'bad_value' (a field cannot be parsed as its type), 'missing_key' or 'accepted'. Values are not trimmed.
    """
    schema = SOURCES[FEEDS[feed].source]
    raw_values = F.struct(
        *[
            unquote_csv_field(F.get("fields", i)).alias(name)
            for i, name in enumerate(schema.names)
        ]
    )
    parsed_values = F.struct(
        *[
            parse_value(F.col(f"texts.{f.name}"), f.dataType).alias(f.name)
            for f in schema
        ]
    )
    bad_value_sql = " OR ".join(
        f"(texts.{name} IS NOT NULL AND record.{name} IS NULL)" for name in schema.names
    )
    missing_key_sql = " OR ".join(
        f"record.{name} IS NULL" for name in FEEDS[feed].required
    )
    outcome = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.expr(bad_value_sql), "bad_value")
        .when(F.expr(missing_key_sql), "missing_key")
        .otherwise(ACCEPTED)
    )
    return (
        with_line_numbers(lines)
        .filter((F.col("feed") == feed) & (F.col("line_no") > 1))
        .withColumn("fields", split_csv_line(F.col("line_text"), len(schema)))
        .withColumn("texts", raw_values)
        .withColumn("record", parsed_values)
        .withColumn("outcome", outcome)
        .withColumn("record", F.when(F.col("outcome") == ACCEPTED, F.col("record")))
        .select("file_name", "line_no", "landed_at", "line_text", "outcome", "record.*")
    )


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the accepted lines as typed fields with their source file metadata."""
    return validated.filter(F.col("outcome") == ACCEPTED).drop("line_text", "outcome")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection ``reason``."""
    return validated.filter(F.col("outcome") != ACCEPTED).selectExpr(
        "file_name", "line_no", "landed_at", "line_text", "outcome AS reason"
    )


def with_ingestion_metadata(lines: DataFrame, run_id: str) -> DataFrame:
    """Add the run ID and ingestion date for a raw table, using ``landed_at`` as the ingestion timestamp."""
    metadata_cols = {"run_id": F.lit(run_id), INGESTED_ON: F.to_date("landed_at")}
    return lines.withColumns(metadata_cols).withColumnRenamed("landed_at", INGESTED_AT)
