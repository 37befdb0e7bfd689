"""Deduplicate records from sources with at-least-once delivery, keeping the latest version.

Each load contains one version of an id, so rows with the same id and ``_ingested_at`` are exact duplicates.
"""

from collections.abc import Sequence
from datetime import date, datetime
from operator import ge, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.rules import is_converted
from tallyhouse.functions.times import timestamp
from tallyhouse.sources.key_filter import split_by_keys
from tallyhouse.sources.schemas import INGESTED_AT, INGESTED_ON
from tallyhouse.sources.sizes import get_scanned_bytes

# Up to this size, shuffling the whole table is faster than two additional scans.
SHUFFLE_WHOLE_BYTES = 8 * 2**20


def filter_by_ingestion_time(
    df: DataFrame,
    since: datetime | date | None = None,
    before: datetime | date | None = None,
) -> DataFrame:
    """Return the rows ingested between ``since`` (inclusive) and ``before`` (exclusive).

    If the table has ``ingested_on``, partitions and files for other dates are pruned.
    """
    has_ingestion_date = INGESTED_ON in df.columns
    for bound, timestamp_op, date_op in ((since, ge, ge), (before, lt, le)):
        if bound is not None:
            df = df.filter(timestamp_op(F.col(INGESTED_AT), timestamp(bound)))
            if has_ingestion_date:
                df = df.filter(date_op(F.col(INGESTED_ON), F.to_date(timestamp(bound))))
    return df


def get_latest_by_key(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` value for each key.

    Uses an aggregate rather than a window, so rows are partially aggregated before the shuffle.
    """
    value_fields = [field for field in rows.schema if field.name != key]
    if any(field.dataType == StringType() for field in value_fields):
        row_struct = F.struct(*[field.name for field in value_fields])
        latest_df = (
            rows.groupBy(key)
            .agg(F.max_by(row_struct, order).alias("_row"))
            .select(key, "_row.*")
        )
    else:
        # Fixed-width columns allow hash aggregation, which avoids two sorts.
        latest_df = rows.groupBy(key).agg(
            *[F.max_by(field.name, order).alias(field.name) for field in value_fields]
        )
    return latest_df.select(*rows.columns)


def get_latest_records(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Return the last ingested record for each id. Pass ``columns`` to shuffle and return only those and the id."""
    if not columns:
        return get_latest_by_key(df, key, INGESTED_AT)
    return get_latest_by_key(
        df.select(key, *columns, INGESTED_AT), key, INGESTED_AT
    ).drop(INGESTED_AT)


def split_duplicates(
    df: DataFrame, key: str, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that need ``get_latest_records`` and those whose id is known to be unique.

    Only ids are shuffled to detect duplicates. Rows matching ``also`` always go into the first DataFrame.
    """
    if get_scanned_bytes(df) <= SHUFFLE_WHOLE_BYTES:
        return df, df.limit(0)
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    return split_by_keys(df, duplicate_keys.select(key), also)


def get_latest_matching_records(
    df: DataFrame, key: str, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the id and ``columns`` of records whose latest version matches ``condition``.

    Non-matching rows cannot be filtered out first, because they may supersede a matching row.
    Their values are set to null before the shuffle instead.
    """
    masked_columns = [F.when(condition, F.col(name)).alias(name) for name in columns]
    latest_df = get_latest_records(df, key, *masked_columns, condition.alias("_wanted"))
    return latest_df.filter("_wanted").drop("_wanted")


def conversions(referrals: DataFrame, *columns: str) -> DataFrame:
    """Return the ``referral_id`` and ``columns`` of referrals whose latest version is converted."""
    return get_latest_matching_records(
        referrals, "referral_id", is_converted(), columns
    )


def time_sort_key(time_column: str, key: str) -> Column:
    """Build a ``min_by`` sort key that orders by ``time_column`` with nulls last, then by ``key``."""
    return F.struct(F.col(time_column).isNull(), time_column, key)


def get_first_conversions(converted_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest converted referral for each ``referred_user_id``."""
    earliest = F.min_by(
        F.struct(*columns), time_sort_key("converted_at", "referral_id")
    ).alias("_first")
    return (
        converted_df.groupBy("referred_user_id")
        .agg(earliest)
        .select("referred_user_id", "_first.*")
    )
