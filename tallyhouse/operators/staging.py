"""Staging layer: cast each source to its declared schema without adding or dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import checked_cast, named
from tallyhouse.sources.schemas import SOURCES

EMAIL_COLUMNS = {"app_users": "email", "referrals": "referred_email"}


def cast_to_source_schema(
    raw: DataFrame, source: str, keep_others: bool = False
) -> DataFrame:
    """Select a source's columns by name and cast them to their declared types. An invalid value fails the job."""
    actual_types = {field.name: field.dataType for field in raw.schema}
    declared_types = {field.name: field.dataType for field in SOURCES[source]}
    columns = [
        (
            name
            if actual_types.get(name) == data_type
            else checked_cast(name, data_type).alias(name)
        )
        for name, data_type in declared_types.items()
    ]
    extra_columns = [
        named(name)
        for name in actual_types
        if keep_others and name.lower() not in declared_types
    ]
    return raw.select(*columns, *extra_columns)


def stage(raw: DataFrame, source: str) -> DataFrame:
    """Cast a source to its schema and lowercase its emails, without trimming, filtering or deduplicating."""
    staged = cast_to_source_schema(raw, source)
    email_col = EMAIL_COLUMNS.get(source)
    return staged.withColumn(email_col, F.lower(email_col)) if email_col else staged
