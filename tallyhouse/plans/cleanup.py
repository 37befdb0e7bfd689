"""Write cleaned sources and their quarantined rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleanup import REASON_COLUMN, screen
from tallyhouse.operators.joins import union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import Scratch, literal_table, store, table_path


class CleanedSource(NamedTuple):
    """A source's raw input and the valid and quarantine tables written from it."""

    delivered: DataFrame
    kept: DataFrame
    quarantined: DataFrame


def clean_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> dict[str, CleanedSource]:
    """Write each source's valid rows to ``<folder>/kept`` and its invalid rows to ``<folder>/quarantine``.

    ``<folder>/kept`` can be used as a data folder; marts built from it pass all not-null and uniqueness checks.
    """

    def clean_source(name: str) -> CleanedSource:
        with Scratch(spark) as scratch:
            validated = scratch.keep(screen(sources[name], name))
            return CleanedSource(
                sources[name],
                store(
                    validated.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN),
                    table_path(f"{folder}/kept", name),
                ),
                store(
                    validated.filter(F.isnotnull(REASON_COLUMN)),
                    table_path(f"{folder}/quarantine", name),
                ),
            )

    return map_concurrently(spark, clean_source, sources)


def summarize_cleanup(cleaned: Mapping[str, CleanedSource]) -> DataFrame:
    """Count the input, superseded, quarantined and kept rows for each source."""
    tagged = union_all(
        df.select(F.lit(name).alias("table_name"), F.lit(category).alias("part"))
        for name, source in cleaned.items()
        for category, df in source._asdict().items()
    )
    input_count, valid_count, quarantined_count = (
        F.count_if(F.col("part") == category) for category in CleanedSource._fields
    )
    table_names = literal_table(tagged.sparkSession, zip(cleaned), "table_name string")
    return (
        union_all([tagged, table_names])
        .groupBy("table_name")
        .agg(
            input_count.alias("rows_in"),
            (input_count - valid_count - quarantined_count).alias("superseded"),
            quarantined_count.alias("quarantined"),
            valid_count.alias("kept"),
        )
    )
