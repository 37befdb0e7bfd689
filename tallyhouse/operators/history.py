"""Type 2 slowly changing dimensions (SCD2): one row per record version, built from periodic full extracts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_adjacent_value, with_running_aggregate
from tallyhouse.sources.tables import store


def compute_scd2_changes(
    extracts: DataFrame,
    key: str,
    attributes: Sequence[str],
    history: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = store,
) -> DataFrame:
    """Return the SCD2 rows to upsert: new versions from ``extracts`` and the ``history`` versions they close.

    A new version starts whenever an attribute differs from the record's previous extract; records missing
    from an extract are left unchanged. Extracts no newer than the record's current version are ignored,
    so reprocessing one returns no rows. ``materialize`` persists the intermediate tables the result reads.
    """
    snapshots = extracts.select(
        key, F.col("extracted_at").alias("valid_from"), *attributes
    ).distinct()
    snapshots = snapshots.withColumn("version_no", F.lit(None).cast("int"))
    if history is not None:
        current = history.filter("is_current").select(*snapshots.columns)
        joined = lookup_join(
            snapshots,
            current.selectExpr(key, "valid_from AS current_from"),
            key,
            probe=extracts,
        )
        new_snapshots = joined.filter(
            "current_from IS NULL OR valid_from > current_from"
        )
        snapshots = current.unionByName(new_snapshots.drop("current_from"))

    values = F.struct(*attributes)
    window_args = {"by": [key], "order": ["valid_from"]}
    lagged = with_adjacent_value(
        snapshots,
        "previous",
        values,
        step=-1,
        probe=extracts,
        keep=materialize,
        **window_args,
    )
    changes = materialize(
        lagged.filter(~values.eqNullSafe(F.col("previous"))).drop("previous")
    )
    versions = with_adjacent_value(
        changes,
        "valid_to",
        F.col("valid_from"),
        step=1,
        keep=materialize,
        **window_args,
    )

    # An existing version seeds the running sum with its version number, and each new version adds one.
    increment = F.coalesce("version_no", F.lit(1))
    return (
        with_running_aggregate(
            versions,
            "earlier",
            F.sum,
            increment,
            block=F.to_date("valid_from"),
            **window_args,
        )
        .filter("version_no IS NULL OR valid_to IS NOT NULL")
        .select(
            key,
            (coalesce_zero("earlier") + increment).cast("int").alias("version_no"),
            *attributes,
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )
