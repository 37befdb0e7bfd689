"""Detect warehouse schema drift between consecutive runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_previous_values
from tallyhouse.operators.runs import documents, run_day, get_run_ids

# Maps schema name to table name to the table's ordered columns.
SNAPSHOT_FIELDS = "schemas map<string, map<string, array<struct<column string, type string, nullable string>>>>"

CHANGES = ("added", "removed", "changed")


def _explode_tables(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per table, with its ``columns`` as an array."""
    other_columns = [name for name in snapshots.columns if name != "schemas"]
    return snapshots.select(
        *other_columns, F.explode("schemas").alias("schema_name", "tables")
    ).select(
        *other_columns,
        "schema_name",
        F.explode("tables").alias("table_name", "columns"),
    )


def build_schema_history(artifacts: DataFrame) -> DataFrame:
    """Flatten every readable schema snapshot into one row per run, table and column."""
    return (
        _explode_tables(documents(artifacts, "schema", SNAPSHOT_FIELDS))
        .select(
            "run_id",
            "schema_name",
            "table_name",
            F.posexplode("columns").alias("place", "entry"),
        )
        .selectExpr(
            "run_id",
            "schema_name",
            "table_name",
            "place + 1 AS ordinal",
            "entry.column AS column_name",
            "entry.type AS data_type",
            "entry.nullable",
        )
    )


def _pair_consecutive_schemas(artifacts: DataFrame) -> DataFrame:
    """Return each changed table's ``old`` and ``new`` columns for consecutive runs that both have a snapshot."""
    runs = with_previous_values(
        get_run_ids(artifacts), "before", "run_id", 1, block=run_day(), order=["run_id"]
    )
    run_pairs = runs.select("run_id", F.explode("before").alias("prev_run_id"))
    non_empty_artifacts = artifacts.filter(F.col("body").rlike(r'\A\s*\{\s*"'))
    snapshots = documents(non_empty_artifacts, "schema", SNAPSHOT_FIELDS).toDF(
        "taken_in", "schemas"
    )

    def get_snapshot(run_column: str) -> Column:
        return F.first(
            F.when(F.col("taken_in") == F.col(run_column), F.col("schemas")),
            ignorenulls=True,
        )

    changed_snapshots = (
        run_pairs.withColumn("taken_in", F.explode(F.array("run_id", "prev_run_id")))
        .join(snapshots, "taken_in")
        .groupBy("run_id", "prev_run_id")
        .agg(
            get_snapshot("prev_run_id").alias("old"),
            get_snapshot("run_id").alias("new"),
            F.count("*").alias("taken"),
        )
        .filter("taken = 2")
        # Most runs have no schema changes, so filter them out before exploding their tables.
        .filter("NOT to_json(old) <=> to_json(new)")
        .selectExpr(
            "run_id",
            "prev_run_id",
            "stack(2, false, old, true, new) AS (is_new, schemas)",
        )
    )

    def get_columns(condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col("columns"))), F.array())

    return (
        _explode_tables(changed_snapshots)
        .groupBy(
            "run_id",
            "prev_run_id",
            F.concat_ws(".", "schema_name", "table_name").alias("table_name"),
        )
        .agg(
            get_columns(~F.col("is_new")).alias("old"),
            get_columns(F.col("is_new")).alias("new"),
        )
        .filter("old != new")
    )


def _diff_schemas(artifacts: DataFrame) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` arrays of (old, new) entries for each drifted table."""
    old, new = F.col("old"), F.col("new")

    def find_last_by_name(entries: Column, name: Column) -> Column:
        return F.element_at(
            F.filter(entries, lambda entry: entry["column"].eqNullSafe(name)), -1
        )

    def build_change(old_entry: Column, new_entry: Column) -> Column:
        return F.struct(old_entry.alias("old"), new_entry.alias("new"))

    def null_like(column: Column) -> Column:
        return F.when(F.lit(False), column)

    common_columns = F.transform(
        F.array_intersect("old.column", "new.column"),
        lambda name: build_change(
            find_last_by_name(old, name), find_last_by_name(new, name)
        ),
    )
    return _pair_consecutive_schemas(artifacts).select(
        "run_id",
        "prev_run_id",
        "table_name",
        F.transform(
            F.array_except(new, old),
            lambda entry: build_change(null_like(entry), entry),
        ).alias("added"),
        F.transform(
            F.array_except(old, new),
            lambda entry: build_change(entry, null_like(entry)),
        ).alias("removed"),
        F.filter(common_columns, lambda pair: pair["old"] != pair["new"]).alias(
            "changed"
        ),
    )


def schema_drift(artifacts: DataFrame) -> DataFrame:
    """Return the columns added, removed and changed between each run and the previous one.

    Tables are compared as sets of (column, type, nullable) entries, so column order is ignored and a type
    change is reported as added, removed and changed at once. Run pairs missing a snapshot are skipped.
    """
    key_columns = ["run_id", "prev_run_id", "table_name"]
    return (
        _diff_schemas(artifacts)
        .unpivot(key_columns, list(CHANGES), "change", "entries")
        .select(*key_columns, "change", F.inline("entries"))
        .selectExpr(
            *key_columns,
            "change",
            "coalesce(new.column, old.column) AS column_name",
            "old.type AS old_type",
            "old.nullable AS old_nullable",
            "new.type AS new_type",
            "new.nullable AS new_nullable",
        )
    )


def summarize_schema_drift(artifacts: DataFrame) -> DataFrame:
    """Count the columns added, removed and changed per run and drifted table."""
    counts = _diff_schemas(artifacts).withColumns(
        {name: F.size(name).cast("bigint") for name in CHANGES}
    )
    return counts.filter(F.greatest(*CHANGES) > 0)
