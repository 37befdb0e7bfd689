"""Store a snapshot table as a patch on an earlier snapshot, to avoid copying unchanged rows::

    <table>.parquet.patch/keys/        keys of the base rows that are deleted or replaced
    <table>.parquet.patch/rows/        new and replacement rows
    <table>.parquet.patch/base.json    base table path and key column, written last

Patches are cumulative, and the base is always a full table. A read therefore takes one join
regardless of the number of runs, and the base must be retained as long as its patches are.
"""

import json

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyhouse.sources.files import Location
from tallyhouse.sources.key_filter import filter_by_keys, exclude_keys

PATCH_SUFFIX = ".patch"


class Patch:
    """A handle to the patch for the table at ``table_path``. The patch may not exist."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.table_path = table_path
        self._folder = Location(spark, table_path + PATCH_SUFFIX)
        self._description = self._folder / "base.json"

    def exists(self) -> bool:
        """Return whether a fully written patch exists for the table."""
        return self._description.exists()

    def read(self, reader: DataFrameReader) -> DataFrame:
        """Read the table, whether it is stored as a patch or in full."""
        if not self.exists():
            return reader.parquet(self.table_path)
        base_path, key = self._base_and_key()
        patch_df = reader.parquet((self._folder / "rows").path)
        return _replace_rows_by_key(
            reader.parquet(base_path), self._part("keys"), patch_df, key
        )

    def write(
        self, previous_path: str, key: str, keys: DataFrame, rows: DataFrame
    ) -> None:
        """Write a patch on the table at ``previous_path`` that replaces the rows matching ``keys`` with ``rows``."""
        previous_patch = Patch(self.spark, previous_path)
        keys = keys.select(key)
        base_path = Location(self.spark, previous_path).uri
        if previous_patch.exists():
            base_path, _ = previous_patch._base_and_key()
            rows = _replace_rows_by_key(previous_patch._part("rows"), keys, rows, key)
            keys = keys.union(previous_patch._part("keys"))
        # Drop keys that are not in the base: they replace nothing and would slow the join on every read.
        keys = filter_by_keys(self.spark.read.parquet(base_path).select(key), keys)
        for name, df in {"keys": keys.distinct(), "rows": rows}.items():
            (self._folder / name).require_replaceable()
            df.write.mode("overwrite").parquet((self._folder / name).path)
        self._description.write_text(json.dumps({"base": base_path, "key": key}))

    def unshared_rows(self, previous_path: str) -> tuple[DataFrame, DataFrame] | None:
        """Return the table at ``previous_path`` and this table, excluding base rows that are unchanged in both.

        Returns None if the tables have no common base.
        """
        if not self.exists():
            return None
        previous_patch, (base_path, key) = (
            Patch(self.spark, previous_path),
            self._base_and_key(),
        )
        base_df = self.spark.read.parquet(base_path)
        if not previous_patch.exists():
            is_base = Location(self.spark, previous_path).uri == base_path
            return (
                (
                    filter_by_keys(base_df, self._part("keys")),
                    self._applied_to(base_df.limit(0), key),
                )
                if is_base
                else None
            )
        if previous_patch._base_and_key() != (base_path, key):
            return None
        affected_df = filter_by_keys(
            base_df, self._part("keys").union(previous_patch._part("keys"))
        )
        return previous_patch._applied_to(affected_df, key), self._applied_to(
            affected_df, key
        )

    def _applied_to(self, df: DataFrame, key: str) -> DataFrame:
        return _replace_rows_by_key(df, self._part("keys"), self._part("rows"), key)

    def _base_and_key(self) -> tuple[str, str]:
        metadata = json.loads(self._description.read_text())
        return metadata["base"], metadata["key"]

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self._folder / name).path)


def _replace_rows_by_key(
    df: DataFrame, keys: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    return exclude_keys(df, keys.toDF(key)).unionByName(rows, allowMissingColumns=True)
