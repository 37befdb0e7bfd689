"""A partitioned Parquet table with atomic, exactly-once loads.

Spark's dynamic partition overwrite is not atomic: an interrupted job can lose a partition, and a
partition that has become empty keeps its old rows. Instead, each load writes its changed partitions to
a new folder, then commits one journal record with the load id and the active folders::

    <path>/data/write=<unique name>/<partition column>=<value>/part-*.parquet
    <path>/journal/0000000001.json

Upserts are merge-on-read and write only the incoming rows. Superseded rows stay on disk and are
filtered out at read time, until ``compact`` rewrites their partitions without them.

A load is invisible to readers and reruns until it is committed. Use one writer at a time.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Journal, Location
from tallyhouse.sources.key_filter import split_by_keys
from tallyhouse.sources.sizes import fits_broadcast
from tallyhouse.sources.tables import (
    Scratch,
    collect_bounded,
    literal_table,
    partitioned_writer,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_PARTITION = 16

# Sizing for tables partitioned by id range. Block numbers wrap around at the maximum, which
# bounds the number of folders regardless of the id distribution.
IDS_PER_BLOCK_SETTING = "spark.tallyhouse.idsPerBlock"
MIN_IDS_PER_BLOCK = 2**22
ROWS_PER_BLOCK = 2**22
MAX_BLOCKS = 8192

# Tracks the partitions with superseded rows, and the folders of the upserts that superseded them.
EMPTY_MERGE_ON_READ_STATE = {"stale_partitions": [], "upsert_folders": []}

# A load is identified by a name or a streaming micro-batch id. Idempotent loads can use None.
LoadId = str | int | None


class PartitionedTable:
    """A table partitioned by ``partition_column``, a date or integer column.

    If ``derived_from`` is set to a SQL expression, the column is computed on write and dropped on
    read. The expression must depend only on the key, so that a row never changes partition. The first
    load records the partitioning, so an existing table can be opened by path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str | None = None,
        derived_from: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = Journal(Location(spark, f"{path}/journal"))
        self._state = {
            "number": 0,
            "partition_column": partition_column,
            "derived_from": derived_from,
            "loads": [],
            "load_folders": {},
            "last_batch": -1,
            "folders": {},
            **EMPTY_MERGE_ON_READ_STATE,
            **(self._journal.last() or {}),
        }
        self._column = self._state["partition_column"]
        self._derived_from = self._state["derived_from"]

    @property
    def exists(self) -> bool:
        """Whether any load has been applied."""
        return self._state["number"] > 0

    @property
    def loads(self) -> list[str]:
        """The named loads applied so far, oldest first."""
        return list(self._state["loads"])

    @property
    def folders(self) -> dict[str, list[str]]:
        """A mapping from each partition value to its active data folders."""
        return dict(self._state["folders"])

    def has_applied(self, load: LoadId) -> bool:
        """Return whether the load has already been committed."""
        return (
            load <= self._state["last_batch"]
            if isinstance(load, int)
            else load in self._state["loads"]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. The result is unaffected by later loads."""
        return self._visible(self._scan(self.folders))

    def read_dates(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read an inclusive date range, pruning other partitions before listing files."""
        return self._visible(self._scan(self._dates(first, last)))

    def read_loads(self, loads: Collection[str]) -> DataFrame:
        """Read the rows written by the named loads, without scanning any other load's files."""
        load_folders = {self._state["load_folders"][load] for load in loads}
        paths = [
            f"{self.path}/data/{folder}/{name}"
            for folder in load_folders
            for name in self._written(folder)
        ]
        return self._visible(self._files(paths).drop("_write"))

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the existing partitions that ``rows`` map to.

        Before the first load, returns an empty DataFrame with the schema of ``rows``.
        """
        if not self.exists:
            return rows.limit(0)
        return self._visible(self._scan(self._partitions_of(self._placed(rows))))

    def append(self, load: LoadId, rows: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        if not self.has_applied(load):
            self._commit(load, self._placed(rows), replacing=())

    def replace_all(self, load: LoadId, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        if not self.has_applied(load):
            self._commit(load, self._placed(rows), replacing=self.folders)

    def replace_dates(
        self, load: LoadId, rows: DataFrame, first: date, last: date = date.max
    ) -> None:
        """Overwrite an inclusive date range with ``rows``, clearing any dates in it that have no new rows."""
        if not self.has_applied(load):
            self.drop_hidden_rows()
            in_range_df = self._placed(rows).filter(
                F.col(self._column).between(first.isoformat(), last.isoformat())
            )
            self._commit(load, in_range_df, self._dates(first, last))

    def upsert(
        self,
        load: LoadId,
        changes_df: DataFrame,
        key: Sequence[str],
        version: str | None = None,
    ) -> None:
        """Insert or replace rows by ``key``, using null-safe equality. ``changes_df`` must have one row per key.

        The first key column must be an id or a name, and all upserts to a table must use the same key.
        If ``version`` is set, an existing row is replaced only by one with a greater value in that column.
        """
        if self.has_applied(load):
            return
        if not self.exists:
            self._commit(load, self._placed(changes_df), replacing=())
            return
        with Scratch(self.spark) as scratch:
            changes_df = scratch.keep(self._placed(changes_df))
            existing_df = self._candidates(changes_df, key[0])
            is_newer = (
                F.col(f"b.{version}") > F.col(f"a.{version}")
                if version
                else F.lit(True)
            )
            match_columns = [
                f"a.{name}" for name in dict.fromkeys([*key, self._column])
            ]
            matched_df = scratch.keep(
                _null_safe_join(existing_df, changes_df, key, "inner").select(
                    *match_columns, is_newer.alias("_newer")
                )
            )
            upserts_df = (
                _anti_join_keys(
                    changes_df, matched_df.filter("NOT _newer").select(*key)
                )
                if version
                else changes_df
            )
            self._commit(
                load,
                upserts_df,
                replacing=(),
                key=key,
                hiding_in=self._partitions_of(matched_df.filter("_newer")),
            )
        self.compact()

    def compact(self, max_folders: int | None = None) -> None:
        """Rewrite fragmented and stale partitions if any partition or the upsert backlog exceeds ``max_folders``."""
        max_folders = max_folders or MAX_FOLDERS_PER_PARTITION
        fragmented_partitions = {
            value
            for value, folders in self.folders.items()
            if len(folders) > max_folders
        }
        if fragmented_partitions or len(self._state["upsert_folders"]) > max_folders:
            self._rewrite(fragmented_partitions)

    def drop_hidden_rows(self) -> None:
        """Rewrite any stale partitions to remove rows superseded by upserts."""
        if self._state["stale_partitions"]:
            self._rewrite(())

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job can delete once no reader is using them."""
        data_dir = Location(self.spark, f"{self.path}/data")
        all_paths = {
            f"{data_dir.path}/{folder}/{name}"
            for folder in data_dir.names()
            for name in self._written(folder)
        }
        return sorted(all_paths - set(self._paths(self.folders)))

    def _rewrite(self, partitions: Collection[str]) -> None:
        """Rewrite the given partitions plus all stale ones, whose superseded rows could otherwise reappear."""
        partitions = {*partitions, *self._state["stale_partitions"]}
        self._commit(None, self._scan(partitions), partitions)

    def _dates(self, first: date, last: date) -> set[str]:
        return {
            value
            for value in self.folders
            if first.isoformat() <= value <= last.isoformat()
        }

    def _candidates(self, changes_df: DataFrame, key_column: str) -> DataFrame:
        """Return the existing rows that may match a key in ``changes_df``."""
        if self._derived_from:
            return self._scan(self._partitions_of(changes_df), for_keys=True)
        # Matches may be in any partition, but Parquet min/max statistics skip files outside the key range.
        min_key, max_key = changes_df.agg(F.min(key_column), F.max(key_column)).first()
        existing_df = self._scan(self.folders, for_keys=True)
        return existing_df.filter(
            F.col(key_column).between(min_key, max_key) | F.isnull(key_column)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self._column, F.expr(self._derived_from))
            if self._derived_from
            else rows
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop(self._column) if self._derived_from else rows

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        partitions_df = (
            rows.select(self._column)
            .distinct()
            .select(F.col(self._column).cast("string"))
        )
        return {value or NULL_PARTITION for (value,) in collect_bounded(partitions_df)}

    def _written(self, folder: str) -> list[str]:
        names = Location(self.spark, f"{self.path}/data/{folder}").names()
        return [name for name in names if name.startswith(f"{self._column}=")]

    def _paths(
        self, partitions: Collection[str], only_folders: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/data/{folder}/{self._column}={value}"
            for value in sorted(partitions)
            for folder in self._state["folders"].get(value, ())
            if only_folders is None or folder in only_folders
        ]

    def _scan(self, partitions: Collection[str], for_keys: bool = False) -> DataFrame:
        """Read the current rows of the given partitions. Only stale partitions need a merge-on-read join.

        If the join needs a shuffle, keys are joined first so that full rows are shuffled only if they may be
        superseded. Key-only scans (``for_keys``) skip this step because they would not benefit.
        """
        stale_partitions = set(partitions).intersection(self._state["stale_partitions"])
        df = self._files(self._paths(set(partitions) - stale_partitions))
        if stale_partitions:
            upsert_paths = self._paths(
                stale_partitions if self._derived_from else self.folders,
                self._state["upsert_folders"],
            )
            is_later_write = F.col("b._write") > F.col("a._write")
            key = self._state["key"]
            candidates_df = self._files(self._paths(stale_partitions))
            upsert_keys_df = self._files(upsert_paths).select(*key, "_write")
            if not (for_keys or fits_broadcast(upsert_keys_df)):
                superseded_keys_df = _null_safe_join(
                    candidates_df, upsert_keys_df, key, "left_semi", is_later_write
                ).select(*key)
                candidates_df, current_df = split_by_keys(
                    candidates_df, superseded_keys_df
                )
                df = df.unionByName(current_df)
            df = df.unionByName(
                _null_safe_join(
                    candidates_df, upsert_keys_df, key, "left_anti", is_later_write
                )
            )
        return df.drop("_write")

    def _files(self, paths: Sequence[str]) -> DataFrame:
        """Read all rows under ``paths``, adding each row's commit number as ``_write``."""
        if not self.exists:
            raise FileNotFoundError(f"no load has been applied to {self.path}")
        schema = StructType.fromJson(self._state["schema"]).add("write", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = (
            reader.parquet(*paths)
            if paths
            else literal_table(self.spark, [], schema.toDDL())
        )
        return df.selectExpr(
            *schema.names[:-1],
            "bigint(substr(substring_index(write, '-', 1), 2)) AS _write",
        )

    def _commit(
        self,
        load: LoadId,
        rows: DataFrame,
        replacing: Collection[str],
        key: Sequence[str] = (),
        hiding_in: Collection[str] = (),
    ) -> None:
        """Commit ``rows``, overwriting the ``replacing`` partitions and superseding key matches in ``hiding_in``."""
        folder = f"write=n{self._state['number'] + 1}-{uuid.uuid4().hex[:12]}"
        partitioned_writer(rows, self._column).parquet(f"{self.path}/data/{folder}")

        folders = {
            value: names
            for value, names in self.folders.items()
            if value not in replacing
        }
        for name in self._written(folder):
            value = name.partition("=")[2]
            folders[value] = [*folders.get(value, ()), folder]
        layout = {"schema": rows.schema.jsonValue(), "derived_from": self._derived_from}
        state = {**self._state, **layout, "folders": folders}
        if set(replacing).issuperset(state["stale_partitions"]):
            state |= EMPTY_MERGE_ON_READ_STATE
        if hiding_in:
            state["key"] = list(key)
            state["stale_partitions"] = sorted({*state["stale_partitions"], *hiding_in})
            state["upsert_folders"] = [*state["upsert_folders"], folder]
        if isinstance(load, int):
            state["last_batch"] = load
        elif load is not None:
            state["loads"] = [*self.loads, load]
            state["load_folders"] = {**state["load_folders"], load: folder}
        self._state = self._journal.append(state, after=self._state)


class IdRangeTable(PartitionedTable):
    """A table range-partitioned into blocks of consecutive ids, so loading recent ids touches few partitions.

    The block size is estimated from the ids in the first load. If that load is not representative of
    the table's eventual size, set ``spark.tallyhouse.idsPerBlock`` beforehand.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        super().__init__(spark, path, "id_block")
        self._id_column = id_column

    def _placed(self, rows: DataFrame) -> DataFrame:
        if not self._derived_from:
            ids_per_block = int(
                self.spark.conf.get(IDS_PER_BLOCK_SETTING, None)
                or self._fitting_span(rows)
            )
            self._derived_from = (
                f"pmod({self._id_column} div {ids_per_block}, {MAX_BLOCKS})"
            )
        return super()._placed(rows)

    def _fitting_span(self, rows: DataFrame) -> int:
        id_percentiles = F.percentile_approx(self._id_column, [0.01, 0.99], 1000)
        row_count, bounds = rows.agg(F.count("*"), id_percentiles).first()
        # Limit the first load to an eighth of the block numbers to leave room for growth.
        num_blocks = min(row_count // ROWS_PER_BLOCK + 4, MAX_BLOCKS // 8)
        return max(
            MIN_IDS_PER_BLOCK, (bounds[1] - bounds[0]) // num_blocks if bounds else 0
        )


def _anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``keys`` using null-safe equality. Only candidate matches are shuffled."""
    if fits_broadcast(keys):
        return _null_safe_join(rows, keys, keys.columns, "left_anti")
    candidates_df, unmatched_df = split_by_keys(rows, keys)
    return unmatched_df.union(
        _null_safe_join(candidates_df, keys, keys.columns, "left_anti")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    key_conditions = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in key]
    return left.alias("a").join(right.alias("b"), [*key_conditions, *conditions], how)
