"""Erase data subjects' personal data from all tables and landing files under the given folders.

Only files that contain their data are rewritten, and each is replaced atomically. An interrupted
job leaves every file either unchanged or fully redacted, so it is safe to rerun.

This is the only job that modifies published snapshots. Pause their readers and writers while it runs.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.privacy import (
    ANONYMIZED,
    ERASED,
    DataSubjects,
    redact,
    find_residual_pii,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources import csv_files
from tallyhouse.sources.files import TABLE_ENTRY_PATTERN, Location, ManagedFolder
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import Scratch, literal_table

REPORT_SCHEMA = """
    path string, rows_before bigint, erased bigint, anonymized bigint, rows_after bigint,
    files_rewritten bigint, residue bigint
"""

# Metadata this library and Spark write alongside tables: markers, journals, run artifacts, and stream and model state.
CONTROL_FILE_PATTERN = re.compile(
    r"_SUCCESS|\..*\.crc|(\d{10}|base|(manifest|results|schema)_.*)\.json|run_.*\.log"
)
MODEL_METADATA_PATTERN = re.compile(r".*/models/.*/metadata")
STREAM_CHECKPOINT_ENTRIES = {"offsets", "commits", "metadata"}

READ_OPTIONS = {
    "csv": {**csv_files.READ_OPTIONS, "multiLine": True},
    "text": {"pathGlobFilter": "*.csv"},
}
WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS}


class DataStore(NamedTuple):
    """A table, single file or landing directory. ``format`` is None if this job cannot read it."""

    place: Location
    format: str | None


class ErasureIncomplete(RuntimeError):
    """Raised when personal data may remain in some stores. All others were redacted; see ``report`` for details."""

    def __init__(self, report: DataFrame, paths: Sequence[str]):
        super().__init__(f"personal data may be left in {', '.join(paths)}")
        self.report = report


def erase_personal_data(
    spark: SparkSession,
    folders: Iterable[str],
    subjects: DataSubjects,
    last: Sequence[str] = (),
    landing_dirs: Sequence[str] = (),
) -> DataFrame:
    """Redact the subjects in all Parquet and CSV under ``folders`` and ``landing_dirs``, and report on each store.

    CSV files in ``landing_dirs`` may be malformed, so the subjects' lines are dropped without parsing them.
    ``residue`` counts the ``find_residual_pii`` matches after redaction. ``ErasureIncomplete`` is raised
    if there are any, or if a file could not be read, in which case its counts are null.

    An interrupted erasure can be rerun as long as its subjects can still be looked up. Pass the tables
    used for that lookup as ``last``; they are redacted after all others, in the order given.
    """
    landing_uris = {Location(spark, folder).uri for folder in landing_dirs}
    with Scratch(spark) as scratch:
        # Materialize the subjects first, as they may be derived from tables that are about to be rewritten.
        subjects = DataSubjects(*map(scratch.keep, subjects))
        stores = {
            store.place.uri: store
            for folder in [*folders, *landing_dirs]
            for store in _discover_stores(Location(spark, folder), landing_uris)
            if store.place.parent.uri != scratch.uri
        }
        deferred_stores = [
            stores.pop(uri)
            for uri in (Location(spark, path).uri for path in last)
            if uri in stores
        ]
        counts = map_concurrently(
            spark, lambda store: _redact_store(store, subjects), stores.values()
        )
        counts |= {store: _redact_store(store, subjects) for store in deferred_stores}
    report = literal_table(
        spark,
        [(store.place.path, *metrics) for store, metrics in counts.items()],
        REPORT_SCHEMA,
    )
    if incomplete_paths := [
        store.place.path
        for store, (*_, residual_count) in counts.items()
        if residual_count != 0
    ]:
        raise ErasureIncomplete(report, incomplete_paths)
    return report


def _discover_stores(
    location: Location, landing_uris: set[str], in_landing: bool = False
) -> Iterator[DataStore]:
    """Recursively yield every store at or under ``location`` that could contain rows."""
    if not location.is_folder():
        suffix = location.name.rpartition(".")[2]
        is_hidden = location.name.startswith(("_", "."))
        if not CONTROL_FILE_PATTERN.fullmatch(location.name) and (
            is_hidden or not (in_landing and suffix == "csv")
        ):
            yield DataStore(
                location,
                suffix if suffix in ("parquet", "csv") and not is_hidden else None,
            )
        return
    names = [
        name for name in location.names() if not CONTROL_FILE_PATTERN.fullmatch(name)
    ]
    if STREAM_CHECKPOINT_ENTRIES <= set(names) or MODEL_METADATA_PATTERN.fullmatch(
        location.uri
    ):
        return
    if location.uri in landing_uris:
        in_landing = True
        yield DataStore(location, "text")
    elif names and not in_landing and all(map(TABLE_ENTRY_PATTERN.fullmatch, names)):
        yield DataStore(
            location,
            (
                "csv"
                if any(name.endswith(".csv") for name in [location.name, *names])
                else "parquet"
            ),
        )
        # Spark skips hidden folders, which may hold data from an interrupted write, so scan them separately.
        names = [name for name in names if name.startswith(("_", "."))]
    elif {"journal", "data"} <= set(names):
        # Purge superseded rows so that erasing a row cannot restore an older version of it.
        PartitionedTable(location.spark, location.path).drop_hidden_rows()
    for name in names:
        yield from _discover_stores(location / name, landing_uris, in_landing)


def _redact_store(store: DataStore, subjects: DataSubjects) -> tuple[int | None, ...]:
    if store.format is None:
        return (None,) * 6
    try:
        df = _read(store)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return (0,) * 6
        raise
    outcome_counts = [
        F.count_if(F.col("redaction") == outcome).alias(outcome)
        for outcome in (ERASED, ANONYMIZED)
    ]
    by_file = redact(df, subjects).rollup("_file").agg(F.count("*"), *outcome_counts)
    # Collect one row per affected file, plus the rollup's grand total, whose file name is null.
    file_counts = {
        file: counts
        for file, *counts in by_file.filter(
            "_file IS NULL OR erased + anonymized > 0"
        ).collect()
    }
    totals = file_counts.pop(None, (0, 0, 0))
    # Preserve each file's compression: it keeps its name, and readers infer the codec from the extension.
    for gzip in (False, True):
        if files := [file for file in file_counts if file.endswith(".gz") == gzip]:
            _rewrite(
                store, df.filter(F.col("_file").isin(*files)), files, subjects, gzip
            )
    redacted = _read(store).drop("_file", "_split")
    return (
        *totals,
        redacted.count(),
        len(file_counts),
        find_residual_pii(redacted, subjects).count(),
    )


def _read(store: DataStore) -> DataFrame:
    """Read a store without partition discovery, adding each row's file path and split offset."""
    reader = store.place.spark.read.options(
        **READ_OPTIONS.get(store.format, {}), recursiveFileLookup=True
    )
    df = reader.load(store.place.path, store.format, mergeSchema=True)
    df = df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
        }
    )
    return df.withColumnRenamed("value", "line_text") if store.format == "text" else df


def _rewrite(
    store: DataStore,
    df: DataFrame,
    files: Sequence[str],
    subjects: DataSubjects,
    gzip: bool,
) -> None:
    """Stage a redacted copy of each file, preserving row order, then replace the original with it."""
    options = {**WRITE_OPTIONS.get(store.format, {}), "maxRecordsPerFile": 0}
    if gzip:
        options["compression"] = "gzip"
    remaining = (
        redact(df.withColumn("_place", F.monotonically_increasing_id()), subjects)
        .filter(F.col("redaction") != ERASED)
        .withColumn("draft_of", F.md5("_file"))
        .repartition("draft_of")
        .sortWithinPartitions("draft_of", "_split", "_place")
        .drop("redaction", "_file", "_split", "_place")
    )
    staging_dir = ManagedFolder(store.place.parent, "_redacted")
    try:
        remaining.write.save(
            (staging_dir / "files").path,
            store.format,
            partitionBy="draft_of",
            **options,
        )
        for file in files:
            partition_dir = (
                staging_dir
                / "files"
                / f"draft_of={hashlib.md5(file.encode()).hexdigest()}"
            )
            if not partition_dir.exists():
                empty_output = staging_dir / "empty"
                remaining.drop("draft_of").limit(0).write.save(
                    empty_output.path, store.format, "ignore", **options
                )
                (partition_dir / "part-empty").write_bytes(
                    _get_single_part_file(empty_output).read_bytes()
                )
            Location(store.place.spark, unquote(file)).replace_content(
                _get_single_part_file(partition_dir)
            )
    finally:
        staging_dir.remove()


def _get_single_part_file(folder: Location) -> Location:
    (name,) = [name for name in folder.names() if name.startswith("part-")]
    return folder / name
