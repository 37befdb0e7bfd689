"""Read and write CSV files with a header, quotes escaped by doubling, and nulls as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.functions.parsing import CSV_FIELD
from tallyhouse.functions.times import EPOCH, timestamp
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import SHORT_NAMES
from tallyhouse.sources.tables import file_stream

# About 100 MB of text.
ROWS_PER_FILE = 1_000_000

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a DataFrame as a folder of CSV files. Values are preserved, except that empty strings become null.

    ``gzip`` files are not splittable, but each file is capped at ``ROWS_PER_FILE`` rows.
    """
    Location(df.sparkSession, path).require_replaceable()
    writer = df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", compression="gzip" if gzip else None)


def read_csv(
    spark: SparkSession, path: str, *, infer: bool = False, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder using its header for column names. Columns are strings unless ``infer`` is set.

    Schema inference would turn the zip code 01234 into a number. The job fails on mismatched headers,
    empty or duplicate column names, unbalanced quotes, and records with the wrong number of fields.

    File splits are read in parallel, and only multiline records are shuffled. Detecting them takes two
    extra scans; pass ``multiline=False`` to skip these when no value contains a newline. To keep splits
    consistent across scans, ``spark.sql.files.minPartitionNum`` is pinned to its current default if unset.
    """
    native_df = spark.read.csv(
        path, multiLine=multiline, inferSchema=infer, **READ_OPTIONS
    )
    if not multiline:
        return native_df
    # Spark's native multiline reader cannot split files, so only its schema is used.
    column_names = native_df.columns
    record = F.col("record")
    # Reject the Unicode noncharacter U+FFFF, which ``from_csv`` would treat as a line separator.
    validated_record = F.when(
        record.contains("\uffff"), _invalid_value_error("record", path)
    ).otherwise(record)
    string_schema = ", ".join(f"c{i} string" for i in range(len(column_names)))
    fields = F.from_csv(
        validated_record, F.lit(string_schema), {"escape": '"', "mode": "FAILFAST"}
    )
    is_header_mismatch = (
        F.lower(F.replace(record, F.lit('"')))
        != ",".join(column_names).replace('"', "").lower()
    )
    header_check = F.when(is_header_mismatch, _invalid_value_error("header", path))
    # The generator blocks predicate pushdown, so downstream filters never run on headers or blank lines.
    parsed_fields = F.inline(
        F.when(F.col("is_header"), header_check).otherwise(F.array(fields))
    )
    typed_columns = [
        F.col(f"c{i}").cast(field.dataType) for i, field in enumerate(native_df.schema)
    ]
    return (
        _records(spark, path)
        .select(parsed_fields)
        .select(typed_columns)
        .toDF(*column_names)
    )


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Reassemble lines into CSV records, returning the ``record`` text and an ``is_header`` flag.

    Embedded quotes are doubled, so a line with an odd quote count opens or closes a multiline record.
    The number of such lines preceding a line therefore identifies the record it belongs to.
    """
    lines_df = _lines(spark, path)
    line = F.col("value")
    is_continuation = F.col("odd_before") % 2 == 1
    is_single_line = ~is_continuation & ~F.col("is_odd")
    # Fail fast on a misplaced quote instead of collecting the rest of the file into one record.
    fragment = F.when(
        is_continuation | line.rlike(rf'\A(?:(?:{CSV_FIELD}),)*+"'), line
    ).otherwise(_invalid_value_error("record", path))
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "place", fragment.alias("line")))
    )["line"]
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy("file", F.floor(F.col("odd_before") / 2))
        .agg(
            F.max("is_header").alias("is_header"),
            F.array_join(sorted_fragments, "\n").alias("value"),
        )
    )
    records_df = multiline_df.select("is_header", line).union(
        lines_df.filter(is_single_line).select("is_header", line)
    )
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return records_df.filter(~line.isin("", "\r")).select(
        "is_header", record.alias("record")
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with an ``is_header`` flag and ``odd_before``, the count of preceding odd-quote lines in the file.

    Lines are not shuffled. Instead, the counts from preceding splits are broadcast to each task. The
    broadcast has one small row per split, less than the metadata Spark already holds to plan the scan.
    """
    # All scans need the same split boundaries, which by default depend on the number of live executors.
    if not spark.conf.get(MIN_SPLITS_SETTING, None):
        spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    lines_df = _with_quote_parity(spark.read.text(path, lineSep="\n"))
    split_key = ["task", "file", "split"]
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_odd_count = F.sum(F.count_if("is_odd")).over(preceding_window)
    split_offsets_df = lines_df.groupBy(split_key).agg(
        (coalesce_zero(preceding_odd_count) - F.min("odd_before")).alias("correction"),
        F.when(preceding_odd_count.isNull(), F.min("place")).alias("header_place"),
    )
    correction = F.coalesce(
        "correction", F.raise_error(f"the splits of {path} changed while it was read")
    )
    return lines_df.join(F.broadcast(split_offsets_df), split_key, "left").withColumns(
        {
            "odd_before": F.col("odd_before") + correction,
            "is_header": F.col("place").eqNullSafe(F.col("header_place")),
        }
    )


def _with_quote_parity(text_df: DataFrame) -> DataFrame:
    """Add each line's position, its quote parity (``is_odd``) and a per-task count of preceding odd-quote lines."""
    line = F.col("value")
    lines_df = text_df.select(
        F.spark_partition_id().alias("task"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        # This is deterministic because a scan always returns a split's lines in order.
        F.monotonically_increasing_id().alias("place"),
        (
            (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2
            == 1
        ).alias("is_odd"),
        line,
    )
    # Duplicate each odd-quote line and renumber; the difference between the two ids is the running count.
    return (
        lines_df.withColumn(
            "is_echo",
            F.explode(
                F.when(F.col("is_odd"), F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("odd_before", F.monotonically_increasing_id() - F.col("place"))
        .filter("NOT is_echo")
        .drop("is_echo")
    )


def _invalid_value_error(kind: str, path: str) -> Column:
    # Omit the record text because errors are logged and records may contain PII.
    return F.raise_error(f"a {kind} in {path} is not a valid one")


def read_landing_files(
    spark: SparkSession, folder: str, feed: str, *, stream: bool = False
) -> DataFrame:
    """Read a feed's files as raw lines, using the file modification time as ``landed_at``.

    Large files are split across tasks, so lines carry a ``split_start`` offset but no line number.
    Use ``operators.landing.with_line_numbers`` to add line numbers.
    """
    reader = file_stream(spark) if stream else spark.read
    since_epoch = F.unix_micros("_metadata.file_modification_time") * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return reader.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.lit(feed).alias("feed"),
        (timestamp(EPOCH) + since_epoch).alias("landed_at"),
        F.col("value").alias("line_text"),
    )


def csv_path(folder: str, name: str) -> str:
    """Return the path of the CSV export ``name``, which may be a single file or a folder."""
    return f"{folder}/{name}.csv"


def find_export(spark: SparkSession, folder: str, source: str) -> str:
    """Return the path of a source's export, or raise ``FileNotFoundError`` if it is missing."""
    for name in (source, SHORT_NAMES.get(source, source)):
        if Location(spark, csv_path(folder, name)).exists():
            return csv_path(folder, name)
    raise FileNotFoundError(csv_path(folder, source))
