"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.task_files import (
    open_file,
    get_partition_file_name,
    publishing,
    require_empty_folder,
)
from tallyhouse.llm.texts import SLICE_BYTES
from tallyhouse.llm.warc_file import (
    BLANK_LINE,
    CompressionConfig,
    Record,
    read_records,
    write_records,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.tables import Scratch

SUFFIX = ".warc.zst"

# Placeholder for pages without a URL, since WARC requires a target URI.
NO_URL = "urn:x-unknown:url"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
ROWS_PER_BATCH = 10_000


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per row and return an index of their ``file``, ``record_id``, ``offset`` and ``length``.

    Each partition is written as one archive with its own dictionary. The index is saved as the Parquet table
    ``index``, and its successful write marks the output as complete. ``path`` must be absent or empty.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest integer id
    is written as a ``response`` and the rest as ``revisit`` records that refer to it. Duplicate detection
    shuffles only digests. Payloads are shuffled only if the table of duplicates is too large to broadcast.

    Text payloads are stored as UTF-8 and null payloads as empty. Spaces and control characters in URLs are
    percent-encoded. Null ids sort first. Duplicate rows produce duplicate records with the same
    record id. Empty input produces no archives and an empty index.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        F.col(id_column).cast("long").alias("id"), F.make_valid_utf8(url).alias("url")
    )
    df = pages.select(
        page.alias("page"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Compare payloads by SHA-256, because SHA-1 collisions can be constructed.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))

    with transient_shuffles(spark), Scratch(spark) as scratch:
        digests = scratch.keep(
            df.select("content", "page", F.octet_length("payload").alias("size"))
        )
        canonical_pages = scratch.keep(
            digests.where(F.col("size") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        is_revisit = F.col("original") != F.col("page")
        records = lookup_join(df, canonical_pages, "content", probe=digests).select(
            "page",
            F.when(is_revisit, F.col("original")).alias("original"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("stored"),
            F.octet_length("payload").alias("size"),
            F.unhex(F.sha1("payload")).alias("sha1"),
        )
        write_partition = partial(
            _write_archive, folder=folder, date=date, compression=compression
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``.warc.zst`` files in a directory into a DataFrame with ``RECORD_SCHEMA``.

    Each task streams whole files. ``payload`` is the body after the HTTP headers. It is null for a revisit,
    whose ``refers_to`` is the ``record_id`` of the record holding the payload. The job fails if a file is
    corrupt or a response payload does not match its SHA-1 digest.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path").mapInArrow(
        _read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compression: CompressionConfig,
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    first_row = next(rows, None)
    if first_row is None:
        return
    file_name = get_partition_file_name(SUFFIX)
    records = (_build_record(date, **row) for row in chain([first_row], rows))
    with publishing(folder, file_name) as stream:
        index_entries = (
            ((file_name, *entry), 0)
            for entry in write_records(stream, records, compression)
        )
        yield from _batch_rows(index_entries, INDEX_SCHEMA)


def _build_record(
    date: str, page: dict, original: dict | None, stored: bytes, size: int, sha1: bytes
) -> Record:
    digest = _format_digest(sha1)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers["Page-ID"] = str(page["id"])
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return Record(headers, http_headers.encode() + BLANK_LINE + stored)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    record_key = f"{page['id']} {_get_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _get_target_uri(page: dict) -> str:
    return (
        NO_URL
        if page["url"] is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(uri) as file:
            rows = (
                ((uri, offset, *_fields(record)), len(record.block))
                for offset, record in read_records(file)
            )
            yield from _batch_rows(rows, RECORD_SCHEMA)


def _fields(record: Record) -> tuple:
    get_header = record.headers.get
    record_type = get_header("warc-type")
    digest = get_header("warc-payload-digest")
    url = get_header("warc-target-uri")
    is_http = get_header("content-type", "").startswith("application/http")
    payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
    should_verify = record_type == "response" and re.fullmatch(
        "sha1:[A-Z2-7]{32}", digest or ""
    )
    if should_verify and digest != _format_digest(hashlib.sha1(payload).digest()):
        raise ValueError(
            f"the payload of {get_header('warc-record-id')} does not have its digest"
        )
    return (
        record_type,
        get_header("warc-record-id"),
        get_header("warc-refers-to"),
        get_header("warc-date"),
        int(get_header("page-id")) if get_header("page-id") else None,
        None if url == NO_URL else url,
        digest,
        None if record_type == "revisit" else payload,
    )


def _batch_rows(
    sized_rows: Iterator[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (row, size) pairs into record batches bounded by row count and byte size."""
    rows, buffered_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        buffered_bytes += size
        if buffered_bytes >= SLICE_BYTES or len(rows) == ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
