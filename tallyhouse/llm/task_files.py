"""Helpers for Spark tasks to read and write custom-format files directly in a shared directory.

I/O goes through ``pyarrow.fs``, so the directory can be on a mounted filesystem, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyhouse.sources.files import Location


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the output directory's full URI. It must be absent or empty so stale files aren't read as output."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.uri


def get_partition_file_name(suffix: str) -> str:
    """Return the current task's file name, which is stable across retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary path and renaming it on success.

    A failed attempt leaves only a hidden temporary file, and a retry overwrites the file with equivalent content.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop returns unescaped URIs, but Arrow expects percent-encoding. Plain paths are passed unchanged.
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
