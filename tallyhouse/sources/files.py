"""I/O for small control files, such as manifests and release records, on any Hadoop-compatible file system."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

# Entries Spark writes to a table folder: data files, partition folders and markers.
TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(
            self.spark,
            self._file_system.makeQualified(self._path).getParent().toString(),
        )

    def is_folder(self) -> bool:
        """Return whether the path is a folder. The path must exist."""
        return self._file_system.getFileStatus(self._path).isDirectory()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` unless the path is unused or contains only a Spark-written table.

        Overwrite mode deletes everything at the target path, so a mistyped path could destroy unrelated data.
        """
        unexpected_entries = [
            name for name in self.names() if not TABLE_ENTRY_PATTERN.fullmatch(name)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"will not replace {self.path}, because it holds {unexpected_entries[0]}"
            )

    def read_bytes(self) -> bytes:
        """Read the entire file as bytes."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file with ``content``."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the entire file as text."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file with ``text``."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(text)
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def replace_content(self, temp_file: "Location") -> None:
        """Replace this file with ``temp_file``, preserving the original modification time.

        On file systems with atomic rename, readers see either the old or the new content.
        """
        modification_time = self._file_system.getFileStatus(
            self._path
        ).getModificationTime()
        if not self._file_system.rename(temp_file._path, self._path):
            sc = self.spark.sparkContext
            hadoop_fs = sc._jvm.org.apache.hadoop.fs
            options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            file_context.rename(temp_file._path, self._path, options)
        self._file_system.setTimes(self._path, modification_time, -1)


class ManagedFolder(Location):
    """A newly created folder with a unique name. These are the only folders the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


class Journal:
    """An append-only log of numbered JSON records in a folder. The latest record is the current state."""

    def __init__(self, folder: Location):
        self.folder = folder

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self._read(number) for number in range(1, self._count() + 1)]

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        count = self._count()
        return self._read(count) if count else None

    def append(
        self, record: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Append a record directly after ``after``, failing if a concurrent writer has already done so."""
        record = {**record, "number": after["number"] + 1 if after else 1}
        self._file(record["number"]).publish_text(json.dumps(record))
        return record

    def _count(self) -> int:
        """Count records by binary search over their contiguous numbers, to avoid listing an ever-growing folder."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._file(number).exists(),
        )

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def _read(self, number: int) -> dict[str, Any]:
        return json.loads(self._file(number).read_text())
