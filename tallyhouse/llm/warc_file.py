"""Read and write a WARC 1.1 file with Zstandard dictionary compression, following the IIPC ``.warc.zst`` format.

The file starts with a skippable frame containing the dictionary. Each record is compressed as a separate
frame to allow random access by offset, while the dictionary captures content shared across records.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, cycle, islice
from typing import BinaryIO

import zstandard

# Magic numbers for skippable frames, the skippable frame that holds the dictionary, and regular frames.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

# A skippable frame header is the magic number followed by the content length.
SKIPPABLE_HEADER_FORMAT = "<II"
HEADER_BYTES = struct.calcsize(SKIPPABLE_HEADER_FORMAT)

BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 2**14

# Training needs many small samples, and a dictionary only saves space if it is much smaller than their total size.
SAMPLE_BYTES = 2**14
MIN_SAMPLES = 32
SAMPLE_TO_DICTIONARY_RATIO = 30
MIN_DICTIONARY_BYTES = 1024


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record to uncompressed WARC bytes."""
        fields = {**self.headers, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), BLANK_LINE, self.block, BLANK_LINE])

    @staticmethod
    def from_bytes(content: bytes) -> "Record":
        """Parse one complete record. Field names are lowercased because they are case-insensitive."""
        header, _, body = content.partition(BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(headers.pop("content-length", -1))
        if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
            raise ValueError("a frame does not hold exactly one WARC record")
        return Record(headers, body[:length])


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression level and maximum dictionary size per file."""

    level: int = 6
    dictionary_bytes: int = 110 * 2**10


def write_records(
    stream: BinaryIO, records: Iterable[Record], compression: CompressionConfig
) -> Iterator[tuple[str, int, int]]:
    """Write one or more records to a file, yielding each record's id, offset and compressed length.

    The dictionary is trained on the first records, and only those are buffered in memory.
    """
    serialized = (
        (record.headers["WARC-Record-ID"], record.to_bytes()) for record in records
    )
    buffered, buffered_bytes = [], 0
    for entry in serialized:
        buffered.append(entry)
        buffered_bytes += len(entry[1])
        if buffered_bytes >= SAMPLE_TO_DICTIONARY_RATIO * compression.dictionary_bytes:
            break
    dictionary = _train_dictionary([content for _, content in buffered], compression)
    compressed_dict = zstandard.ZstdCompressor(
        compression.level, write_checksum=True
    ).compress(dictionary.as_bytes())
    offset = stream.write(
        struct.pack(SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    for record_id, content in chain(buffered, serialized):
        length = stream.write(compressor.compress(content))
        yield record_id, offset, length
        offset += length


def read_records(file: BinaryIO, offset: int = 0) -> Iterator[tuple[int, Record]]:
    """Yield (offset, record) for each frame starting at ``offset``. Raises if the file is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    file.seek(offset)
    buffer = b""
    while buffer := buffer + file.read(max(READ_BYTES - len(buffer), 0)):
        magic, skip_bytes = struct.unpack_from(
            SKIPPABLE_HEADER_FORMAT, buffer.ljust(HEADER_BYTES)
        )
        if magic in SKIPPABLE_MAGICS:
            offset = file.seek(offset + HEADER_BYTES + skip_bytes)
            buffer = b""
            continue
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := file.read(READ_BYTES)):
                raise EOFError(f"the file ends within the record at offset {offset}")
            parts.append(frame.decompress(chunk))
        yield offset, Record.from_bytes(b"".join(parts))
        buffer = frame.unused_data
        offset = file.tell() - len(buffer)


def _train_dictionary(
    records: list[bytes], compression: CompressionConfig
) -> zstandard.ZstdCompressionDict:
    samples = [
        record[i : i + SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), SAMPLE_BYTES)
    ]
    size = min(
        sum(map(len, samples)) // SAMPLE_TO_DICTIONARY_RATIO,
        compression.dictionary_bytes,
    )
    samples = list(islice(cycle(samples), max(len(samples), MIN_SAMPLES)))
    # Setting the segment size (k) and match length (d) avoids a parameter search during training.
    return zstandard.train_dictionary(
        max(size, MIN_DICTIONARY_BYTES), samples, k=256, d=8, level=compression.level
    )


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the file's dictionary, compressed or uncompressed, or return None if it has none."""
    file.seek(0)
    magic, length = struct.unpack(
        SKIPPABLE_HEADER_FORMAT, file.read(HEADER_BYTES).ljust(HEADER_BYTES)
    )
    if magic != DICTIONARY_MAGIC:
        return None
    content = file.read(length)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if content.startswith(FRAME_MAGIC) else content
    )
