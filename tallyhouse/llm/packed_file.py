"""A file format for token ids, bit-packed at the minimum width that the vocabulary needs.

All numbers are little-endian, and ids are packed least significant bit first::

    blocks           ``block_tokens`` ids each; the last block is zero-padded to a multiple of 8 ids
    block offsets    int64 byte offset per block, plus the end offset of the last block
    document bounds  int64 token offset per document, plus the end offset of the last document
    document ids     int64 per document
    null flags       one byte per document, 1 if its id is null
    footer           magic, bits per id, ids per block, number of blocks, number of documents

The index comes last so that a file can be written in one pass. Any token range takes a single read.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets

MAGIC = b"TOKPACK1"
FOOTER_FORMAT = "<8sIIQQ"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
BLOCK_TOKENS = 2**14


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in the vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. Each group of 8 ids fills ``bits`` bytes, so shifts are vectorized across groups."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit into {bits} bits")
    groups = np.r_[ids.astype("<u4"), np.zeros(-len(ids) % 8, "<u4")].reshape(-1, 8)
    words = np.zeros((len(groups), bits // 8 + 1), "<u8")
    for i in range(8):
        word_index, shift = divmod(i * bits, 64)
        column = groups[:, i].astype("<u8")
        words[:, word_index] |= column << shift
        if shift + bits > 64:
            words[:, word_index + 1] |= column >> (64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode bit-packed ids, including any zero padding in the last group of 8."""
    groups = np.frombuffer(packed, np.uint8).reshape(-1, bits)
    words = np.zeros((len(groups), bits // 8 + 1), "<u8")
    words.view(np.uint8)[:, :bits] = groups
    ids = np.empty((len(groups), 8), "<u4")
    for i in range(8):
        word_index, shift = divmod(i * bits, 64)
        column = words[:, word_index] >> shift
        if shift + bits > 64:
            column |= words[:, word_index + 1] << (64 - shift)
        ids[:, i] = column & (2**bits - 1)
    return ids.ravel()


class PackedWriter:
    """Writes documents to a stream incrementally, buffering only the index and one partial block."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int = BLOCK_TOKENS):
        if block_tokens <= 0 or block_tokens % 8:
            raise ValueError("a block must hold a multiple of 8 ids")
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._waiting = np.zeros(0, np.uint32)
        self._block_offsets = [0]
        self._document_ids = [pa.array([], pa.int64())]
        self._lengths = [np.zeros(0, np.int64)]

    def add(
        self, document_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Append a batch of documents. ``tokens`` holds their concatenated token ids."""
        self._document_ids.append(document_ids)
        self._lengths.append(lengths)
        self._waiting = np.r_[self._waiting, tokens]
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush buffered tokens, write the index and footer, and return the document and token counts."""
        if len(self._waiting):
            self._write_block()
        ids = pa.concat_arrays(self._document_ids)
        document_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        self._stream.write(
            np.r_[self._block_offsets, document_offsets, ids.fill_null(0).to_numpy()]
            .astype("<i8")
            .tobytes()
        )
        self._stream.write(ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        num_blocks = len(self._block_offsets) - 1
        self._stream.write(
            struct.pack(
                FOOTER_FORMAT,
                MAGIC,
                self._bits,
                self._block_tokens,
                num_blocks,
                len(ids),
            )
        )
        return len(ids), int(document_offsets[-1])

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_tokens])
        self._block_offsets.append(
            self._block_offsets[-1] + self._stream.write(pack(block, self._bits))
        )


class PackedReader:
    """Random-access reader for a seekable file. Document i spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - FOOTER_BYTES
        footer = self._read(max(footer_offset, 0), FOOTER_BYTES)
        if footer_offset < 0 or not footer.startswith(MAGIC):
            raise ValueError("not a whole file of packed token ids")
        _, self.bits, self._block_tokens, num_blocks, num_documents = struct.unpack(
            FOOTER_FORMAT, footer
        )
        num_entries = num_blocks + 2 * num_documents + 2
        index = self._read(
            footer_offset - 8 * num_entries - num_documents,
            8 * num_entries + num_documents,
        )
        sections = np.split(
            np.frombuffer(index, "<i8", num_entries),
            [num_blocks + 1, num_blocks + num_documents + 2],
        )
        self._block_offsets, self.bounds, ids = sections
        self.document_ids = pa.array(
            ids, mask=np.frombuffer(index, bool, offset=8 * num_entries)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"the file has {self.bounds[-1]} tokens, and so none from {start} to {stop}"
            )
        first_block, offset_in_block = divmod(start, self._block_tokens)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-stop // self._block_tokens)]
        ]
        return unpack(self._read(start_byte, end_byte - start_byte), self.bits)[
            offset_in_block : offset_in_block + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(length))
