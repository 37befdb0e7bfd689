"""Vectorized text processing: Arrow UDF helpers, word tokenization and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets

# Target batch size. Vectorized kernels use tens of bytes of memory per byte of text.
SLICE_BYTES = 4 * 2**20

# Matches a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Repair invalid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totaling at most ``limit`` plus the size of its first row."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield texts in batches of roughly ``max_bytes``. Individual texts are never split."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that takes an array of complete, non-null texts and returns one value each."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch) for batch in slice_texts(texts, max_bytes)]
        )

    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(sanitize_text(text))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_on_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, producing the same words as ``WORD_PATTERN``."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive 64-bit hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes = extend_hashes(ngram_hashes, hashes[offset : offset + count])
    return ngram_hashes


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with its next element."""
    # The multiplier is the odd integer nearest to 2^64 divided by the golden ratio, as in Fibonacci hashing.
    mixed = (hashes ^ next_values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
