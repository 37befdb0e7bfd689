"""Store a corpus as a single sequence of bit-packed token ids, split into shards that are written in parallel.

The output directory contains the shards in ``packed_file`` format and a Parquet ``manifest`` with one row
per shard: ``file``, the ``documents`` and ``tokens`` counts, and the global offset ``first_token``.
The manifest is written last, and any shard it does not list is not part of the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import from_list_array
from tallyhouse.llm.packed_file import (
    BLOCK_TOKENS,
    PackedReader,
    PackedWriter,
    get_bit_width,
)
from tallyhouse.llm.task_files import (
    open_file,
    get_partition_file_name,
    publishing,
    require_empty_folder,
)
from tallyhouse.llm.texts import SLICE_BYTES, slice_by_size, sanitize_text
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.session import get_shuffle_partitions, transient_shuffles
from tallyhouse.sources.files import Location

MANIFEST_SCHEMA = "file string, documents long, tokens long, first_token long"
TOKENS_PER_READ = 2**20


def write_token_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    shards: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write tokenized documents in ascending integer id order, each followed by ``end_id``; return the manifest.

    A single shuffle range-partitions the texts by id into ``shards`` partitions (default: the session's
    shuffle partitions), and each task streams its partition to one file. ``path`` must be absent or empty.

    A null or empty text produces only ``end_id``. Rows are not deduplicated, so documents upsampled by a
    mix are written multiple times. Rows with the same id are ordered deterministically, and null ids sort
    first. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("the end id must be an unsigned 32-bit number")
    folder = require_empty_folder(spark, path)
    df = documents.select(
        F.col(id_column).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    # Extra partition keys reduce skew by letting a hot id or heavily duplicated row span several partitions.
    df = df.withColumns(
        {"variant": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    write_fn = partial(
        _write_shard,
        tokenizer=tokenizer,
        folder=folder,
        end_id=end_id,
        block_tokens=block_tokens,
    )
    manifest = (
        df.repartitionByRange(
            shards or get_shuffle_partitions(spark), "id", "variant", "origin"
        )
        .sortWithinPartitions("id", "variant")
        .select("id", "text")
        .mapInArrow(write_fn, "file string, documents long, tokens long")
        .withColumn(
            "first_token",
            F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens"),
        )
    )
    with transient_shuffles(spark):
        manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus manifest, which has one row per shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. Decode them with ``numpy.frombuffer(ids, "<u4")``.
    """
    read_fn = partial(_read_shards, folder=Location(spark, path).uri)
    shards = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    folder: str,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = get_partition_file_name(".tokens")
    with publishing(folder, file_name) as stream:
        writer = PackedWriter(
            stream,
            get_bit_width(max(tokenizer.vocabulary_size, end_id + 1)),
            block_tokens,
        )
        for batch in chain([first_batch], batches):
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                token_offsets, tokens = from_list_array(
                    tokenizer.encode(batch["text"][row_slice])
                )
                # Copy the ids, since a view would keep the batch's texts in memory.
                doc_ids = pa.concat_arrays([batch["id"][row_slice]])
                writer.add(
                    doc_ids,
                    np.diff(token_offsets) + 1,
                    np.insert(tokens, token_offsets[1:], end_id),
                )
        documents, tokens = writer.finish()
    yield pa.record_batch(
        {"file": [file_name], "documents": [documents], "tokens": [tokens]}
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{shard['file']}") as file:
            reader = PackedReader(file)
            for row_slice in slice_by_size(np.diff(reader.bounds), TOKENS_PER_READ):
                token_offsets = reader.bounds[row_slice.start : row_slice.stop + 1]
                byte_offsets = (4 * (token_offsets - token_offsets[0])).astype(np.int32)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(reader.tokens(token_offsets[0], token_offsets[-1])),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": reader.document_ids[row_slice],
                        "start": shard["first_token"] + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(token_offsets) - 1, buffers
                        ),
                    }
                )
