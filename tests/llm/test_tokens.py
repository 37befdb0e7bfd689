"""Test encoding, cached token counts and packed shards against the reference tokenizer libraries."""

import io
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.packed_file import (
    PackedReader,
    PackedWriter,
    get_bit_width,
    pack,
    unpack,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_shards import read_token_shards, write_token_shards
from tallyhouse.llm.tokenizer import ByteLevelTokenizer, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df_with_clashing_columns,
    random_text,
    read_rows,
)
from tests.support import rows_of

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

# Fragments that trigger special cases in the byte-level pre-tokenizer.
FRAGMENTS = [
    *"ab'sté à×÷Яß 1.!<|>\n\t\r\x1c\x85\xa0 　漢🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    "é",
    "í",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_level():
    return load_tokenizer(tokenizer_path(BYTE_LEVEL)), load_reference_encoder(
        BYTE_LEVEL
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(byte_level, texts):
    tokenizer, encode = byte_level
    assert isinstance(tokenizer, ByteLevelTokenizer)
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        encode(text) for text in texts
    ]


def test_piece_cache_eviction_does_not_change_token_ids(byte_level, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.tokenizer.MAX_REMEMBERED_BYTES", 100)
    tokenizer, encode = byte_level
    for text in [random_text(random.Random(seed % 2), 50) for seed in range(4)]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [encode(text)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_counts_tokens_in_edge_case_rows(spark, tmp_path, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a"),
        (3, "same id"),
        (99, random_text(random.Random(1), 40_000)),
    ]
    counts_df = count_tokens(
        make_df_with_clashing_columns(spark, rows),
        load_tokenizer(tokenizer_path(name)),
        str(tmp_path),
    )
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)), False)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)


def test_cache_adds_only_distinct_misses_per_tokenizer(
    spark, tmp_path, nothing_is_small
):
    def run_count(name: str, *texts: str) -> tuple[list[bool], int]:
        documents_df = make_df_with_clashing_columns(spark, enumerate(texts))
        counts_df = count_tokens(
            documents_df,
            load_tokenizer(tokenizer_path(name)),
            str(tmp_path),
            normalize=F.trim,
        )
        return [
            cached for _, cached in rows_of(counts_df, "doc_id", "cached")
        ], spark.read.parquet(str(tmp_path)).count()

    assert run_count(BYTE_LEVEL, "one", "one", " one ", "two") == ([False] * 4, 2)
    assert run_count(BYTE_LEVEL, "two", "three", "three") == ([True, False, False], 3)
    assert run_count(BYTE_LEVEL, "one", "three") == ([True, True], 3)
    assert run_count(PIECES, "one") == ([False], 4)


def test_duplicate_rows_are_encoded_once(spark, tmp_path, byte_level):
    rows = (
        [(None, "no id")] * 4
        + [(1, "the same row")] * 5
        + [(2, "a copy"), (2, "a copy"), (3, "a copy")]
    )
    counts_df = count_tokens(
        make_df_with_clashing_columns(spark, rows),
        load_tokenizer(tokenizer_path(BYTE_LEVEL)),
        str(tmp_path),
    )
    assert rows_of(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(byte_level[1](text))) for doc_id, text in rows
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.r_[
        np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1
    ].astype(np.uint32)
    packed_int = sum(int(token) << (bits * i) for i, token in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(ids, bits), bits).tolist() == [*ids, 0, 0, 0]


def test_bit_widths_are_minimal_and_enforced():
    assert [
        get_bit_width(size) for size in (1, 2, 3, 32_000, 2**16, 2**16 + 1)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_reader_supports_random_access_and_rejects_truncated_files():
    file = io.BytesIO()
    tokens = np.arange(50, dtype=np.uint32)
    writer = PackedWriter(file, bits=6, block_tokens=16)
    writer.add(pa.array([None, 7]), np.array([3, 29]), tokens[:32])
    writer.add(pa.array([9]), np.array([18]), tokens[32:])
    assert writer.finish() == (3, 50)
    reader = PackedReader(file)
    assert reader.document_ids.to_pylist() == [None, 7, 9]
    assert reader.document(1).tolist() == list(range(3, 32))
    for stop in range(51):
        assert all(
            reader.tokens(start, stop).tolist() == list(range(start, stop))
            for start in range(stop + 1)
        )
    with pytest.raises(ValueError, match="not a whole file"):
        PackedReader(io.BytesIO(file.getvalue()[:-1]))


def test_shards_store_edge_case_and_duplicate_rows_in_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "again")] * 30,
        (99, random_text(random.Random(2), 30_000)),
    ]
    output_dir = str(tmp_path / "with space")
    encode = load_reference_encoder(PIECES)
    documents_df = make_df_with_clashing_columns(spark, rows[::-1])
    tokenizer = load_tokenizer(tokenizer_path(PIECES))
    manifest = write_token_shards(
        documents_df, tokenizer, output_dir, end_id=2, shards=4, block_tokens=64
    ).collect()

    token_ids = [[*encode(text), 2] for _, text in rows]
    start_offsets = accumulate(map(len, token_ids), initial=0)
    stored_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    ]
    assert actual == list(zip([doc_id for doc_id, _ in rows], start_offsets, token_ids))
    assert len(manifest) > 1
    with open(f"{output_dir}/{manifest[0].file}", "rb") as file:
        assert PackedReader(file).bits == 15
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, tokenizer, output_dir, end_id=2)


def test_token_queries_match_reference_tokenizer(spark, data_dir, byte_level):
    texts = dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents"))
    )
    tokens_by_doc = {doc_id: byte_level[1](text) for doc_id, text in texts.items()}
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(tokens), len(tokens) > 512)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert rows_of(queries.cached_token_counts(spark, data_dir)) == expected_counts

    lengths = [len(tokens) + 1 for tokens in tokens_by_doc.values()]
    checksums = [
        zlib.crc32(np.array([*tokens, 0], "<u4")) for tokens in tokens_by_doc.values()
    ]
    expected_packed = list(
        zip(tokens_by_doc, accumulate(lengths, initial=0), lengths, checksums)
    )
    assert rows_of(queries.packed_token_ids(spark, data_dir)) == expected_packed
