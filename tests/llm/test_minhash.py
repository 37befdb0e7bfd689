"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import minhash, queries
from tallyhouse.llm.sketches import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df_with_clashing_columns,
    replace_random_words,
    random_text,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_table, rows_of


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(texts, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    )


def make_adversarial_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    dense_base, suffix, sparse_base, boilerplate, long_text = (
        random_text(rng, n_words) for n_words in (150, 60, 120, 70, 30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É b",
        "é b",
        long_text,
        replace_random_words(rng, long_text, 40),
        *[dense_base] * 20,
    ]
    # Two large clusters that share most of their posting lists, and a sparse one where few pairs reach the threshold.
    texts += [
        replace_random_words(rng, base, 1)
        for base in (dense_base, f"{dense_base} {suffix}")
        for _ in range(50)
    ]
    texts += [
        replace_random_words(rng, sparse_base, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(70)
    ]
    chain_text = random_text(rng, 200)
    texts += [chain_text := replace_random_words(rng, chain_text, 3) for _ in range(30)]
    return dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(3, "0.85", 8), (5, "0.8", 64)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, nothing_is_small, length, threshold, block
):
    monkeypatch.setattr(minhash, "FIRST_PASS_BLOCK", block)
    monkeypatch.setattr(minhash, "SECOND_PASS_BLOCK", 3 * block)
    texts = make_adversarial_corpus()
    groups_df = minhash.group_near_duplicates(
        make_df_with_clashing_columns(spark, texts.items()),
        SimilarityConfig(length, float(threshold)),
    )
    assert rows_of(groups_df) == brute_force_near_duplicates(
        texts, length, Fraction(threshold)
    )


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    def make_text(n_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text(17, "a")),
        (2, make_text(20, "a")),
        (2, make_text(20, "a")),
        (None, make_text(20, "a")),
    ]
    rows += [
        (3, make_text(169, "b")),
        (4, make_text(200, "b")),
        (5, make_text(170, "c")),
        (6, make_text(200, "c")),
        (6, "other"),
    ]
    assert rows_of(
        minhash.group_near_duplicates(
            make_df_with_clashing_columns(spark, rows), SimilarityConfig(1, 0.85)
        )
    ) == [
        (None, 20, None, True),
        (1, 17, 1, True),
        (2, 20, 1, False),
        (2, 20, 1, False),
        (3, 169, 3, True),
        (4, 200, 4, True),
        (5, 170, 5, True),
        (6, 1, 6, True),
        (6, 200, 5, False),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(queries.minhash_near_duplicates(spark, data_dir), expected)


def test_sketch_contains_bottom_k_shingle_hashes():
    texts = pa.array([random_text(random.Random(2), 500), "two words", ""])
    config = SimilarityConfig()
    shingle_sets = config.shingle_sets(texts).to_pylist()
    assert [len(hashes) for hashes in shingle_sets] == [496, 1, 0]
    assert config.sketches(texts).field("sketch").to_pylist() == [
        sorted(hashes)[:64] for hashes in shingle_sets
    ]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(threshold=0.1, sketch_size=16)
