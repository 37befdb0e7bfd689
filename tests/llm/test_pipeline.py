"""Test each pipeline stage, and run every job on an empty corpus."""

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.tables import store
from tests.llm.support import (
    make_df_with_clashing_columns,
    replace_random_words,
    read_rows,
    write_corpus,
)
from tests.support import rows_of

JOBS = [
    queries.minhash_near_duplicates,
    queries.warc_archives,
    queries.language_spans,
    queries.packed_token_ids,
    queries.embedding_near_duplicates,
    queries.source_mixture,
    queries.cached_token_counts,
    queries.benchmark_contamination,
    queries.quality_scores,
    corpus_pipeline.run,
]


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    benchmark_texts = [row["text"] for row in read_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(data_dir, "documents")
        if row["doc_id"] in labels
    }
    rng = random.Random(1)
    good_words = " ".join(
        text for doc_id, text in texts.items() if labels[doc_id]
    ).split()
    clean = {
        5000 + i: " ".join(rng.choices(good_words, k=k))
        for i, k in enumerate([400] * 9 + [30_000])
    }
    # Synthetic low-quality, duplicate and contaminated documents, injected for this test.
    low_quality = {6000: None, 6001: "", 6002: "BUY!! NOW!! " * 200}
    duplicates = {7000: clean[5000], 7001: replace_random_words(rng, clean[5001], 3)}
    contaminated = {
        8000: f"{' '.join(rng.choices(good_words, k=300))} {benchmark_texts[0]}"
    }
    rows = [
        (doc_id, text, f"s{doc_id % 3}")
        for doc_id, text in (
            texts | clean | low_quality | duplicates | contaminated
        ).items()
    ]
    rows += [
        (5002, clean[5002], "s1"),
        (None, " ".join(rng.choices(good_words, k=300)), None),
    ]

    *filter_stages, (_, write_stage) = corpus_pipeline.STAGES
    documents_df = make_df_with_clashing_columns(
        spark, rows, "doc_id long, text string, source string"
    )
    expected_dtypes = documents_df.dtypes
    injected_ids = {None, *clean, *low_quality, *duplicates, *contaminated}
    stage_counts = []
    for _, stage in filter_stages:
        documents_df = store(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == expected_dtypes
        stage_counts.append(
            Counter(doc_id for (doc_id,) in rows_of(documents_df, "doc_id"))
        )

    high_quality, deduplicated, decontaminated, mixed = stage_counts
    assert injected_ids - set(high_quality) == set(low_quality)
    assert injected_ids & set(high_quality) - set(deduplicated) == set(
        duplicates
    ) and set(deduplicated.values()) == {1}
    assert injected_ids & set(deduplicated) - set(decontaminated) == set(contaminated)
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    packed_rows = write_stage(spark, documents_df, data_dir).orderBy("start").collect()
    assert Counter(row.doc_id for row in packed_rows) == mixed
    assert [row.start for row in packed_rows] == list(
        accumulate((row.n_tokens for row in packed_rows[:-1]), initial=0)
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, data_dir)).collect() == []
