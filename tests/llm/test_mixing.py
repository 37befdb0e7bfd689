"""Test source mixing: hand-computed targets, min-cost max-flow against brute force, and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, quota_flow
from tallyhouse.llm.mixing import mix_sources, resample_documents
from tallyhouse.llm.texts import word_count
from tests.llm.support import (
    make_df_with_clashing_columns,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import rows_of


def test_redistributes_excess_until_all_sources_are_within_limits():
    weights = {"a": 5, "b": 2, None: 1, "gone": 9}
    limits = {"a": 20, "b": 50, None: 1000, "unweighted": 70}
    assert quota_flow.compute_capped_targets(weights, limits, 160) == {
        "a": 20,
        "b": 50,
        None: 90,
        "unweighted": 0,
    }
    assert quota_flow.compute_capped_targets(weights, limits, 16) == {
        "a": 10,
        "b": 4,
        None: 2,
        "unweighted": 0,
    }
    assert quota_flow.compute_capped_targets(weights, limits, 10**6) == {
        **limits,
        "unweighted": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_allocation_is_min_cost_max_flow(monkeypatch, seed):
    monkeypatch.setattr(quota_flow, "STEPS_PER_EPOCH", 1)
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 2)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(amounts), -sum(
            token // sizes[p] + 1 for p in sizes for token in range(outflow[p])
        )

    flow = quota_flow.allocate_tokens(sizes, quotas, max_epochs=2)
    best_score = max(
        map(
            score_flow, product(*[range(2 * sizes[pattern] + 1) for pattern, _ in arcs])
        )
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    memberships = [["web"], ["web"], ["web", "code", "web"], ["code"]]
    documents_df = make_df_with_clashing_columns(
        spark, enumerate(memberships * 50), "doc_id long, source array<string>"
    )

    def run_mix(df, seed: int) -> list[tuple]:
        mix = mix_sources(df, {"web": 1, "code": 3}, F.lit(10), seed=seed)
        assert rows_of(mix.sources) == [
            ("code", 1000, 1500.0, 1500),
            ("web", 1500, 500.0, 500),
        ]
        return rows_of(mix.documents, "doc_id", "sources", "credited_to")

    assignments = run_mix(documents_df, seed=1)
    assignment_counts = Counter(
        ("+".join(sources), source)
        for _, sources, credited_to in assignments
        for source in credited_to
    )
    assert assignment_counts == {
        ("web", "web"): 50,
        ("code+web", "code"): 75,
        ("code", "code"): 75,
    }
    assert max(len(credited_to) for *_, credited_to in assignments) == 2
    assert (
        run_mix(documents_df.repartition(5), seed=1)
        == assignments
        != run_mix(documents_df, seed=2)
    )


def test_edge_case_and_duplicate_rows_are_resampled_intact(spark, nothing_is_small):
    rows = [
        (None, "a b", None),
        (1, "w " * 50_000, "x"),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, None, "y"),
        (4, "", "y"),
    ]
    documents_df = make_df_with_clashing_columns(
        spark, [*rows, (5, "no weight", "z")], "doc_id long, text string, source string"
    )
    mix = mix_sources(
        documents_df,
        {"x": 1, "y": 1, None: 1},
        word_count("text"),
        budget_share=9,
        max_epochs=2,
    )
    assert rows_of(mix.documents, "doc_id", "size", "copies") == [
        (None, 2, 2),
        (1, 50_000, 2),
        (2, 2, 2),
        (3, 0, 0),
        (4, 0, 0),
        (5, 2, 0),
    ]
    resampled_df = resample_documents(documents_df, mix)
    assert resampled_df.columns == documents_df.columns
    assert Counter(rows_of(resampled_df, "doc_id", "text", "source")) == Counter(
        rows[:4] * 2
    )


def test_query_assigns_source_weights_in_code_point_order_nulls_last(
    spark, data_dir, tmp_path
):
    sizes = {"é": 100, None: 100, "a": 100, "B": 10, "b": 90}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    documents = [
        {"doc_id": doc_id, "text": "word", "source": source}
        for doc_id, source in enumerate(sources)
    ]
    mixture_df = queries.source_mixture(
        spark, write_corpus(tmp_path, data_dir, documents=documents)
    )
    assert rows_of(
        mixture_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 100, 152.0, 152),
        ("B", 10, 20.0, 20),
        ("a", 100, 152.0, 152),
        ("b", 90, 76.0, 76),
        ("é", 100, 200.0, 200),
    ]


def test_query_totals_are_within_half_a_document_of_targets(spark, data_dir):
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_rows(data_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mixture(spark, data_dir).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[row.source].append(row)
    assert not sizes
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )
