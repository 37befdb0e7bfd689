"""Tests for block-max WAND against brute-force scoring, and for benchmark leak detection in synthetic documents."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tallyhouse.llm.wand import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df_with_clashing_columns,
    replace_random_words,
    random_text,
    read_rows,
)
from tests.support import rows_of


@pytest.mark.parametrize("threshold", [1, 60, 150, 300, 10_000])
def test_wand_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(1)
    terms = rng.integers(2**64, size=90, dtype=np.uint64)
    term_mask = rng.random((80, 300)) < 1 / np.arange(1, 81)[:, None]
    weights = np.vstack(
        [term_mask * rng.geometric(0.04, term_mask.shape), np.zeros((10, 300), int)]
    )
    term_ids, entry_ids = np.nonzero(weights)
    index = BlockMaxIndex(terms[term_ids], entry_ids, weights[term_ids, entry_ids])

    query_mask = rng.random((120, 90)) < rng.random((120, 1)) / 2
    query_ids, query_term_ids = np.repeat(np.nonzero(query_mask), 2, axis=1)
    positions, posting_lists = index.find_lists(terms[query_term_ids])
    scores = query_mask @ weights
    expected = [
        [*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        sorted(index.search(query_ids[positions], posting_lists, threshold).tolist())
        == expected
    )


@pytest.mark.parametrize("words_per_index", [10**6, 250])
def test_questions_and_answers_are_verified_separately(spark, words_per_index):
    rng = random.Random(2)
    question, answer, short_question, long_question = (
        random_text(rng, num_words) for num_words in (40, 20, 12, 400)
    )
    items = [(1, question, answer)] * 2 + [
        (2, short_question, "B"),
        (3, long_question, None),
        (4, None, ""),
        (5, "ab", ""),
    ]
    snippets = {
        1: f"Q: {question.upper().replace(' ', ',\n')}\nA: {answer}",
        2: question,
        3: answer,
        4: f"{short_question}? b.",
        5: long_question,
        6: replace_random_words(rng, question, 3),
        7: " ".join(question.split()[:12]),
        8: " ".join(rng.sample(question.split(), 40)),
        9: "ab B",
    }
    documents = [
        (doc_id, f"{random_text(rng, 170)} {text} {random_text(rng, 300)}")
        for doc_id, text in snippets.items()
    ]
    leaks_df = find_leaks(
        make_df_with_clashing_columns(spark, documents),
        make_df_with_clashing_columns(spark, items, "item_id long, q string, a string"),
        question="q",
        answer="a",
        words_per_index=words_per_index,
    )
    assert rows_of(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        (1, 1, 1.0, 1.0),
        (2, 1, 1.0, 0.0),
        (3, 1, 0.0, 1.0),
        (4, 2, 1.0, 1.0),
        (5, 3, 1.0, 0.0),
        (6, 1, pytest.approx(0.85, abs=0.1), 0.0),
    ]


def test_detects_leaks_at_any_offset_and_with_edge_case_rows(spark, nothing_is_small):
    rng = random.Random(3)
    item = random_text(rng, 80)
    short_item = "what is six times 7"
    contaminated = [
        (offset, f"{random_text(rng, offset)} {item}")
        for offset in [*range(0, 300, 7), 60_000]
    ]
    contaminated += [contaminated[0], (None, item), (-50, f"So, {short_item}?")]
    clean = [
        *zip(range(-20, 0), EDGE_CASE_TEXTS),
        (None, "no id"),
        (-50, "same id"),
        (-30, "what is six times 8"),
    ]
    documents_df = make_df_with_clashing_columns(spark, contaminated + clean)
    leaks_df = find_leaks(
        documents_df,
        make_df_with_clashing_columns(
            spark,
            [(8, item), (9, item), (None, short_item)],
            "item_id long, text string",
        ),
    )

    clean_df = drop_contaminated(documents_df, leaks_df)
    assert clean_df.columns == documents_df.columns and set(
        rows_of(clean_df, "doc_id", "text")
    ) == set(clean)
    flags = rows_of(
        flag_contaminated(documents_df, leaks_df), "doc_id", "contaminated", "item_ids"
    )
    assert len(flags) == len(contaminated + clean)
    assert (60_000, True, [8, 9]) in flags and (-30, False, []) in flags


def test_contamination_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir
):
    items = {row["item_id"]: row["text"] for row in read_rows(data_dir, "benchmark")}
    expected = [
        (
            row["doc_id"],
            sorted(item_id for item_id, item in items.items() if item in row["text"]),
        )
        for row in read_rows(data_dir, "documents")
    ]
    assert rows_of(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "item_ids"
    ) == sorted(expected)
