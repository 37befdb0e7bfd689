"""Test language identification: held-out accuracy, spans, and Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import decode_language_spans, fit_language_model
from tallyhouse.llm.scripts import CLASSES, character_classes, split_by_script
from tests.llm.support import make_df_with_clashing_columns, random_text, read_rows
from tests.support import rows_of

# Alphabets of three synthetic languages.
LETTERS = {"aa": "abcdefg", "bb": "efghijk", "cy": "абвгдеж"}


@pytest.fixture(scope="module")
def identify(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 300, letters), language)
        for language, letters in LETTERS.items()
        for _ in range(3)
    ]
    rows += [rows[0], (None, "aa"), ("", "empty"), ("12 34", "digits"), ("zzz", None)]
    model = fit_language_model(
        make_df_with_clashing_columns(spark, rows, "text string, lang string")
    )
    assert model.languages == ["aa", "bb", "cy"]

    def predict(*texts: str | None) -> list:
        results = (
            make_df_with_clashing_columns(spark, enumerate(texts))
            .select("doc_id", model.identify("text"))
            .collect()
        )
        return [prediction for _, prediction in sorted(results)]

    return predict


def test_spans_split_on_language_changes_but_not_loanwords(identify):
    rng = random.Random(2)
    first, second, third = (
        random_text(rng, n_words, LETTERS[language])
        for language, n_words in [("aa", 20), ("bb", 50), ("cy", 1)]
    )
    mixed, with_loanword = identify(
        f"🙂 {first.upper()}. {second}, {third}!", f"{first} kjihk {first}"
    )
    assert mixed.lang == "bb" and 0.6 < mixed.score < 0.8
    assert [(span.lang, span.end - span.start) for span in mixed.spans] == [
        ("aa", len(first)),
        ("bb", len(second)),
        ("cy", len(third)),
    ]
    assert mixed.spans[0].start == 2
    assert [span.lang for span in with_loanword.spans] == ["aa"]


def test_handles_edge_case_texts(identify):
    assert identify(None, "", " 12 ?! ́ 🙂") == [("und", 0.0, [])] * 3
    unseen, duplicate, long = identify(
        "漢", "漢", random_text(random.Random(3), 50_000, LETTERS["bb"])
    )
    assert unseen == duplicate and unseen.lang in LETTERS and 0 < unseen.score < 1
    assert (long.lang, long.score) == ("bb", pytest.approx(1, abs=0.01))


def test_words_split_by_script_and_keep_combining_marks():
    words = split_by_script(
        pa.array(["Caféмир 漢字, x2y", "", "́हिन्दी"]), character_classes()
    )
    decoded_words = [
        word.decode("utf-32-le")
        for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    assert decoded_words == ["café", "мир", "漢", "字", "x", "y", "हिन्दी"]
    assert [CLASSES[class_id] for class_id in words.classes[[0, 1, 2, 6]]] == [
        "Latin",
        "Cyrillic",
        "Han",
        "Devanagari",
    ]
    assert (words.counts.tolist(), words.starts.tolist()) == (
        [6, 0, 1],
        [0, 5, 9, 10, 13, 15, 1],
    )


def test_viterbi_finds_optimal_labeling():
    offsets = np.cumsum([0, 3, 0, 7, 1, 7, 5, 0, 6, 2])
    scores = (
        np.random.default_rng(4).integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    )
    span_starts, labels = decode_language_spans(scores, offsets, switch_penalty=2)
    path = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))

    def score_labeling(labeling, start: int) -> float:
        return scores[
            labeling, start + np.arange(len(labeling))
        ].sum() - 2 * np.count_nonzero(np.diff(labeling))

    for start, stop in pairwise(np.unique(offsets)):
        best_score = max(
            score_labeling(list(labeling), start)
            for labeling in product(range(3), repeat=stop - start)
        )
        assert score_labeling(path[start:stop], start) == best_score


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    results = rows_of(
        queries.language_spans(spark, data_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert len(results) == len(labels) and all(0 <= score <= 1 for *_, score in results)
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in results
                if held_out
            ]
        )
        >= 0.97
    )
