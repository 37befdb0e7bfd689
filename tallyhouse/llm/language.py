"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, and its character n-grams give it a score for each
candidate. The Viterbi algorithm then finds the best language sequence. Every language switch incurs a
penalty, so that a name or a loanword does not start a new span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from tallyhouse.llm.scripts import (
    CLASSES,
    ScriptWords,
    character_classes,
    split_by_script,
)
from tallyhouse.llm.texts import (
    SLICE_BYTES,
    extend_hashes,
    make_text_udf,
    slice_texts,
    sanitize_text,
)
from tallyhouse.sources.tables import collect_bounded

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang string, score double, spans array<struct<start long, end long, lang string>>>"

# The model has a fixed number of n-gram hash buckets per language, regardless of corpus size.
NGRAM_HASH_BITS = 16
NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 500

# Interpolation weight of the all-language background distribution, so an unseen n-gram never rules out a language.
SMOOTHING = 0.01

# Maximum penalty that one word can contribute against a language that uses its script.
MAX_WORD_EVIDENCE = 6.0
SCRIPT_MISMATCH_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed character n-grams for each language, and the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    class_of: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return a struct with the text's dominant ``lang``, a ``score`` from 0 to 1, and its ``spans``.

        A span runs from its first word's ``start`` to its last word's ``end``, as zero-based code point
        offsets. The dominant language covers the most letters, with ties broken by code point order. The
        score is its fraction of the letters times the probability that they are labeled correctly.

        Returns ``und``, a score of 0 and no spans if the text is null or has no letters, or if the model
        has no languages. If no language uses a script, all languages are candidates for it.
        """
        max_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // max(len(self.languages), 1))
        return make_text_udf(
            lambda texts: self._predict(texts, switch_penalty),
            PREDICTION_SCHEMA,
            max_bytes,
        )(text)

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return log-likelihoods by language and word, relative to each word's best language."""
        scores = np.zeros((len(self.languages), len(words.vocabulary)), np.float32)
        for buckets, offsets in _hash_char_ngrams(words):
            scores += np.add.reduceat(
                self.log_probabilities.take(buckets, axis=1), offsets[:-1], axis=1
            )
        scripts = np.zeros(len(words.vocabulary), np.uint8)
        scripts[words.codes] = words.classes
        is_candidate = self.uses_script[:, scripts]
        # N-grams of different lengths cover the same letters, so use their mean rather than their sum.
        scores = (
            scores - scores.max(axis=0, where=is_candidate, initial=-np.inf)
        ) / MAX_NGRAM_LENGTH
        return np.where(
            is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), SCRIPT_MISMATCH_SCORE
        ).take(words.codes, axis=1)

    def _predict(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = split_by_script(texts, self.class_of)
        first_words = labels = letter_counts = confidence = np.zeros(0, np.int64)
        if self.languages and len(words.codes):
            scores = self.word_scores(words)
            first_words, labels = decode_language_spans(
                scores, words.bounds, switch_penalty
            )
            letter_counts = np.add.reduceat(words.lengths, first_words)
            span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
            likelihoods = np.exp(span_scores - span_scores.max(axis=0))
            confidence = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(
                axis=0
            )

        # UNDETERMINED comes first so that argmax selects it when a text has no labeled letters.
        names = pa.array([UNDETERMINED, *self.languages])
        span_offsets = np.searchsorted(first_words, words.bounds)
        text_lang_idx = (get_segment_ids(np.diff(span_offsets)), labels + 1)
        letter_totals, weighted_totals = np.zeros((2, len(texts), len(names)))
        np.add.at(letter_totals, text_lang_idx, letter_counts)
        np.add.at(weighted_totals, text_lang_idx, letter_counts * confidence)
        dominant_lang = letter_totals.argmax(axis=1)

        last_words = np.r_[first_words, len(words.codes)][1:] - 1
        spans = to_struct_array(
            start=words.starts[first_words],
            end=words.starts[last_words] + words.lengths[last_words],
            lang=names.take(labels + 1),
        )
        score = weighted_totals[np.arange(len(texts)), dominant_lang] / np.maximum(
            letter_totals.sum(axis=1), 1
        )
        return to_struct_array(
            lang=names.take(dominant_lang),
            score=score,
            spans=to_list_array(span_offsets, spans),
        )


def fit_language_model(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on all labeled documents.

    Each task accumulates counts in one fixed-size table, and Spark sums the tables. A language is a
    candidate for the scripts that account for at least ``min_script_share`` of its letters.

    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    Duplicate rows are counted each time. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    examples = documents.select(
        F.col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    examples = examples.filter("language IS NOT NULL")
    collect_bounded(examples.select("language").distinct(), MAX_LANGUAGES)
    char_classes = character_classes()
    totals = (
        examples.mapInArrow(
            lambda batches: _count(batches, char_classes),
            "language string, feature long, count double",
        )
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["language"].unique().to_pylist())
    counts = np.zeros((len(languages), NGRAM_BUCKETS + len(CLASSES)))
    lang_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()

    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [NGRAM_BUCKETS])
    )
    background = (ngram_probs.sum(axis=0) + 1 / NGRAM_BUCKETS) / (len(languages) + 1)
    log_probabilities = np.log(
        (1 - SMOOTHING) * ngram_probs + SMOOTHING * background
    ).astype(np.float32)
    uses_script = script_shares >= np.minimum(
        min_script_share, script_shares.max(axis=0, initial=0)
    )
    return LanguageModel(languages, log_probabilities, uses_script, char_classes)


def decode_language_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on ``scores[language, word]`` and return each span's first word and language.

    Each step is vectorized across all texts. Texts are sorted by descending length, so the active
    texts always form a prefix.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[-2::-1]
    step_offsets = lengths_to_offsets(active_counts)
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)

    # path_scores[language, position] is the score of the best path ending there, relative to the best of any language.
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, n_active in zip(step_offsets.tolist(), active_counts.tolist()):
        current = path_scores[:, start : start + n_active]
        current += np.maximum(previous[:, :n_active], -switch_penalty)
        current -= current.max(axis=0)
        previous = current
    path_scores = path_scores.take(packed_indices, axis=1)

    # Backtrack: each span starts at the most recent forced switch to its language.
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = path_scores[:, :-1] < -switch_penalty
    starts = offsets[:-1][lengths > 0]
    ends = offsets[1:][lengths > 0]
    is_span_start[:, starts] = True
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(is_span_start.shape[1], dtype=np.int32), axis=1
    )
    spans = []
    while len(ends):
        labels = path_scores[:, ends - 1].argmax(axis=0)
        first_words = span_starts[labels, ends - 1]
        spans.append([first_words, labels])
        starts, ends = starts[first_words > starts], first_words[first_words > starts]
    first_words, labels = np.concatenate(spans, axis=1)
    order = np.argsort(first_words)
    return first_words[order], labels[order]


def _hash_char_ngrams(words: ScriptWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n-gram length, the hash buckets of the n-grams ending at each letter and word end.

    Only distinct words are hashed. Each bucket array is yielded with its per-word offsets.
    """
    lengths = pc.binary_length(words.vocabulary).to_numpy() // 4
    word_starts = (
        lengths_to_offsets(lengths + MAX_NGRAM_LENGTH)[:-1] + MAX_NGRAM_LENGTH - 1
    )
    padded = np.full(
        lengths.sum() + MAX_NGRAM_LENGTH * len(lengths), ord(" "), np.uint64
    )
    padded[concat_ranges(word_starts, lengths)] = np.frombuffer(
        words.vocabulary.buffers()[2], "<u4", lengths.sum()
    )
    ngram_ends = concat_ranges(word_starts, lengths + 1)
    offsets = lengths_to_offsets(lengths + 1)
    hashes = np.zeros(len(ngram_ends), np.uint64)
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = extend_hashes(hashes, padded[ngram_ends - lag])
        yield (hashes >> np.uint64(64 - NGRAM_HASH_BITS)).view(np.int64), offsets


def _count(
    batches: Iterator[pa.RecordBatch], char_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: n-gram buckets first, then letters per script."""
    counts_by_language = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + len(CLASSES)))
    for batch in batches:
        for language in batch["language"].unique():
            counts = counts_by_language[language.as_py()]
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = split_by_script(texts, char_classes)
                word_freqs = np.bincount(words.codes).astype(np.float64)
                for buckets, offsets in _hash_char_ngrams(words):
                    counts[:NGRAM_BUCKETS] += np.bincount(
                        buckets, np.repeat(word_freqs, np.diff(offsets)), NGRAM_BUCKETS
                    )
                counts[NGRAM_BUCKETS:] += np.bincount(
                    words.classes, words.lengths, len(CLASSES)
                )
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )
