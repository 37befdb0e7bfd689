"""A multiple-instance quality classifier that learns passage importance from document-level labels.

Each passage is represented by word shape, repetition and hashed bag-of-words features. A small network
encodes the passages, pools them with gated attention and scores the weighted sum.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    from_string_array,
    get_segment_ids,
    concat_ranges,
    find_run_starts,
    to_list_array,
    to_struct_array,
)
from tallyhouse.llm.attention import Parameters, TrainingConfig, forward, train
from tallyhouse.llm.texts import (
    split_on_spaces,
    make_text_udf,
    sanitize_text,
    word_count,
)
from tallyhouse.sources.tables import Scratch

PASSAGE_WORDS = 64
WORD_BUCKETS = 128

# ASCII character classes. The fraction of a word in each class is a word shape feature.
CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
]

# Feature layout: character class fractions, six more word features, three passage features, then hashed word counts.
NUM_TEXT_STATS = len(CHARACTER_CLASSES) + 6 + 3
NUM_FEATURES = NUM_TEXT_STATS + WORD_BUCKETS

# Lower bound on the scale, so that near-constant training features are not amplified to unit variance.
MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the means (``centers``) and scales (``spreads``) that standardize its input."""

    parameters: Parameters
    centers: np.ndarray
    spreads: np.ndarray
    passage_words: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the document's ``score`` from 0 to 1 and each passage's ``attention`` weight.

        A text of n words is split into ceil(n / ``passage_words``) passages of nearly equal length. Text
        that is null or has no words has no passages and scores 0.
        """
        return make_text_udf(
            self._assess, "struct<score double, attention array<float>>"
        )(text)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        features, offsets = extract_passage_features(texts, self.passage_words)
        scores = np.zeros(len(texts))
        attention = np.zeros(0)
        if len(features):
            outputs = forward(
                self.parameters,
                (features - self.centers) / self.spreads,
                np.unique(offsets),
            )
            scores[np.diff(offsets) > 0], attention = outputs.scores, outputs.attention
        return to_struct_array(
            score=scores, attention=to_list_array(offsets, attention.astype(np.float32))
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 8000,
    max_passages: int = 100_000,
    passage_words: int = PASSAGE_WORDS,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on document-level ``labels`` joined by id, where ``label`` is 1 for good and 0 for bad.

    The network is fitted in memory on a seeded sample of at most ``max_documents`` labeled documents
    and at most ``max_passages`` passages in total. Each passage takes ``4 * NUM_FEATURES`` bytes.

    Null ids, null labels and texts without words are excluded. For duplicate ids, labels are averaged
    and the lexicographically smallest text is used. With no training examples, every text that has a
    word scores ``attention.PRIOR_SCORE``.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    numeric_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
    )
    order = [F.xxhash64(F.lit(training.seed), "id"), "id"]
    sampled_labels = (
        numeric_labels.filter("label BETWEEN 0 AND 1")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(*order)
        .limit(max_documents)
    )

    def extract_features(batch: pa.Array) -> pa.ListArray:
        features, offsets = extract_passage_features(batch, passage_words)
        return to_list_array(offsets * NUM_FEATURES, features.ravel())

    with Scratch(documents.sparkSession) as scratch:
        sample = scratch.keep(
            texts.join(F.broadcast(sampled_labels), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("passages", F.ceil(word_count("text") / passage_words))
        )
        within_budget = (
            sample.filter(F.col("passages").between(1, max_passages))
            .select(
                "id",
                F.sum("passages").over(Window.orderBy(*order)).alias("passages_so_far"),
            )
            .filter(F.col("passages_so_far") <= max_passages)
        )
        features_column = make_text_udf(extract_features, "array<float>")("text").alias(
            "features"
        )
        examples = (
            sample.join(F.broadcast(within_budget), "id")
            .select("passages_so_far", "label", features_column)
            .toArrow()
        )

    # Copy the features only once, into the seeded order, then standardize them in place.
    order = np.argsort(examples["passages_so_far"].to_numpy())
    bags = [
        examples["features"][int(row)].values.to_numpy().reshape(-1, NUM_FEATURES)
        for row in order
    ]
    features = np.concatenate([np.zeros((0, NUM_FEATURES), np.float32), *bags])
    means = np.zeros(NUM_FEATURES, np.float32)
    scales = np.ones(NUM_FEATURES, np.float32)
    if len(features):
        means[:NUM_TEXT_STATS] = features[:, :NUM_TEXT_STATS].mean(
            axis=0, dtype=np.float64
        )
        scales[:NUM_TEXT_STATS] = np.maximum(
            features[:, :NUM_TEXT_STATS].std(axis=0, dtype=np.float64),
            MIN_FEATURE_SCALE,
        )
    features -= means
    features /= scales
    offsets = lengths_to_offsets(np.fromiter(map(len, bags), np.int64))
    parameters = train(features, offsets, examples["label"].to_numpy()[order], training)
    return QualityModel(parameters, means, scales, passage_words)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``NUM_FEATURES`` values per passage, and the row offsets of each text."""
    words = split_on_spaces(texts)
    passage_counts = -(-words.counts // passage_words)
    features = np.zeros((passage_counts.sum(), NUM_FEATURES), np.float32)
    if len(features):
        text_ids = get_segment_ids(passage_counts)
        passage_starts = (
            words.bounds[text_ids]
            + concat_ranges(0, passage_counts)
            * words.counts[text_ids]
            // passage_counts[text_ids]
        )
        lengths = np.diff(passage_starts, append=len(words.codes))
        passage_ids = get_segment_ids(lengths)

        repeats_previous = np.r_[False, words.codes[1:] == words.codes[:-1]]
        repeats_previous[passage_starts] = False
        passage_word_keys = np.sort(passage_ids * len(words.vocabulary) + words.codes)
        totals = [
            *(
                np.add.reduceat(feature.take(words.codes), passage_starts)
                for feature in _extract_word_features(words.vocabulary)
            ),
            np.add.reduceat(repeats_previous, passage_starts, dtype=np.int32),
            np.bincount(passage_ids[find_run_starts(passage_word_keys)]),
        ]
        features[:, : NUM_TEXT_STATS - 1] = np.transpose(totals) / lengths[:, None]
        features[:, NUM_TEXT_STATS - 1] = lengths**-0.5

        flat_indices = passage_ids * WORD_BUCKETS + (
            words.hashes() % WORD_BUCKETS
        ).view(np.int64)
        bucket_counts = np.bincount(
            flat_indices, minlength=len(passage_starts) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        features[:, NUM_TEXT_STATS:] = np.sqrt(bucket_counts / passage_words)
    return features, lengths_to_offsets(passage_counts)


def _extract_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix with one row per feature and one column per distinct word."""
    offsets, utf8_bytes = from_string_array(vocabulary)
    word_starts = offsets[:-1]
    byte_lengths = np.diff(offsets)
    class_fractions = [
        np.add.reduceat(
            np.isin(np.arange(256), list(char_class.encode())).take(utf8_bytes),
            word_starts,
            dtype=np.int32,
        )
        / byte_lengths
        for char_class in CHARACTER_CLASSES
    ]
    char_lengths = pc.utf8_length(vocabulary).to_numpy()
    masks = [
        predicate(vocabulary)
        for predicate in (
            pc.utf8_is_alpha,
            pc.utf8_is_lower,
            pc.utf8_is_title,
            pc.utf8_is_upper,
        )
    ]
    flags = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.array(
        [*class_fractions, *flags, char_lengths <= 3, np.log(char_lengths)], np.float32
    )
