"""Benchmark decontamination: detect benchmark items that have leaked into training documents.

Item questions and answers are stored in a BM25 index. Each document passage queries the index and
retrieves all entries above a score threshold. Each candidate item is then verified by measuring the
overlap of its question and its answer with that region of the document.

Words are lowercased sequences of letters or digits, so matching ignores case, punctuation and
whitespace. The index terms are word bigrams: any passage shares many unigrams with any item, so
the WAND upper bounds could not prune a unigram index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.llm.arrays import (
    from_list_array,
    get_segment_ids,
    concat_ranges,
    find_run_starts,
    to_list_array,
    to_struct_array,
)
from tallyhouse.llm.scripts import character_classes, split_by_script
from tallyhouse.llm.texts import hash_ngrams, make_text_udf
from tallyhouse.llm.wand import BlockMaxIndex
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import hash_block, with_running_aggregate
from tallyhouse.sources.tables import Scratch, new_folder_path

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Each entry is scaled to score this against itself, so one threshold works for both short and long items.
FULL_SCORE = 2**30

# Without an answer column, this trailing fraction of an item's words is the answer and the rest is the prompt.
ANSWER_SHARE = 0.25

FIELDS = ["question", "answer"]
TERM_COUNT_COLUMNS = ["shard", "key", "part", "length", "term", "repeats"]
MATCHES_SCHEMA = "array<struct<key long, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Chunk sizes and thresholds for leak detection.

    Questions and answers are indexed in chunks of at most ``part_words`` words. Passages are three times
    as long and overlap by one chunk, so every chunk fits entirely within some passage. A passage retrieves
    a chunk if it scores at least ``min_score`` times that chunk's maximum possible BM25 score.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``run_words`` that also occur in the document. Only fields that reach ``min_overlap`` count. An item is
    a leak if their covered words total at least ``min_words``, or the whole item if it is shorter. A
    question or a long answer alone is therefore a leak, but a short answer is not. Items with fewer than
    ``run_words`` words never match.
    """

    part_words: int = 64
    min_score: float = 0.3
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    words_per_index: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    Each row has the document id, ``text_hash``, ``item_id``, ``bm25``, ``question_overlap`` and
    ``answer_overlap``. ``bm25`` is the best passage score as a fraction of the maximum possible. The
    overlap of a missing question or answer is 0.

    The index is broadcast, so documents are never shuffled. It holds at most ``words_per_index`` words plus
    one item, at about 100 bytes per word. Larger item sets are split into shards that share global term
    statistics, and each shard requires one scan of the documents.

    Null or empty document and item texts match nothing. Ids may be null or duplicated, in which case
    ``text_hash`` distinguishes documents. Items are deduplicated; duplicate documents produce duplicate rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column), F.xxhash64(text), F.col(text)).toDF(
        "id", "text_hash", "text"
    )
    char_classes = character_classes(with_digits=True)
    output_path = new_folder_path(spark, "leaks")
    with Scratch(spark) as scratch:
        tokenized = _tokenize_items(items, item_id, question, answer, char_classes)
        tokenized = scratch.keep(
            _assign_shards(tokenized, matching, words_per_index, scratch)
        )
        postings = scratch.keep(_build_postings(tokenized, matching, scratch))
        for shard in range(tokenized.agg(coalesce_zero(F.max("shard"))).first()[0] + 1):
            shard_items, shard_postings = (
                df.filter(F.col("shard") == shard) for df in (tokenized, postings)
            )
            index = ItemIndex(
                shard_items.drop("item_id").toArrow(),
                shard_postings.toArrow(),
                matching,
                char_classes,
            )
            leaks = (
                texts.select(
                    "id",
                    "text_hash",
                    F.inline(make_text_udf(index.match, MATCHES_SCHEMA)("text")),
                )
                .join(F.broadcast(shard_items.select("key", "item_id")), "key")
                .select(
                    "id",
                    "text_hash",
                    "item_id",
                    "bm25",
                    "question_overlap",
                    "answer_overlap",
                )
                .withColumnRenamed("id", id_column)
            )
            leaks.write.mode("append").parquet(output_path)
    return spark.read.schema(leaks.schema).parquet(output_path)


def flag_contaminated(
    documents: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per input row with its id's ``contaminated`` flag, leaked ``item_ids`` and maximum metrics.

    Metrics are 0 for clean documents. Ids are matched null-safely.
    """
    join_key = F.struct(F.col(id_column).alias("id")).alias("key")
    metrics = ["bm25", "question_overlap", "answer_overlap"]
    leaks_by_id = leaks.groupBy(join_key).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.max(name).alias(name) for name in metrics],
    )
    return lookup_join(documents.select(join_key), leaks_by_id, "key").select(
        F.col("key.id").alias(id_column),
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *[coalesce_zero(name).alias(name) for name in metrics],
    )


def drop_contaminated(
    documents: DataFrame,
    leaks: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents that ``find_leaks`` reported, matching on id and text hash. The schema is unchanged."""
    leaked_keys = leaks.select(
        F.struct(F.col(id_column).alias("id"), "text_hash").alias("key")
    )
    join_key = F.struct(
        documents[id_column].alias("id"), F.xxhash64(documents[text]).alias("text_hash")
    )
    return documents.join(leaked_keys, join_key == leaked_keys["key"], "left_anti")


class ItemIndex:
    """One shard of tokenized benchmark items, with a BM25 index over their chunks."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        matching: MatchConfig,
        char_classes: np.ndarray,
    ):
        items = items.sort_by("key")
        self._matching = matching
        self._class_of = char_classes
        self._keys = items["key"].to_numpy()
        self._fields = [
            from_list_array(items[name].combine_chunks()) for name in FIELDS
        ]

        item_indices = np.searchsorted(self._keys, postings["key"].to_numpy())
        chunk_keys, entries = np.unique(
            item_indices << 32 | postings["part"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = chunk_keys >> 32
        weights = postings["weight"].to_numpy()
        scaled_weights = np.ceil(
            FULL_SCORE * weights / np.bincount(entries, weights)[entries]
        ).astype(np.int64)
        self._index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64), entries, scaled_weights
        )

    def match(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked items found in each text."""
        words = split_by_script(texts, self._class_of)
        hashes = words.hashes()
        chunk_size = self._matching.part_words
        passage_counts = np.maximum(
            -(-(words.counts - chunk_size) // (2 * chunk_size)), 1
        ) * (words.counts > 1)
        passage_to_text = get_segment_ids(passage_counts)
        starts = words.bounds[passage_to_text] + 2 * chunk_size * concat_ranges(
            0, passage_counts
        )
        stops = np.minimum(starts + 3 * chunk_size, words.bounds[passage_to_text + 1])

        positions, posting_lists = self._index.find_lists(hash_ngrams(hashes, 2))
        offsets = np.searchsorted(positions, starts)
        n_terms = np.searchsorted(positions, stops - 1) - offsets
        threshold = max(int(self._matching.min_score * FULL_SCORE), 1)
        passages, entries, scores = self._index.search(
            get_segment_ids(n_terms),
            posting_lists[concat_ranges(offsets, n_terms)],
            threshold,
        ).T

        pair_keys = (
            passage_to_text[passages] * len(self._keys) + self._item_of_entry[entries]
        )
        order = np.argsort(pair_keys)
        leaks = []
        for hits in np.split(order, find_run_starts(pair_keys[order]))[1:]:
            text_idx, item_idx = divmod(pair_keys[hits[0]], len(self._keys))
            # Pad the window: an answer may come well after its question, or an unretrieved chunk may precede a hit.
            start = max(
                starts[passages[hits]].min() - 3 * chunk_size, words.bounds[text_idx]
            )
            stop = min(
                stops[passages[hits]].max() + 3 * chunk_size, words.bounds[text_idx + 1]
            )
            if overlaps := self._verify(item_idx, hashes[start:stop]):
                leaks.append(
                    (
                        text_idx,
                        item_idx,
                        min(scores[hits].max() / FULL_SCORE, 1),
                        *overlaps,
                    )
                )

        text_idx, item_idx, bm25, question_overlap, answer_overlap = (
            np.array(leaks, np.float64).reshape(-1, 5).T
        )
        keys = self._keys[item_idx.astype(int)]
        matches = to_struct_array(
            key=keys,
            bm25=bm25,
            question_overlap=question_overlap,
            answer_overlap=answer_overlap,
        )
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    def _verify(self, item_idx: int, context_words: np.ndarray) -> list[float] | None:
        """Return the item's question and answer overlaps with ``context_words``, or None if it is not a leak."""
        overlaps, matched_words, total_words = [], 0, 0
        for offsets, words in self._fields:
            field_words = words[offsets[item_idx] : offsets[item_idx + 1]].view(
                np.uint64
            )
            overlap_count = _count_overlapping_words(
                field_words, context_words, self._matching.run_words
            )
            overlaps.append(overlap_count / max(len(field_words), 1))
            matched_words += (
                overlap_count if overlaps[-1] >= self._matching.min_overlap else 0
            )
            total_words += len(field_words)
        return (
            overlaps
            if matched_words >= min(self._matching.min_words, total_words)
            else None
        )


def _count_overlapping_words(
    words: np.ndarray, context_words: np.ndarray, ngram_size: int
) -> int:
    """Count the words covered by n-grams shared with ``context_words``, capping n at ``len(words)``."""
    n = min(ngram_size, len(words))
    if not n:
        return 0
    is_shared = np.isin(hash_ngrams(words, n), hash_ngrams(context_words, n))
    return np.count_nonzero(np.convolve(is_shared, np.ones(n, bool)))


def _tokenize_items(
    items: DataFrame,
    item_id: str,
    question: str,
    answer: str | None,
    char_classes: np.ndarray,
) -> DataFrame:
    """Return distinct items, each with a unique ``key`` and the word hashes of its ``question`` and ``answer``."""

    def hash_words(texts: pa.Array) -> pa.ListArray:
        words = split_by_script(texts, char_classes)
        return to_list_array(words.bounds, words.hashes().view(np.int64))

    tokenize = make_text_udf(hash_words, "array<long>")
    if answer:
        fields = items.select(F.col(item_id), tokenize(question), tokenize(answer))
    else:
        question_len = F.ceil((1 - ANSWER_SHARE) * F.size("words")).cast("int")
        fields = items.select(F.col(item_id), tokenize(question)).toDF(
            "item_id", "words"
        )
        fields = fields.select(
            "item_id",
            F.slice("words", 1, question_len),
            F.slice("words", question_len + 1, F.size("words")),
        )
    return (
        fields.toDF("item_id", *FIELDS)
        .distinct()
        .withColumn("key", F.monotonically_increasing_id())
    )


def _build_postings(
    tokenized: DataFrame, matching: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each item chunk (``part``)."""
    schema = ", ".join(f"{name} long" for name in TERM_COUNT_COLUMNS)
    term_counts = scratch.keep(
        tokenized.drop("item_id").mapInArrow(
            partial(_count_terms, matching=matching), schema
        )
    )
    n_chunks, n_terms = term_counts.agg(
        F.count_distinct("key", "part"), coalesce_zero(F.sum("repeats"))
    ).first()
    doc_freqs = term_counts.groupBy("term").count()
    idf = F.log1p((n_chunks - F.col("count") + 0.5) / (F.col("count") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * n_chunks / max(n_terms, 1))
    weight = idf * F.col("repeats") * (K1 + 1) / (F.col("repeats") + length_norm)
    return lookup_join(term_counts, doc_freqs, "term").select(
        "shard", "key", "part", "term", weight.alias("weight")
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Split items into chunks of nearly equal length and compute term frequencies per chunk."""
    for batch in batches:
        rows = []
        for item in batch.to_pylist():
            fields = [np.array(item[name], np.int64).view(np.uint64) for name in FIELDS]
            # Skip a field that is too short to be a leak on its own, provided the other field is long enough.
            to_index = [
                field for field in fields if len(field) >= matching.min_words
            ] or [field for field in fields if len(field)]
            chunks = [
                chunk
                for field in to_index
                for chunk in np.array_split(
                    field, -(-len(field) // matching.part_words)
                )
            ]
            for chunk_idx, chunk in enumerate(chunks):
                terms, counts = np.unique(
                    hash_ngrams(chunk, 2).view(np.int64), return_counts=True
                )
                rows.append(
                    np.broadcast_arrays(
                        item["shard"],
                        item["key"],
                        chunk_idx,
                        len(chunk) - 1,
                        terms,
                        counts,
                    )
                )
        yield pa.record_batch(list(np.concatenate(rows, axis=1)), TERM_COUNT_COLUMNS)


def _assign_shards(
    tokenized: DataFrame, matching: MatchConfig, words_per_index: int, scratch: Scratch
) -> DataFrame:
    """Drop items that are too short to match and assign each remaining item to an index ``shard``."""
    n_words = F.size("question") + F.size("answer")
    eligible = scratch.keep(tokenized.filter(n_words >= matching.run_words))
    with_offsets = with_running_aggregate(
        eligible, "before", F.sum, n_words, block=hash_block("key"), order=["key"]
    )
    return with_offsets.withColumn(
        "shard", F.floor(coalesce_zero("before") / words_per_index)
    ).drop("before")
