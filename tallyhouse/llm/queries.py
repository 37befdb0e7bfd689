"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Queries that write files accept ``out``, which defaults to a new path under the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import find_leaks, flag_contaminated
from tallyhouse.llm.embeddings import group_similar_embeddings
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.minhash import group_near_duplicates
from tallyhouse.llm.recipe import held_out, read_corpus_table
from tallyhouse.llm.sketches import SimilarityConfig
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import load_tokenizer
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import new_folder_path, store

# DuckDB reference query for ``minhash_near_duplicates``. It compares every pair of documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(length - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity >= 0.85 on 3-word shingles, and mark the first in each group as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def warc_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read them back and resolve revisit records."""
    out = out or new_folder_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), out)
    records = store(
        read_warc(spark, out).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response"),
            F.octet_length("payload").cast("long").alias("stored_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        )
    )
    responses = (
        records.filter("record_type = 'response'")
        .groupBy("response")
        .agg(
            F.max("stored_bytes").alias("payload_bytes"),
            F.max("page_id").alias("response_page"),
        )
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
        "refers_to"
    )
    return lookup_join(records, responses, "response").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training folds, and predict the language of each document and its spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_language_model(documents.filter(~held_out())).identify("text")
    return documents.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and return their offsets and checksums."""
    return recipe.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), out, tokenizer
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings by cosine similarity >= 0.95, and keep the first in each group."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to their target weights, and return the number of words each document contributes."""
    mix = recipe.build_source_mix(read_corpus_table(spark, data_dir, "documents"))
    # Wrap the join key in an array so null sources match. The source count is bounded, so broadcasting is safe.
    sources = F.broadcast(mix.sources.withColumn("sources", F.array("source")))
    return mix.documents.join(sources, "sources").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document, tokenizing only cache misses, and flag documents that exceed ``limit``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents,
        load_tokenizer(tokenizer),
        cache_dir or new_folder_path(spark, "token-counts"),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents,
        find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark")),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared or inherited license for each row of the ``files`` table (doc_id, path, text)."""
    return scan_licenses(read_corpus_table(spark, data_dir, "files"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels in the training folds, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = recipe.train_quality_model(documents, data_dir).assess("text")["score"]
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )
