"""Five-stage pipeline that converts raw documents into bit-packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
corpus directory containing ``labels`` and ``benchmark``. All stages but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import drop_contaminated, find_leaks
from tallyhouse.llm.minhash import drop_near_duplicates
from tallyhouse.llm.mixing import resample_documents
from tallyhouse.llm.sketches import SimilarityConfig
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.tables import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    Scores depend only on the text, so duplicate rows are kept or dropped together. If none of the documents
    are labeled, every document with at least one word is kept.
    """
    return docs.filter(
        recipe.train_quality_model(docs, sf_dir).assess("text")["score"]
        >= recipe.MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on 5-word shingles, keeping the smallest id.

    Identical rows collapse to one. Rows with no words or a null id never match a different row.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is contaminated by a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, recipe.read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document to zero, one or two rows to approximate the target source weights.

    A null source is its own group, null text counts as zero words, and rows with the same id and source
    are sampled together.
    """
    return resample_documents(docs, recipe.build_source_mix(docs))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token ids to shards and return ``start``, ``n_tokens`` and ``ids_crc32`` for each row.

    Duplicate rows are written once per occurrence. Null text produces only the end-of-document id.
    """
    return recipe.pack_documents(docs, out)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_id_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing shards to ``out`` or the shared directory.

    Intermediate results are checkpointed as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Empty input produces an empty result.
    """
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with transient_shuffles(spark), Scratch(spark) as scratch:
        for _, stage in transform_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, out)
