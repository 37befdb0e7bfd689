"""Settings and helpers shared by the predefined queries and the pipeline: tables, folds, thresholds and weights."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixResult, mix_sources
from tallyhouse.llm.quality import QualityModel, fit_quality_model
from tallyhouse.llm.texts import word_count
from tallyhouse.llm.token_shards import read_token_shards, write_token_shards
from tallyhouse.llm.tokenizer import load_tokenizer
from tallyhouse.sources.tables import new_folder_path, table_path

# One of the four folds is held out from training for evaluation.
FOLDS, HELD_OUT_FOLD = 4, 2

MIN_QUALITY = 0.7

# Weights are assigned to sources round-robin. The budget is 1.5 epochs of the corpus, capped at 2 epochs per source.
SOURCE_WEIGHTS = [5, 2, 1]
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

END_OF_DOCUMENT = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the documents using the ``labels`` table, excluding the held-out fold."""
    return fit_quality_model(
        documents,
        read_corpus_table(documents.sparkSession, data_dir, "labels").filter(
            ~held_out()
        ),
    )


def build_source_mix(documents: DataFrame) -> MixResult:
    """Build the weighted source mix, measuring document size in words."""
    return mix_sources(
        documents,
        lambda sizes: dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
        word_count("text"),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
    )


def pack_documents(
    documents: DataFrame, output_dir: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = documents.sparkSession
    output_dir = output_dir or new_folder_path(spark, "tokens")
    write_token_shards(
        documents, load_tokenizer(tokenizer), output_dir, end_id=END_OF_DOCUMENT
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
