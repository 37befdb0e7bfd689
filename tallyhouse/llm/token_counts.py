"""Cached token counting. Each distinct text is tokenized only once, within and across runs."""

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import make_text_udf, sanitize_text
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Scratch, collect_bounded, literal_table, store

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    normalize: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """Return each input row's id, ``n_bytes``, ``n_tokens``, and a ``cached`` flag that is true for cache hits.

    Text is normalized by replacing null with an empty string, repairing invalid UTF-8 and applying
    ``normalize``. Both counts are computed on the normalized text, and its SHA-256 is the cache key. The
    cache has one Parquet table per tokenizer version under ``cache_dir``. Only digests are joined to the
    cache. For each missing digest, one text is fetched and tokenized and its count is appended, so a run
    with no cache misses shuffles no text.

    Null and empty texts have 0 bytes and 0 tokens. Ids may be null, and duplicate rows are tokenized once.
    Runs may share a cache: if two append the same count, it is stored twice and deduplicated on read.
    """
    spark = documents.sparkSession
    cache = Location(spark, cache_dir) / f"tokenizer={tokenizer.version}"
    contents = documents.select(
        F.col(id_column).alias("id"),
        sanitize_text(normalize(sanitize_text(text))).alias("content"),
    )
    # Unlike the digest, this join key includes the id, so duplicate texts don't cause partition skew.
    contents = contents.withColumn("handle", F.xxhash64("id", "content"))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    count_udf = make_text_udf(
        lambda texts: pc.list_value_length(tokenizer.encode(texts)).cast("int64"),
        "long",
    )

    with transient_shuffles(spark), Scratch(spark) as scratch:
        row_digests = scratch.keep(
            contents.select(
                "id", "handle", digest, F.octet_length("content").alias("n_bytes")
            )
        )
        handles = row_digests.groupBy("digest", "handle").agg(
            (F.count("*") > 1).alias("is_repeated")
        )
        representatives = handles.groupBy("digest").agg(
            F.min(F.struct("is_repeated", "handle")).alias("chosen")
        )
        misses = scratch.keep(
            representatives.join(
                _read_cached_counts(cache), "digest", "left_anti"
            ).select("digest", "chosen.*")
        )
        # Fetched texts only need deduplication when the representative row is itself duplicated.
        for (is_repeated,) in collect_bounded(misses.select("is_repeated").distinct()):
            to_fetch = misses.filter(F.col("is_repeated") == is_repeated)
            fetched = (
                contents.join(to_fetch, "handle")
                .filter(digest == F.col("digest"))
                .select("digest", "content")
            )
            deduped = fetched.distinct() if is_repeated else fetched
            deduped.select("digest", count_udf("content").alias("n_tokens")).write.mode(
                "append"
            ).parquet(cache.path)

        counts = (
            _read_cached_counts(cache)
            .unionByName(misses, allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                F.max("n_tokens").alias("n_tokens"),
                (F.count("handle") == 0).alias("cached"),
            )
        )
        columns = [
            F.col("id").alias(id_column),
            F.col("n_bytes").cast("long"),
            "n_tokens",
            "cached",
        ]
        return store(lookup_join(row_digests, counts, "digest").select(*columns))


def _read_cached_counts(cache: Location) -> DataFrame:
    if not cache.exists():
        return literal_table(cache.spark, [], CACHE_SCHEMA)
    return cache.spark.read.schema(CACHE_SCHEMA).parquet(cache.path)
