"""Near-duplicate text detection using an inverted index over bottom-k MinHash sketches.

1. Compute a sketch and a shingle set digest for each text in one pass, then deduplicate by digest.
2. Apply prefix filtering. If matching sketches differ in at most m values, indexing each sketch by
   its m + 1 rarest values puts the pair in a common list. Boilerplate is frequent, so rarely indexed.
3. Compare documents that share an inverted list by their union sketch. Full shingle sets are fetched
   only for candidates, and an edge is created only after verifying the exact Jaccard similarity.
4. Process long lists in two passes. The first compares within random blocks, which connects a group
   of near duplicates in linear time. The second compares documents outside the largest component with
   the whole list, tile by tile. No list is truncated, and a pair is skipped only if already connected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.duplicates import (
    TILE_COLUMNS,
    assign_tiles,
    map_tiles,
    with_component_id,
    with_component_label,
)
from tallyhouse.llm.sketches import SimilarityConfig, TileMatcher
from tallyhouse.llm.texts import make_text_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.tables import Scratch, store

# Target documents per block. Blocks are smaller if their total shingle count would exceed BLOCK_SHINGLES.
FIRST_PASS_BLOCK = 64
SECOND_PASS_BLOCK = 512
BLOCK_SHINGLES = 2_000_000

# Maximum number of long lists probed per document in the first pass, with one block per list.
MAX_LONG_LIST_PROBES = 2

TILE_MEMBER_COLUMNS = [*TILE_COLUMNS, "block", "settled_below", "key", "label"]


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates, returning the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. ``kept`` is true for the row with that id.

    Null texts and texts without words have no shingles and never match. Rows with a null id never match
    either; they are kept and have a null component. Each row is evaluated on its own text, even when
    rows share an id, so identical rows get the same result.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")
    )
    texts = texts.withColumn("variant", F.xxhash64("text"))
    sketch_udf = make_text_udf(
        similarity.sketches, "struct<size long, digest binary, sketch array<long>>"
    )

    with transient_shuffles(spark), Scratch(spark) as scratch:
        sketched_docs = scratch.keep(
            texts.select("id", "variant", sketch_udf("text").alias("set"))
            .select("id", "variant", "set.*")
            .withColumn(
                "digest",
                F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("digest")),
            )
        )
        representatives = scratch.keep(
            sketched_docs.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min(F.struct("id", "variant", "size", "sketch")).alias("first"))
            .select(F.monotonically_increasing_id().alias("key"), "digest", "first.*")
        )
        components = _find_duplicate_components(
            texts, representatives, similarity, scratch
        )
        groups = with_component_id(
            representatives.select("key", "digest", "id"), components, scratch
        )
        component_id = F.coalesce("component_id", "id")
        return store(
            lookup_join(
                sketched_docs.select("id", "size", "digest"),
                groups.select("digest", "component_id"),
                "digest",
            ).select(
                F.col("id").alias(id_column),
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as kept, with their original columns.

    Rows that share an id are deduplicated, choosing the text deterministically. Rows with a null id are deduplicated by text.
    """
    groups = group_near_duplicates(
        documents, similarity, id_column=id_column, text=text
    )

    def build_dedup_key(text_hash: Column) -> Column:
        """Build a key from the id, falling back to the text hash so that null ids do not become a hot key."""
        return F.struct(
            F.col(id_column).alias("id"),
            F.when(F.isnull(id_column), text_hash).alias("text"),
        ).alias("key")

    dropped_keys = (
        groups.groupBy(build_dedup_key(F.lit(0).cast("long")))
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )
    keyed_docs = documents.select(
        build_dedup_key(F.xxhash64(text)),
        F.xxhash64(text).alias("variant"),
        F.struct("*").alias("row"),
    )
    # Spark also applies this window group limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("variant"))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(dropped_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_duplicate_components(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of the near-duplicate graph over the representatives' keys."""
    matcher = TileMatcher(similarity)
    indexed_docs = scratch.keep(
        _build_inverted_lists(representatives, similarity, scratch)
    )
    first_pass_candidates = scratch.keep(
        _filter_candidates(_build_first_pass_tiles(indexed_docs), matcher)
    )

    long_list_docs = indexed_docs.filter(F.size("long_lists") > 0)
    candidate_docs = scratch.keep(
        indexed_docs.join(
            first_pass_candidates.select("key").union(long_list_docs.select("key")),
            "key",
            "left_semi",
        )
    )
    shingles = make_text_udf(similarity.shingle_sets, "array<long>")("text").alias(
        "shingles"
    )
    shingle_sets = scratch.keep(
        texts.join(
            candidate_docs.select("key", "id", "variant", "size", "sketch"),
            ["id", "variant"],
        )
        .dropDuplicates(["key"])
        .select("key", "size", "sketch", shingles)
    )

    def find_edges(candidates: DataFrame) -> DataFrame:
        return map_tiles(
            candidates.join(shingle_sets, "key"), matcher.verify, ["a", "b"]
        )

    components = connected_components(find_edges(first_pass_candidates), scratch)
    tiles = _build_second_pass_tiles(
        with_component_label(long_list_docs, components), scratch
    )
    # Second-pass edges link component labels, so connected components only needs to run on those labels.
    merged_components = connected_components(
        find_edges(_filter_candidates(tiles, matcher)), scratch
    )
    relabeled = lookup_join(
        components, merged_components.toDF("component", "merged_into"), "component"
    )
    return relabeled.select(
        "node", F.coalesce("merged_into", "component").alias("component")
    ).union(merged_components)


def _build_inverted_lists(
    representatives: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the representatives that share an inverted list, with their ``short_lists`` and ``long_lists``.

    Values in ``sketch`` that identify one of those lists are flagged by adding 1.
    """
    numerator, denominator = similarity.ratio()
    sketch_values = representatives.select(
        "key", "size", F.explode("sketch").alias("bucket")
    )
    frequencies = scratch.keep(
        sketch_values.groupBy("bucket").count().filter("count > 1")
    )

    # Values unique to one sketch are the rarest. They count toward the prefix length but need no inverted list.
    prefix_length = (
        F.least(
            F.lit(similarity.tolerated_misses()),
            F.expr(f"size * {denominator - numerator} div {numerator}"),
        )
        + 1
    )
    unique_count = F.least("size", F.lit(similarity.sketch_size)) - F.count("*").over(
        Window.partitionBy("key")
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy("count", "bucket"))
    postings = scratch.keep(
        lookup_join(sketch_values, frequencies, "bucket", "inner")
        .withColumn("is_listed", unique_count + rank <= prefix_length)
        .filter("is_listed")
        .select("bucket", "key", "size")
    )

    # Near duplicates produce many lists with identical members. Keep only the one with the smallest bucket.
    distinct_lists = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("length"),
            F.sum("size").alias("volume"),
            F.bit_xor(F.xxhash64("key")).alias("members"),
        )
        .filter("length > 1")
        .groupBy("members", "length", "volume")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            _compute_block_count(
                F.col("length"), F.col("volume"), FIRST_PASS_BLOCK
            ).alias("blocks"),
        )
    )
    entry = F.struct("bucket", "blocks")
    memberships = (
        lookup_join(postings, distinct_lists, "bucket", "inner")
        .groupBy("key")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(F.when(F.col("blocks") == 1, entry)).alias("short_lists"),
            F.sort_array(F.collect_list(F.when(F.col("blocks") > 1, entry))).alias(
                "long_lists"
            ),
        )
    )
    flagged_sketch = F.transform(
        "sketch", lambda value: value + F.array_contains("buckets", value).cast("long")
    )
    return (
        representatives.join(memberships, "key")
        .withColumn("sketch", flagged_sketch)
        .drop("digest", "buckets")
    )


def _build_first_pass_tiles(indexed_docs: DataFrame) -> DataFrame:
    """Build one tile per short list, and assign each document to one block of each long list it probes."""
    probed_lists = F.concat(
        "short_lists", F.slice("long_lists", 1, MAX_LONG_LIST_PROBES)
    )
    block = F.pmod(F.xxhash64("key", "bucket"), F.col("blocks"))
    return indexed_docs.select(
        "key", "size", "sketch", F.inline(probed_lists)
    ).withColumns(
        {
            **dict.fromkeys(["block", "low", "high"], block),
            "settled_below": F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(0),
            "label": F.col("key"),
        }
    )


def _build_second_pass_tiles(labeled_docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles that pair each long list's outliers (documents outside its largest component) with the whole list."""
    members = scratch.keep(
        labeled_docs.select(
            "key", "label", "size", F.explode("long_lists.bucket").alias("bucket")
        )
    )
    largest_component = F.max(F.struct("length", "volume", "label"))
    outlier_count = F.sum("length") - largest_component["length"]
    outlier_shingle_count = F.sum("volume") - largest_component["volume"]
    unresolved_lists = scratch.keep(
        members.groupBy("bucket", "label")
        .agg(F.count("*").alias("length"), F.sum("size").alias("volume"))
        .groupBy("bucket")
        .agg(
            largest_component["label"].alias("main_label"),
            _compute_block_count(
                largest_component["length"],
                largest_component["volume"],
                SECOND_PASS_BLOCK,
            ).alias("main_blocks"),
            _compute_block_count(
                outlier_count, outlier_shingle_count, SECOND_PASS_BLOCK
            ).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    members_with_sketches = lookup_join(
        members, unresolved_lists, "bucket", "inner"
    ).join(labeled_docs.select("key", "sketch"), "key")
    is_outlier = F.col("label") != F.col("main_label")
    tiles = assign_tiles(
        members_with_sketches, is_outlier, F.col("stray_blocks"), F.col("main_blocks")
    )
    return tiles.withColumn("settled_below", F.col("bucket"))


def _compute_block_count(
    length: Column, shingle_count: Column, documents_per_block: int
) -> Column:
    return F.greatest(
        F.ceil(length / documents_per_block),
        F.least(length, F.ceil(shingle_count / BLOCK_SHINGLES)),
    )


def _filter_candidates(tiles: DataFrame, matcher: TileMatcher) -> DataFrame:
    """Return the tile members that have at least one candidate match in the same tile."""

    def filter_tile(tile):
        candidate_rows = matcher.screen(tile)
        return [tile[name].to_numpy()[candidate_rows] for name in TILE_MEMBER_COLUMNS]

    return map_tiles(
        tiles.select(*TILE_MEMBER_COLUMNS, "size", "sketch"),
        filter_tile,
        TILE_MEMBER_COLUMNS,
    )
