"""Mix possibly overlapping sources according to target weights.

Document sizes are aggregated by pattern: the set of sources that a document belongs to. A flow that
minimizes repetition allocates each pattern's tokens to its sources. The documents of a pattern are then
concatenated in a seeded order, once per epoch, and each source is assigned a contiguous token range.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.llm.quota_flow import (
    Pattern,
    Source,
    compute_capped_targets,
    allocate_tokens,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_aggregate
from tallyhouse.sources.tables import collect_bounded, literal_table, store

Weights = Mapping[Source, float] | Callable[[dict[Source, int]], Mapping[Source, float]]

# Number of leading bits of a document's seeded sort hash that form its block id.
BLOCK_BITS = 12


@dataclass(frozen=True)
class MixResult:
    """The per-document and per-source allocations of a mix.

    ``documents`` has the id, ``sources``, ``size``, the number of ``copies``, and the source assigned to
    each copy (``credited_to``). ``sources`` has each ``source`` with its ``source_size``, ``target`` and
    allocated tokens (``routed``), which fall short of the target if overlapping sources exhaust their shared data.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixResult:
    """Compute how many copies of each document to sample so that the sources approximate their weights.

    ``source`` names a column holding one source or an array of sources. ``weights`` maps sources to weights,
    or is a function that builds that mapping from the source sizes, given in code point order with null last.
    The budget is ``budget_share`` times the total document size, and each source is capped at ``max_epochs``
    times its own size. Documents are sampled whole, at most ceil(``max_epochs``) times. Each copy is assigned
    to the source whose token range contains its midpoint, so a range boundary is off by at most half a document.

    Null is treated as a regular source, and a null array as containing only that source. Sources without a
    weight and documents with an empty array get no allocation. Null or negative sizes count as 0. Rows with
    the same id and sources, including nulls, are merged into one output row with their sizes summed. The
    result depends on the seed but not on the partitioning. More than 100,000 patterns raise an error.
    """
    spark = documents.sparkSession
    document_sizes = store(
        documents.groupBy(
            F.col(id_column).alias("id"),
            get_document_sources(documents, source).alias("sources"),
        ).agg(F.sum(F.greatest(size.cast("long"), F.lit(0))).alias("size"))
    )
    totals = collect_bounded(document_sizes.groupBy("sources").agg(F.sum("size")))
    pattern_sizes = {
        tuple(pattern): total
        for pattern, total in sorted(
            totals, key=lambda row: [*map(_source_sort_key, row[0])]
        )
    }
    source_totals = Counter()
    for pattern, total in pattern_sizes.items():
        source_totals.update(dict.fromkeys(pattern, total))
    source_sizes = {
        name: source_totals[name]
        for name in sorted(source_totals, key=_source_sort_key)
    }

    limits = {name: max_epochs * total for name, total in source_sizes.items()}
    budget = budget_share * sum(pattern_sizes.values())
    targets = compute_capped_targets(
        weights(source_sizes) if callable(weights) else weights, limits, budget
    )
    allocation = allocate_tokens(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_epochs,
    )

    allocated_tokens = sum(map(Counter, allocation.values()), Counter())
    summary = [
        (name, total, targets[name], allocated_tokens[name])
        for name, total in source_sizes.items()
    ]
    document_copies = _allocate_copies(
        document_sizes,
        _build_source_ranges(spark, pattern_sizes, allocation),
        math.ceil(max_epochs),
        seed,
    )
    return MixResult(
        document_copies.withColumnRenamed("id", id_column),
        literal_table(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
    )


def resample_documents(
    documents: DataFrame,
    mix: MixResult,
    *,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return the mix's input rows unchanged, each repeated according to its copy count."""
    join_key = F.struct(
        F.col(id_column).alias("id"),
        get_document_sources(documents, source).alias("sources"),
    )
    copy_counts = mix.documents.filter("copies > 0").select(
        F.struct(F.col(id_column).alias("id"), "sources").alias("key"), "copies"
    )
    rows = documents.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        store(copy_counts), "key"
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def get_document_sources(documents: DataFrame, source: str) -> Column:
    """Return each document's distinct sources as a sorted array."""
    if not isinstance(documents.schema[source].dataType, ArrayType):
        return F.array(F.col(source).cast("string"))
    sorted_sources = F.array_sort(F.array_distinct(F.col(source).cast("array<string>")))
    return F.coalesce(sorted_sources, F.array(F.lit(None).cast("string")))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _build_source_ranges(
    spark: SparkSession,
    pattern_sizes: dict[Pattern, int],
    allocation: dict[Pattern, dict[Source, int]],
) -> DataFrame:
    """Build one row per pattern with its epoch length and the end offset of each source's token range."""
    rows = [
        (pattern, size, [*zip(pattern, accumulate(allocation[pattern].values()))])
        for pattern, size in pattern_sizes.items()
    ]
    schema = "sources array<string>, epoch long, stretches array<struct<source string, end long>>"
    return literal_table(spark, rows, schema)


def _allocate_copies(
    document_sizes: DataFrame, source_ranges: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Assign each document's copies to sources. Running totals are computed by block to avoid sorting a source in one task."""
    document_sizes = document_sizes.withColumn("place", F.xxhash64(F.lit(seed), "id"))
    block = F.shiftright("place", 64 - BLOCK_BITS)
    with_offsets = with_running_aggregate(
        document_sizes,
        "before",
        F.sum,
        F.col("size"),
        by=["sources"],
        block=block,
        order=["place", "id"],
    )

    def find_source_range(epoch: Column) -> Column:
        doubled_midpoint = 2 * (
            epoch * F.col("epoch") + coalesce_zero("before")
        ) + F.col("size")
        return F.get(
            F.filter(
                "stretches",
                lambda source_range: doubled_midpoint < 2 * source_range["end"],
            ),
            0,
        )

    assigned_sources = F.array_compact(
        F.array(*[find_source_range(F.lit(epoch)) for epoch in range(max(epochs, 1))])
    )["source"]
    return (
        lookup_join(with_offsets, source_ranges, "sources", probe=document_sizes)
        .withColumn("credited_to", assigned_sources)
        .select(
            "id",
            "sources",
            "size",
            F.size("credited_to").alias("copies"),
            "credited_to",
        )
    )
