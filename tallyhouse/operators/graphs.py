"""Graph algorithms that run in a logarithmic number of iterations without building the transitive closure.

They use pointer doubling: in each iteration, nodes merge state along their pointers, and each pointer
then jumps twice as far. Each iteration is checkpointed to a ``Scratch``, which truncates the lineage and
survives executor loss; results are only valid for its lifetime. Finished nodes leave the active set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordering import ROWS_PER_CHUNK, with_running_aggregate
from tallyhouse.sources.tables import Scratch

# Expressions that merge descendant contributions into a node's totals.
_MERGE_TOTALS_EXPRS = (
    "size + coalesce(more_size, 0) AS size",
    "mass + coalesce(more_mass, 0) AS mass",
    "greatest(height, more_height) AS height",
)


def trace_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    Both are null if the parent chain leads to a cycle. ``edges`` should be cheap to read twice.
    """
    active = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS steps", "false AS arrived"
    )
    resolved, active_count = [], None
    while True:
        ancestors = union_all([active, *resolved]).toDF(
            "ancestor", "next", "next_steps", "next_arrived"
        )
        # Later iterations need few ancestors, so filter first to avoid broadcasting every node again.
        ancestors = ancestors.join(
            active.select("ancestor").distinct(), "ancestor", "left_semi"
        )
        state = scratch.keep(
            lookup_join(active, ancestors, "ancestor").selectExpr(
                "node",
                "coalesce(next, ancestor) AS ancestor",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved.append(state.filter("arrived"))
        active = state.filter("NOT arrived")
        # Depths are contiguous, so if an iteration resolves no nodes, the remaining ones have no root.
        previous_count = active_count
        active_count = active.count()
        if active_count in (0, previous_count):
            rooted = union_all(resolved).selectExpr(
                "node", "ancestor AS root", "steps AS depth"
            )
            return (
                union_all([rooted, active.select("node")]) if active_count else rooted
            )


def aggregate_descendants(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the number of ``descendants``, ``descendant_weight`` and ``generations`` for each ``node``.

    ``nodes`` has one row per node with ``node``, ``parent`` (null for a root) and ``weight``, and
    should be cheap to read. Nodes in a cycle count as descendants of each other, but not of themselves.
    """
    # Each row aggregates the node and its descendants fewer than ``stride`` hops away, and points to the
    # ancestor ``stride`` hops up. Merging the rows that point to a node doubles the depth it covers.
    active = nodes.selectExpr(
        "*", "parent AS pointer", "1L AS size", "weight AS mass", "0L AS height"
    )
    finished, stride, updated_count = [], 1, None
    while True:
        by_ancestor = active.filter("pointer IS NOT NULL").groupBy(
            F.col("pointer").alias("node")
        )
        next_pointers = active.selectExpr("node AS pointer", "pointer AS next")
        state = scratch.keep(
            lookup_join(active, next_pointers, "pointer")
            .join(by_ancestor.agg(*_aggregate_contributions(stride)), "node", "left")
            .selectExpr(
                *nodes.columns,
                "next AS pointer",
                *_MERGE_TOTALS_EXPRS,
                "more_size IS NOT NULL AS grew",
            )
        )
        previous_count = updated_count
        updated_count = state.filter("grew").count()
        if updated_count in (0, previous_count):
            break
        finished.append(state.filter("pointer IS NULL AND NOT grew"))
        active = state.filter("pointer IS NOT NULL OR grew")
        stride = 2 * stride

    # Nodes whose totals never converge are in a cycle and have counted some descendants more than once.
    totals = union_all([*finished, state.filter("NOT grew")])
    if updated_count:
        totals = union_all(
            [
                totals,
                _compute_cycle_totals(
                    state.filter("grew").select(*nodes.columns), totals, scratch
                ),
            ]
        )
    return totals.selectExpr(
        "node",
        "size - 1 AS descendants",
        "mass - weight AS descendant_weight",
        "height AS generations",
    )


def _aggregate_contributions(distance: int) -> list[Column]:
    """Build the aggregates that a group of nodes contributes to their ancestor ``distance`` hops up."""
    return [
        F.sum("size").alias("more_size"),
        F.sum("mass").alias("more_mass"),
        (F.max("height") + distance).alias("more_height"),
    ]


def _compute_cycle_totals(
    cycle_nodes: DataFrame, subtree_totals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute totals for cycle nodes from the totals of their attached subtrees.

    Each cycle node is an ancestor of its entire component. Node c is ``place(m) - place(c)`` hops above
    node m, plus the cycle length if that is negative. The height of c therefore follows from the maximum
    ``reach`` (height plus position) over all nodes in the cycle and over those positioned before c.
    """
    contributions = subtree_totals.groupBy(F.col("parent").alias("node")).agg(
        *_aggregate_contributions(1)
    )
    positioned = scratch.keep(
        cycle_nodes.selectExpr(
            "node", "weight", "1L AS size", "weight AS mass", "0L AS height"
        )
        .join(contributions, "node", "left")
        .selectExpr("node", "weight", *_MERGE_TOTALS_EXPRS)
        .join(_compute_cycle_positions(cycle_nodes, scratch), "node")
        .withColumn("reach", F.col("height") + F.col("place"))
    )
    cycle_totals = positioned.groupBy("leader").agg(
        F.count("*").alias("lap"),
        F.sum("size").alias("cycle_size"),
        F.sum("mass").alias("cycle_mass"),
        F.max("reach").alias("cycle_reach"),
    )
    block = F.floor(F.col("place") / ROWS_PER_CHUNK)
    with_running_max = with_running_aggregate(
        positioned,
        "earlier_reach",
        F.max,
        F.col("reach"),
        by=["leader"],
        block=block,
        order=["place"],
    )
    return lookup_join(
        with_running_max, cycle_totals, "leader", probe=positioned
    ).selectExpr(
        "node",
        "weight",
        "cycle_size AS size",
        "cycle_mass AS mass",
        "greatest(cycle_reach, earlier_reach + lap) - place AS height",
    )


def _compute_cycle_positions(cycle_nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node with the smallest node in its cycle (``leader``) and the hop count to it (``place``)."""
    state = cycle_nodes.selectExpr(
        "node", "parent AS pointer", "node AS leader", "0L AS place"
    )
    stride = 1
    while True:
        ancestors = state.selectExpr(
            "node AS pointer",
            "pointer AS next",
            "leader AS rival",
            "place AS rival_place",
        )
        state = scratch.keep(
            state.join(ancestors, "pointer").selectExpr(
                "node",
                "next AS pointer",
                "least(leader, rival) AS leader",
                f"if(rival < leader, rival_place + {stride}, place) AS place",
                "rival < leader AS changed",
            )
        )
        if state.filter("changed").isEmpty():
            return state.select("node", "leader", "place")
        stride *= 2
