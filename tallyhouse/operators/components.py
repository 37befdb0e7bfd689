"""Connected components by alternating large-star and small-star steps, load-balanced for giant components.

The two steps come from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
They never increase the edge count and converge in a logarithmic number of iterations. Unmodified, they
would link a whole component to its minimum node, skewing it into a single task. Following Park et al.,
"Partition Aware Connected Component Computation in Distributed Systems" (2016), nodes are hashed to
shards and linked to the minimum node in their own shard; only those link to the component's minimum.

Between steps, each edge points from the larger node ``a`` to the smaller node ``b``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import Scratch

ShardFunction = Callable[[str], Column]


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``component``, identified by its minimum node.

    ``edges`` has the columns ``a`` and ``b``; self-loops, duplicate edges and edges with null endpoints are
    ignored. The minimum (root) nodes themselves are omitted. The result is materialized in ``scratch``.
    """
    spark = edges.sparkSession
    num_shards = get_shuffle_partitions(spark)

    def shard(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(num_shards))

    edges = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    edges = _split_high_degree_nodes(
        _split_high_degree_nodes(edges, "a", "b", shard), "b", "a", shard
    )
    with Scratch(spark) as checkpoints:
        while True:
            edges = checkpoints.keep(_small_star(_large_star(edges, shard), shard))
            if edges.filter("moved").isEmpty():
                break
        # Every node is now at most two hops from its root.
        labels = (
            _build_neighborhoods(edges)
            .filter("other > node")
            .selectExpr("other AS node", "smallest AS component")
        )
        return scratch.keep(labels)


def _split_high_degree_nodes(
    edges: DataFrame, node: str, neighbor: str, shard: ShardFunction
) -> DataFrame:
    """Keep each node's minimum neighbor per shard and relink the other neighbors to it, preserving connectivity."""
    min_neighbor = F.min(neighbor).over(Window.partitionBy(node, shard(neighbor)))
    relinked = edges.withColumn(
        node,
        F.when(F.col(neighbor) == min_neighbor, F.col(node)).otherwise(min_neighbor),
    )
    return relinked.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")


def _build_neighborhoods(edges: DataFrame) -> DataFrame:
    """Pair each ``node`` with each neighbor (``other``); ``smallest`` is the minimum of the node and its neighbors."""
    bidirectional = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return bidirectional.withColumn(
        "smallest", F.least("node", F.min("other").over(Window.partitionBy("node")))
    )


def _large_star(edges: DataFrame, shard: ShardFunction) -> DataFrame:
    """Link each node's larger neighbors to the per-shard or overall minimum of its neighborhood."""
    shard_min = F.least(
        F.min("other").over(Window.partitionBy("node", shard("other"))),
        F.when(shard("node") == shard("other"), F.col("node")),
    )
    return (
        _build_neighborhoods(edges)
        .withColumn("b", _choose_parent(shard_min, F.col("smallest")))
        .filter("other > node")
        .selectExpr("other AS a", "b", "b != node AS moved")
    )


def _small_star(edges: DataFrame, shard: ShardFunction) -> DataFrame:
    """Link each node and its smaller neighbors to the per-shard or overall minimum among them."""
    node_window = Window.partitionBy("node")
    shard_min = F.min("other").over(Window.partitionBy("node", shard("other")))
    has_multiple_parents = F.min("b").over(node_window) != F.max("b").over(node_window)
    return (
        edges.selectExpr("a AS node", "explode(array(a, b)) AS other", "b", "moved")
        .select(
            F.col("other").alias("a"),
            _choose_parent(shard_min, F.min("other").over(node_window)).alias("parent"),
            (F.col("moved") | has_multiple_parents).alias("moved"),
        )
        .filter("a != parent")
        .groupBy("a", F.col("parent").alias("b"))
        .agg(F.max("moved").alias("moved"))
    )


def _choose_parent(shard_min: Column, neighborhood_min: Column) -> Column:
    return F.when(F.col("other") != shard_min, shard_min).otherwise(neighborhood_min)
