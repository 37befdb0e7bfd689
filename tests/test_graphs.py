"""Test the graph algorithms against naive reference implementations."""

import random
from itertools import pairwise

import pytest

from tallyhouse.operators import graphs
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.tables import Scratch, literal_table
from tests.support import rows_of


def make_mixed_graph() -> dict[int, int]:
    """Build a parent map with a long chain, a star, and cycles of 2, 3, 8 and 21 nodes with attached trees."""
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 330)
    parents = dict(pairwise(ids[:70])) | dict.fromkeys(ids[71:120], ids[70])
    for cycle in (ids[120:122], ids[122:125], ids[125:133], ids[133:154]):
        parents |= dict(pairwise([*cycle, cycle[0]]))
    for index in range(154, len(ids)):
        parents[ids[index]] = ids[rng.choice([index - 1, rng.randrange(100, index)])]
    return parents


def ancestors(parents: dict[int, int], node: int) -> list[int]:
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path[1:]


GRAPH_CASES = {
    "tangled": make_mixed_graph(),
    "one link": {1: 2},
    "one cycle": {1: 2, 2: 3, 3: 4, 4: 1},
}


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_roots_and_depths(spark, parents):
    paths = {node: ancestors(parents, node) for node in sorted(parents)}
    expected = [
        (n, None, None) if path[-1] in parents else (n, path[-1], len(path))
        for n, path in paths.items()
    ]
    edges = literal_table(spark, parents.items(), "node bigint, parent bigint")
    with Scratch(spark) as scratch:
        assert rows_of(graphs.trace_roots(edges, scratch)) == expected


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_descendant_totals(spark, parents):
    weights = {node: float(node % 11) for node in sorted({*parents, *parents.values()})}
    descendants = {node: {} for node in weights}
    for node in weights:
        for depth, ancestor in enumerate(ancestors(parents, node), 1):
            descendants[ancestor][node] = depth
    expected = [
        (
            node,
            len(depths),
            sum(map(weights.get, depths)),
            max(depths.values(), default=0),
        )
        for node, depths in descendants.items()
    ]
    rows = [(node, parents.get(node), weight) for node, weight in weights.items()]
    nodes = literal_table(spark, rows, "node bigint, parent bigint, weight double")
    with Scratch(spark) as scratch:
        assert rows_of(graphs.aggregate_descendants(nodes, scratch)) == expected


def test_connected_components_of_paths_hubs_and_sparse_graph(spark):
    rng = random.Random(9)
    edges = [*pairwise(rng.sample(range(60), 60)), (500, 500), (501, None)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    edges += [*pairwise(range(600, 700)), *((900, spoke) for spoke in range(800, 1000))]
    components: dict[int, frozenset] = {}
    for a, b in edges:
        if b is not None:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    with Scratch(spark) as scratch:
        assert (
            rows_of(
                connected_components(
                    literal_table(spark, edges, "a bigint, b bigint"), scratch
                )
            )
            == expected
        )
