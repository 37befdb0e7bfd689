"""Compute per-source token quotas and allocate tokens from documents that belong to multiple sources.

Operates on totals per source and per membership pattern, never on individual documents.
"""

import math
from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-token cost increases during one epoch over a pattern.
STEPS_PER_EPOCH = 20


def compute_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Split a budget by weight, capping each source at its limit and redistributing the excess by weight."""
    if any(not weight >= 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(limits, 0.0)
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights,
        key=lambda source: Fraction(limits[source]) / active_weights[source],
    ):
        target = min(
            Fraction(limits[source]),
            remaining_budget * active_weights[source] / remaining_weight,
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's tokens to its sources, maximizing the total while minimizing repetition.

    Solves min-cost max-flow with successive shortest paths. Each pattern has one arc per capacity
    step, and a token on the n-th arc costs n, so a pattern's cost is quadratic in its number of epochs.
    All other arcs have zero cost, so the shortest augmenting paths start at the cheapest arcs with
    residual capacity, and the steps can be filled in order.
    """
    network = _ResidualNetwork(sizes, quotas)
    for step in range(1, math.ceil(max_epochs * STEPS_PER_EPOCH) + 1):
        epochs = min(Fraction(step, STEPS_PER_EPOCH), Fraction(max_epochs))
        for pattern, size in sizes.items():
            capacity = int(epochs * size) - sum(network.flow[pattern].values())
            while capacity and (pushed := network.augment(pattern, capacity)):
                capacity -= pushed
    return network.flow


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._missing = defaultdict(int, quotas)
        self._dead_ends: set[Source] = set()
        self._patterns_of = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self._patterns_of[source].append(pattern)

    def augment(self, start: Pattern, capacity: int) -> int:
        """Push up to ``capacity`` tokens from ``start`` along one augmenting path, and return the number pushed."""
        path = self._find_path(start)
        if not path:
            return 0
        # Each pattern after the first reassigns tokens from the previous source on the path to the next one.
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        end = path[-1][1]
        pushed = min(
            capacity,
            self._missing[end],
            *(self.flow[pattern][source] for pattern, source in reverse_arcs),
        )
        for pattern, source in path:
            self.flow[pattern][source] += pushed
        for pattern, source in reverse_arcs:
            self.flow[pattern][source] -= pushed
        self._missing[end] -= pushed
        return pushed

    def _find_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the shortest path of (pattern, source) arcs to a source below its quota, or [] if none exists."""
        paths = {
            source: [(start, source)]
            for source in start
            if source not in self._dead_ends
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._missing[source]:
                return paths[source]
            for pattern in self._patterns_of[source]:
                if self.flow[pattern][source]:
                    unvisited = [
                        other
                        for other in pattern
                        if other not in paths and other not in self._dead_ends
                    ]
                    paths |= {
                        other: [*paths[source], (pattern, other)] for other in unvisited
                    }
                    queue.extend(unvisited)
        # No later augmenting path passes through these sources, so they remain dead ends and can be pruned.
        self._dead_ends.update(paths)
        return []
