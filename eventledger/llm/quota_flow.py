"""Fill the quotas of overlapping sources with minimal repetition, modeled as a min-cost flow problem.

Documents that belong to the same set of sources form a *pattern*. Flow goes from an origin node to each pattern, then
to any of its sources, and from each source to a sink, capped at the source's quota. Parallel arcs connect the origin to
each pattern, each representing a further fraction of an epoch and costing more than the previous one. This convex cost
ensures that no text is repeated while unused text could fill the quota.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            total * shares[source] / remaining_weight,
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the amount allocated to each source from each pattern in the min-cost max flow.

    Uses the successive shortest path algorithm. Only arcs leaving the origin have a cost, so a shortest path is the
    cheapest such arc that is not yet saturated, followed by any path in the residual graph.
    """
    remaining_quotas = dict(quotas)
    flows = {source: defaultdict(int) for source in quotas}
    active_sources, active_patterns = set(quotas), list(sizes)

    def push_flow(pattern: Pattern, step: int) -> bool:
        """Push as much flow as the quotas allow through one of the pattern's arcs; return whether it is saturated."""
        supply = (
            sizes[pattern] * (step + 1) // STEPS_PER_EPOCH
            - sizes[pattern] * step // STEPS_PER_EPOCH
        )
        while supply and (
            path := _find_augmenting_path(
                pattern, remaining_quotas, flows, active_sources
            )
        ):
            reverse_capacities = [
                flows[previous][via] for _, via, previous in path[:-1]
            ]
            amount = min(supply, remaining_quotas[path[0][0]], *reverse_capacities)
            supply, remaining_quotas[path[0][0]] = (
                supply - amount,
                remaining_quotas[path[0][0]] - amount,
            )
            for source, via, _ in path:
                flows[source][via] += amount
            for _, via, previous in path[:-1]:
                flows[previous][via] -= amount
        return not supply

    for step in range(max_epochs * STEPS_PER_EPOCH):
        active_patterns = [
            pattern for pattern in active_patterns if push_flow(pattern, step)
        ]
    return {
        source: {pattern: flow for pattern, flow in inflows.items() if flow}
        for source, inflows in flows.items()
    }


def _find_augmenting_path(
    start: Pattern, remaining_quotas: dict, flows: dict, active_sources: set
) -> list[tuple]:
    """Return hops ``(source, via, previous)`` from a source with remaining quota back to ``start``, or ``[]`` if none.

    Each hop except the last reroutes flow of the pattern ``via`` from ``previous`` to ``source``. Sources with no path
    to any remaining quota never regain one, so they are removed from ``active_sources``.
    """
    parents = {source: (start, ()) for source in start if source in active_sources}
    queue = deque(parents)
    endpoints = [source for source in parents if remaining_quotas[source]]
    while queue and not endpoints:
        previous = queue.popleft()
        for via in (pattern for pattern, amount in flows[previous].items() if amount):
            unvisited = [
                source
                for source in via
                if source in active_sources and source not in parents
            ]
            parents |= dict.fromkeys(unvisited, (via, previous))
            queue.extend(unvisited)
            endpoints += [source for source in unvisited if remaining_quotas[source]]
    if not endpoints:
        active_sources.difference_update(parents)
        return []
    path, source = [], endpoints[0]
    while source != ():
        path.append((source, *parents[source]))
        source = path[-1][2]
    return path
