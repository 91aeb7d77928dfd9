"""Per-source word quotas and their allocation across membership patterns. Operates on aggregates only."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# The repetition cost increases this many times per pass over a pattern, so a source draws evenly from its patterns.
COST_STEPS_PER_PASS = 16


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing any excess until no source's target exceeds its cap."""
    targets = dict.fromkeys(weights, 0.0)
    sorted_sources = sorted(
        (name for name in weights if weights[name] > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[name] for name in sorted_sources)
    for name in sorted_sources:
        targets[name] = float(
            min(
                caps[name],
                budget * weights[name] / max(remaining_weight, weights[name]),
            )
        )
        budget -= targets[name]
        remaining_weight -= weights[name]
    return targets


def route_words(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Compute how many words each source takes from each pattern, using min-cost max-flow.

    A pattern supplies up to ``max_repeats`` times its size, in steps of increasing cost. Edges to sources have
    zero cost, so the successive shortest paths are found by processing the steps in cost order and augmenting
    along any residual path. The result is optimal for any convex cost function.
    """
    network = _ResidualNetwork(quotas)
    active_patterns = list(sizes)
    for step in range(max_repeats * COST_STEPS_PER_PASS):
        still_active = []
        for pattern in active_patterns:
            size = sizes[pattern]
            supply = (
                size * (step + 1) // COST_STEPS_PER_PASS
                - size * step // COST_STEPS_PER_PASS
            )
            if network.push(pattern, supply):
                still_active.append(pattern)
        active_patterns = still_active
    return {source: +network.flow[source] for source in quotas}


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.wanted = dict(quotas)
        self.flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)

    def push(self, pattern: Pattern, supply: int) -> bool:
        """Route as much of the supply as possible and return whether all of it was routed."""
        while supply and (path := self._path(pattern)):
            reverse_edges = [
                (source, other) for (_, source), (other, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            amount = min(
                supply,
                self.wanted[last_source],
                *(self.flow[source][other] for source, other in reverse_edges),
            )
            for from_pattern, source in path:
                self.flow[source][from_pattern] += amount
            for source, other in reverse_edges:
                self.flow[source][other] -= amount
            self.wanted[last_source] -= amount
            supply -= amount
        return not supply

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to a source with unmet quota, following reverse edges from saturated sources."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source in visited:
                    continue
                visited.add(source)
                path = [*prefix, (pattern, source)]
                if self.wanted[source]:
                    return path
                queue.extend(
                    (other, path)
                    for other, amount in self.flow[source].items()
                    if amount
                )
        return []
