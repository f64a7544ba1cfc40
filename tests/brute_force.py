"""Brute-force reference implementations for checking the distributed algorithms."""

from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def bellman_ford(edges: list[tuple], sources: Iterable) -> dict:
    """Return the minimum (cost, hops) for each reachable node, relaxing all edges until convergence."""
    distances = dict.fromkeys(sources, (0, 0))
    previous = None
    while distances != previous:
        previous = dict(distances)
        for a, b, cost in edges:
            for src, dst in ((a, b), (b, a)):
                if src in distances:
                    candidate = (distances[src][0] + cost, distances[src][1] + 1)
                    distances[dst] = min(distances.get(dst, candidate), candidate)
    return distances


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_character in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_character in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_character != right_character),
                )
            )
    return row[-1]


def bounded_edit_distance(left: str, right: str) -> int | None:
    distance = edit_distance(left, right) if abs(len(left) - len(right)) <= 2 else 3
    return distance if distance <= 2 else None
