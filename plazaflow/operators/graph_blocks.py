"""Process a bounded block of graph edges within a single task.

The module is pickled by value with each task, so executors do not need this package installed.
"""

import heapq
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extend_routes(edges: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on a block and return the nodes that are newly reached or have a lower (cost, hops)."""
    adjacency = defaultdict(list)
    for a, b, cost in edges[["a", "b", "cost"]].itertuples(index=False, name=None):
        adjacency[a].append((b, cost))
        adjacency[b].append((a, cost))
    queue = sorted(reached[["cost", "hops", "node"]].itertuples(index=False, name=None))
    best_routes = {node: (cost, hops) for cost, hops, node in queue}
    updated_nodes = set()
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if best_routes[node] < (cost, hops):
            continue
        for neighbour, edge_cost in adjacency[node]:
            route = (cost + edge_cost, hops + 1)
            if neighbour not in best_routes or route < best_routes[neighbour]:
                best_routes[neighbour] = route
                updated_nodes.add(neighbour)
                heapq.heappush(queue, (*route, neighbour))
    return pd.DataFrame(
        [(node, *best_routes[node]) for node in updated_nodes],
        columns=["node", "cost", "hops"],
    )
