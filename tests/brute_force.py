"""Pure Python reference implementations of the Spark operators."""

import math


def great_circle_distance_m(lat1, lon1, lat2, lon2) -> float:
    """Compute great-circle distance from the angle between unit vectors, independently of the library's formula."""
    a, b = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (
            map(math.radians, point) for point in ((lat1, lon1), (lat2, lon2))
        )
    )
    return (
        6_371_000
        * 2
        * math.atan2(math.dist(a, b), math.dist(a, [-coord for coord in b]))
    )


def find_connected_components(cells) -> set[frozenset]:
    """Group grid cells into 8-connected components using flood fill."""
    unvisited, components = set(cells), set()
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbours = unvisited & {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            unvisited -= neighbours
            component += neighbours
        components.add(frozenset(component))
    return components


def shortest_path_costs(edges, start_nodes, max_cost) -> dict:
    """Compute shortest path costs up to ``max_cost`` by relaxing all edges until convergence (Bellman-Ford)."""
    costs = dict.fromkeys(start_nodes, 0.0)
    improved = True
    while improved:
        improved = False
        for source, target, cost in edges:
            path_cost = costs.get(source, math.inf) + cost
            if path_cost <= max_cost and path_cost < costs.get(target, math.inf):
                costs[target], improved = path_cost, True
    return costs


def greedy_max_coverage(sets: dict, weights: dict, max_sets: int) -> list[tuple]:
    selected, covered = [], set()
    for _ in range(max_sets):
        neg_gain, name = min(
            (-sum(weights[item] for item in items - covered), name)
            for name, items in sets.items()
        )
        if neg_gain == 0:
            break
        selected.append((name, -neg_gain))
        covered |= sets[name]
    return selected
