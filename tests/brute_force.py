"""Brute-force reference implementations that operate on lists of ``(point_id, x, y)``."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

from tests.support import Point


def dist2(a: Sequence, b: Sequence) -> float:
    return (a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2])


def neighbor_counts(points: list[Point], distance: float) -> dict[int, int]:
    return {
        p[0]: sum(dist2(p, q) <= distance * distance for q in points) for p in points
    }


def outliers(
    points: list[Point], distance: float, max_neighbors: int
) -> dict[int, int]:
    return {
        point_id: count
        for point_id, count in neighbor_counts(points, distance).items()
        if count <= max_neighbors
    }


def cell_index(
    point: Point, distance: float, rounding: Callable[[float], int] = math.floor
) -> tuple[int, int]:
    return tuple(
        rounding(coordinate / (distance / math.sqrt(8))) for coordinate in point[1:3]
    )


def classified_cells(
    points: list[Point],
    distance: float,
    max_neighbors: int,
    rounding: Callable[[float], int] = math.floor,
) -> list[tuple]:
    """Return a ``(cell_i, cell_j, size, n3, n7, status)`` row for each non-empty cell."""
    cells = [cell_index(point, distance, rounding) for point in points]
    rows = []
    for (i, j), size in sorted(Counter(cells).items()):
        cell_distances = [max(abs(i - a), abs(j - b)) for a, b in cells]
        n3 = sum(d <= 1 for d in cell_distances)
        n7 = sum(d <= 3 for d in cell_distances)
        status = (
            "sure"
            if n7 <= max_neighbors
            else "uncertain" if n3 <= max_neighbors else "non_outlier"
        )
        rows.append((i, j, size, n3, n7, status))
    return rows


def nearest(point: Point, centers: Sequence[Point]) -> tuple[float, int]:
    """Return the squared distance to the nearest center and that center's ID."""
    return min((dist2(point, center), center[0]) for center in centers)


def radius(points: list[Point], centers: Sequence[Point], discards: int = 0) -> float:
    return math.sqrt(
        sorted(nearest(point, centers)[0] for point in points)[-1 - discards]
    )


def optimal_radius(points: list[Point], k: int, discards: int = 0) -> float:
    return min(radius(points, centers, discards) for centers in combinations(points, k))


def farthest_first(points: list[Point], k: int) -> list[Point]:
    min_dist2 = dict.fromkeys(points, math.inf)
    centers = []
    while len(centers) < k and any(min_dist2.values()):
        centers.append(min(min_dist2, key=lambda point: (-min_dist2[point], point[0])))
        min_dist2 = {
            point: min(d2, dist2(point, centers[-1])) for point, d2 in min_dist2.items()
        }
    return centers


def coreset(points: list[Point], k: int, buckets: int) -> list[Point]:
    return [
        center
        for b in range(buckets)
        for center in farthest_first([p for p in points if p[0] % buckets == b], k)
    ]


def squared_knn_distances(points: list[Point], max_neighbors: int) -> dict[int, float]:
    return {p[0]: sorted(dist2(p, q) for q in points)[max_neighbors] for p in points}


def peel_outliers(
    points: list[Point], distance: float, max_neighbors: int
) -> dict[int, int]:
    removed, iteration = {}, 1
    while new_outliers := outliers(
        [p for p in points if p[0] not in removed], distance, max_neighbors
    ):
        removed |= dict.fromkeys(new_outliers, iteration)
        iteration += 1
    return removed


def connected_components(
    points: list[Point], distance: float
) -> list[tuple[int, int, int]]:
    """Return a ``(point_id, group_id, group_size)`` row for each point."""
    components = {point[0]: {point[0]} for point in points}
    for a, b in combinations(points, 2):
        if dist2(a, b) <= distance * distance:
            merged = components[a[0]] | components[b[0]]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (point_id, min(component), len(component))
        for point_id, component in components.items()
    )
