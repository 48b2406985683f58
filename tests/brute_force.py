"""Brute-force reference implementations of the geometric operators."""

import numpy as np


def pairwise_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the point-to-site Euclidean distance matrix, with non-finite entries set to inf."""
    with np.errstate(over="ignore", invalid="ignore"):
        distances = np.sqrt(((points[:, None, :] - sites[None, :, :]) ** 2).sum(axis=2))
    return np.where(np.isfinite(distances), distances, np.inf)


def nearest(distances: np.ndarray, k: int) -> list[list[tuple[int, float]]]:
    """Return the k smallest finite entries in each distance matrix row as (column, distance)."""
    return [
        [
            (int(j), float(row[j]))
            for j in np.argsort(row, kind="stable")[:k]
            if row[j] < np.inf
        ]
        for row in distances
    ]


def lloyd(points: np.ndarray, centers: np.ndarray, iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm for ``iterations`` steps and return the centers. Points must be finite."""
    for _ in range(iterations):
        labels = pairwise_distances(points, centers).argmin(axis=1)
        centers = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centers


def farthest_first(points: np.ndarray, k: int) -> list[int]:
    """Return the row indices selected by a farthest-first traversal."""
    selected = [0]
    while (
        len(selected) < k
        and (
            min_distances := pairwise_distances(points, points[selected]).min(axis=1)
        ).any()
    ):
        selected.append(int(min_distances.argmax()))
    return selected


def squared_error(points: np.ndarray, centers: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its nearest center."""
    return float((pairwise_distances(points, centers).min(axis=1) ** 2).sum())


def gift_wrap_hull(points: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Compute the convex hull by gift wrapping, counter-clockwise from the smallest (x, y)."""
    vertices = [min(points)]
    while len(points) > 1:
        (x, y), best = vertices[-1], None
        for dx, dy in ((px - x, py - y) for px, py in points - {(x, y)}):
            cross = best and best[0] * dy - best[1] * dx
            if (
                not best
                or cross < 0
                or (cross == 0 and abs(dx) + abs(dy) > sum(map(abs, best)))
            ):
                best = (dx, dy)
        if (x + best[0], y + best[1]) == vertices[0]:
            break
        vertices.append((x + best[0], y + best[1]))
    return vertices
