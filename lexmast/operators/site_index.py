"""In-memory spatial index that a task uses to match a batch of points to its sites.

Coordinates are arrays of shape (axes, rows). Every point and site has an integer group, and points
only match sites in the same group. Construction and search are vectorized across all trees and
points, one level at a time, so there is no Python loop over rows.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

NO_SITE = -1

_POINTS_AT_ONCE = 8_192
_PAIRS_AT_ONCE = 200_000
_LARGEST_FINITE = np.finfo(np.float64).max

ArrayPair = tuple[np.ndarray, np.ndarray]

# Predicate over (point row, node) pairs: whether the search for that point should visit that node.
NodeFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _TreeNodes(NamedTuple):
    """K-d tree nodes, roots first. Each has a bounding box and splits at ``cut`` along ``axis``.

    ``link`` is the index of the first of a node's two adjacent children or, for a leaf, the bitwise
    complement of its leaf index.
    """

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    link: np.ndarray


class SiteIndex:
    """Exact nearest-neighbor index with one k-d tree per group, for up to ``max_k`` neighbors.

    Sites are identified by row index, and ties go to the lower index. Non-finite distances are
    ignored.
    """

    def __init__(self, groups: np.ndarray, coords: np.ndarray, max_k: int = 1):
        sites = _prune_colocated_sites(groups, coords, max_k)
        self._groups, sizes = np.unique(groups[sites], return_counts=True)
        # This leaf size guarantees that every non-root node holds at least max_k sites.
        levels, leaves = _build_tree_levels(
            coords, sites, sizes, leaf_size=max(8, 2 * max_k)
        )
        self._nodes = _TreeNodes(
            *(np.concatenate(field, axis=-1) for field in zip(*levels))
        )
        self._leaves = np.concatenate(leaves)
        self._leaf_coords = np.where(
            self._leaves == NO_SITE, np.inf, coords.take(self._leaves, 1)
        )
        self._height = len(levels)
        self._n_sites = len(groups)
        self._max_k = max_k

    def nearest(
        self,
        groups: np.ndarray,
        coords: np.ndarray,
        k: int = 1,
        zero_below: float = 0.0,
    ) -> ArrayPair:
        """Return each point's ``k`` nearest sites and their distances, nearest first.

        Both arrays have shape (k, points) and are padded with NO_SITE and inf respectively.
        Distances below ``zero_below`` are treated as 0 and therefore tie.
        """
        if k > self._max_k:
            raise ValueError(f"this index finds at most {self._max_k} sites per point")
        sites, distances = _empty_matches(k, len(groups))
        rows, roots = self._roots(groups, coords)
        with np.errstate(over="ignore"):
            for start in range(0, len(rows), _POINTS_AT_ONCE):
                batch = slice(start, start + _POINTS_AT_ONCE)
                matches = self._search(
                    coords.take(rows[batch], 1), roots[batch], k, zero_below
                )
                sites[:, rows[batch]], distances[:, rows[batch]] = matches
        return sites, distances

    def first_within(
        self, groups: np.ndarray, coords: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return the lowest site index within distance ``reach`` of each point, or NO_SITE.

        A subtree is pruned if its lowest site is in range or cannot improve on the current best.
        This avoids enumerating the sites in range, however many there are.
        """
        min_sites, min_site_coords = self._lowest_sites
        best = np.full(len(groups), self._n_sites)
        radii = np.full(len(groups), reach)

        def should_visit(rows, nodes):
            in_range = (
                norm(min_site_coords.take(nodes, 1) - coords.take(rows, 1)) <= reach
            )
            np.minimum.at(best, rows[in_range], min_sites[nodes[in_range]])
            return min_sites[nodes] < best[rows]

        points, roots = self._roots(groups, coords)
        with np.errstate(over="ignore"):
            for start in range(0, len(points), _POINTS_AT_ONCE):
                batch = slice(start, start + _POINTS_AT_ONCE)
                root_pairs = points[batch], roots[batch]
                for rows, leaves in self._walk(
                    coords, root_pairs, radii, wanted=should_visit
                ):
                    pair, slot = np.nonzero(
                        self._leaf_distances(coords, rows, leaves) <= reach
                    )
                    np.minimum.at(best, rows[pair], self._leaves[leaves[pair], slot])
        return np.where(best < self._n_sites, best, NO_SITE)

    def nearest_leaves(self, groups: np.ndarray, coords: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point's nearest site, or NO_SITE."""
        return self.leaves_of(self.nearest(groups, coords)[0][0])

    def leaves_of(self, sites: np.ndarray) -> np.ndarray:
        """Return the leaf containing each site from a search result. NO_SITE maps to NO_SITE."""
        site_to_leaf = np.empty(self._n_sites + 1, dtype=np.int64)
        site_to_leaf[self._leaves] = np.arange(len(self._leaves))[:, None]
        site_to_leaf[NO_SITE] = NO_SITE
        return site_to_leaf[sites]

    def home_leaves(self, groups: np.ndarray, coords: np.ndarray) -> np.ndarray:
        """Return the leaf that each point falls into, or NO_SITE.

        A point on a splitting plane gets the leaf of its nearest site, because sites on the plane
        can be in either child.
        """
        leaves, (rows, roots) = np.full(len(groups), NO_SITE), self._roots(
            groups, coords
        )
        leaves[rows], on_split = self._descend(coords.take(rows, 1), roots)
        tied = rows[on_split]
        leaves[tied] = self.nearest_leaves(groups[tied], coords.take(tied, 1))
        return leaves

    def leaves_to_search(
        self, groups: np.ndarray, coords: np.ndarray, reach: np.ndarray
    ) -> ArrayPair:
        """Like ``leaves_within``, but may prune boxes beyond the farthest corner of another box."""
        (rows, roots), pairs = self._roots(groups, coords), [np.empty((2, 0), int)]
        with np.errstate(over="ignore"):
            for start in range(0, len(rows), _POINTS_AT_ONCE):
                batch = rows[start : start + _POINTS_AT_ONCE]
                root_pairs = (
                    np.arange(len(batch)),
                    roots[start : start + _POINTS_AT_ONCE],
                )
                radii = np.minimum(reach[batch], _LARGEST_FINITE)
                traversal = self._walk(
                    coords.take(batch, 1), root_pairs, radii, shrink_to=0.0
                )
                pairs += [(batch[points], leaves) for points, leaves in traversal]
        return tuple(np.concatenate(pairs, axis=1))

    def leaves_within(
        self,
        groups: np.ndarray,
        coords: np.ndarray,
        reach: np.ndarray,
        wanted: NodeFilter | None = None,
    ) -> ArrayPair:
        """Return (point row, leaf) pairs whose bounding box is within ``reach`` of the point."""
        with np.errstate(over="ignore"):
            pairs = list(
                self._walk(coords, self._roots(groups, coords), reach, wanted=wanted)
            )
        return tuple(np.concatenate([np.empty((2, 0), int), *pairs], axis=1))

    def least_per_node(self, leaves: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each node's minimum over the integer ``values`` given for its leaves."""
        link = self._nodes.link
        node_min = np.full(len(link), np.iinfo(np.int64).max)
        left = link[link >= 0]
        node_min[np.flatnonzero(link < 0)[leaves]] = values
        for _ in range(self._height):
            node_min[link >= 0] = np.minimum(node_min[left], node_min[left + 1])
        return node_min

    def subtrees(self, max_sites: int) -> np.ndarray:
        """Return the root of each leaf's largest enclosing subtree with at most ``max_sites``."""
        size, link = self._nodes.size, self._nodes.link
        roots = np.arange(len(link))
        parents = np.flatnonzero((link >= 0) & (size <= max_sites))
        for _ in range(self._height):
            roots[link[parents]] = roots[link[parents] + 1] = roots[parents]
        return roots[link < 0]

    def empty_boxes(self) -> None:
        """Clear all bounding boxes, so no finite radius matches them until ``resize_leaves``."""
        self._nodes.low[:], self._nodes.high[:] = np.inf, -np.inf

    def resize_leaves(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Set new leaf bounding boxes, for an index built on a sample of a larger set of sites."""
        lows = self._nodes.low
        highs = self._nodes.high
        link = self._nodes.link
        leaf_nodes = np.flatnonzero(link < 0)[leaves]
        is_parent = link >= 0
        left = link[link >= 0]
        lows[:, leaf_nodes], highs[:, leaf_nodes] = low, high
        for _ in range(self._height):
            lows[:, is_parent] = np.minimum(lows[:, left], lows[:, left + 1])
            highs[:, is_parent] = np.maximum(highs[:, left], highs[:, left + 1])

    @cached_property
    def _lowest_sites(self) -> ArrayPair:
        """The lowest site index under each node, and that site's coordinates."""
        leaf_sites = np.where(self._leaves == NO_SITE, self._n_sites, self._leaves)
        min_sites = self.least_per_node(
            np.arange(len(leaf_sites)), leaf_sites.min(axis=1)
        )
        leaves = self.leaves_of(min_sites)
        return (
            min_sites,
            self._leaf_coords[:, leaves, leaf_sites.argmin(axis=1)[leaves]].copy(),
        )

    def _roots(self, groups: np.ndarray, coords: np.ndarray) -> ArrayPair:
        """Return the rows with finite coordinates and an indexed group, and their root nodes."""
        rows = np.flatnonzero(
            np.isin(groups, self._groups) & np.isfinite(coords).all(axis=0)
        )
        return rows, np.searchsorted(self._groups, groups[rows])

    def _descend(self, coords: np.ndarray, roots: np.ndarray) -> ArrayPair:
        """Return each point's leaf and whether it lies on a splitting plane along the path."""
        tree = self._nodes
        points = np.arange(len(roots))
        nodes = roots
        on_split = np.zeros(len(roots), bool)
        for _ in range(self._height - 1):
            link = tree.link[nodes]
            coord = coords[tree.axis[nodes], points]
            split_value = tree.cut[nodes]
            on_split |= coord == split_value
            nodes = np.where(link < 0, nodes, link + (coord >= split_value))
        return ~tree.link[nodes], on_split

    def _search(
        self, coords: np.ndarray, roots: np.ndarray, k: int, zero_below: float
    ) -> ArrayPair:
        """Bound each point's search radius using its own leaf, then scan all leaves in range."""
        points = np.arange(len(roots))
        own_leaf_distances = self._leaf_distances(
            coords, points, self._descend(coords, roots)[0]
        )
        radii = np.clip(
            np.sort(own_leaf_distances, axis=1)[:, k - 1], zero_below, _LARGEST_FINITE
        )

        best = _empty_matches(k, len(points))
        for rows, leaves in self._walk(
            coords, (points, roots), radii, shrink_to=zero_below
        ):
            distances = self._leaf_distances(coords, rows, leaves)
            pair, slot = np.nonzero(distances <= radii[rows, None])
            distances = distances[pair, slot]
            distances[distances < zero_below] = 0.0
            _merge_top_k(best, rows[pair], self._leaves[leaves[pair], slot], distances)
        return best

    def _walk(
        self,
        coords: np.ndarray,
        root_pairs: ArrayPair,
        reach: np.ndarray,
        shrink_to: float | None = None,
        wanted: NodeFilter | None = None,
    ) -> Iterator[ArrayPair]:
        """Traverse from (row, root) pairs, yielding batches of (row, leaf) pairs within ``reach``.

        If ``shrink_to`` is set, ``reach`` may be tightened in place to the distance to the farthest
        corner of any bounding box, but not below ``shrink_to``. This helps points far from all
        sites, whose initial bound is loose.
        """
        tree, stack = self._nodes, [root_pairs]
        while stack:
            rows, nodes = stack.pop()
            link = tree.link[nodes]
            is_leaf = link < 0
            if is_leaf.any():
                yield rows[is_leaf], ~link[is_leaf]
                rows, link = rows[~is_leaf], link[~is_leaf]
            rows = np.concatenate((rows, rows))
            nodes = np.concatenate((link, link + 1))
            point_coords = coords.take(rows, 1)
            below = tree.low.take(nodes, 1) - point_coords
            above = point_coords - tree.high.take(nodes, 1)
            if shrink_to is not None and len(rows) > 4 * len(reach):
                max_distance = norm(np.minimum(below, above))
                np.minimum.at(reach, rows, np.maximum(max_distance, shrink_to))
            min_distance = norm(np.maximum(np.maximum(below, above), 0.0))
            to_visit = np.flatnonzero(min_distance <= reach[rows])
            if wanted:
                to_visit = to_visit[wanted(rows[to_visit], nodes[to_visit])]
            for start in range(0, len(to_visit), _PAIRS_AT_ONCE):
                batch = to_visit[start : start + _PAIRS_AT_ONCE]
                stack.append((rows[batch], nodes[batch]))

    def _leaf_distances(
        self, coords: np.ndarray, rows: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        return norm(
            self._leaf_coords.take(leaves, 1) - coords.take(rows, 1)[:, :, None]
        )


def norm(deltas: np.ndarray) -> np.ndarray:
    """Return Euclidean norms along axis 0, summed in a fixed order for bitwise reproducibility."""
    total = deltas[0] * deltas[0]
    for delta in deltas[1:]:
        total += delta * delta
    return np.sqrt(total, out=total)


def _prune_colocated_sites(
    groups: np.ndarray, coords: np.ndarray, k: int
) -> np.ndarray:
    """Return the finite sites sorted by group, keeping the first ``k`` per group and position."""
    sites = np.flatnonzero(np.isfinite(coords).all(axis=0))
    sites = sites[np.lexsort((*coords[:, sites], groups[sites]))]
    later, earlier = sites[k:], sites[:-k]
    is_redundant = (groups[later] == groups[earlier]) & (
        coords[:, later] == coords[:, earlier]
    ).all(0)
    return np.concatenate((sites[:k], later[~is_redundant]))


def _build_tree_levels(
    coords: np.ndarray, sites: np.ndarray, sizes: np.ndarray, leaf_size: int
) -> tuple[list[_TreeNodes], list[np.ndarray]]:
    """Split nodes at the median of their widest axis; return each level's nodes and leaf sites."""
    ranks = coords.argsort().argsort()
    n_nodes = len(sizes)
    n_leaves = 0
    levels = []
    leaves = []
    while len(sizes) or not levels:
        starts = np.cumsum(sizes) - sizes
        node_ids = np.repeat(np.arange(len(sizes)), sizes)
        site_coords = coords.take(sites, 1)
        low = np.minimum.reduceat(site_coords, starts, 1)
        high = np.maximum.reduceat(site_coords, starts, 1)
        axis = np.argmax(high / 2 - low / 2, axis=0)
        sites = sites[np.argsort(node_ids << 32 | ranks[axis[node_ids], sites])]
        split_value = coords[axis, sites[starts + sizes // 2]]

        is_split = sizes > leaf_size
        first_child = n_nodes + 2 * (np.cumsum(is_split) - 1)
        link = np.where(is_split, first_child, ~(n_leaves + np.cumsum(~is_split) - 1))
        levels.append(_TreeNodes(sizes, low, high, axis, split_value, link))
        leaf_sites = np.full((np.sum(~is_split), leaf_size), NO_SITE)
        leaf_sites[np.arange(leaf_size) < sizes[~is_split, None]] = sites[
            ~is_split[node_ids]
        ]
        leaves.append(leaf_sites)

        sites = sites[is_split[node_ids]]
        sizes = np.column_stack((sizes // 2, sizes - sizes // 2))[is_split].ravel()
        n_nodes = n_nodes + len(sizes)
        n_leaves = n_leaves + len(leaf_sites)
    return levels, leaves


def _empty_matches(k: int, n_points: int) -> ArrayPair:
    return np.full((k, n_points), NO_SITE), np.full((k, n_points), np.inf)


def _merge_top_k(
    best: ArrayPair, rows: np.ndarray, sites: np.ndarray, distances: np.ndarray
) -> None:
    """Merge candidates into each point's ``best`` sites and distances, in place."""
    k, n_points = best[0].shape
    rows = np.concatenate((np.tile(np.arange(n_points), k), rows))
    sites = np.append(best[0], sites)
    distances = np.append(best[1], distances)
    for best_sites, best_distances in zip(*best):
        best_distances[:], best_sites[:] = np.inf, np.iinfo(best_sites.dtype).max
        np.minimum.at(best_distances, rows, distances)
        tied = np.flatnonzero(distances == best_distances[rows])
        np.minimum.at(best_sites, rows[tied], sites[tied])
        best_sites[np.isinf(best_distances)] = NO_SITE
        distances[sites == best_sites[rows]] = np.inf
