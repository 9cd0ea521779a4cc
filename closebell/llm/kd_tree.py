"""A low-dimensional kd-tree for incremental nearest-neighbour search with an expanding radius.

The top levels partition a table across tasks, and each task builds the lower levels for its rows.
"""

import numpy as np


class KdCells:
    """The top ``depth`` levels of a kd-tree, split at the medians of a sample.

    The cells cover the whole space, so an unrepresentative sample causes skew but drops no points.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self._highs = np.full((1, sample.shape[1]), np.inf)
        self._lows = -self._highs
        for _ in range(depth):
            parents, sample_cells = np.arange(len(self._lows)), self.locate(sample)
            planes = (
                _median_plane(sample[sample_cells == parent]) for parent in parents
            )
            axes, splits = map(np.array, zip(*planes))
            self._levels.append((axes, splits))
            self._lows, self._highs = self._lows.repeat(2, axis=0), self._highs.repeat(
                2, axis=0
            )
            np.minimum.at(self._highs, (2 * parents, axes), splits)
            np.maximum.at(self._lows, (2 * parents + 1, axes), splits)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        cells = np.zeros(len(points), np.int32)
        for axes, splits in self._levels:
            cells = 2 * cells + (
                points[np.arange(len(points)), axes[cells]] > splits[cells]
            )
        return cells

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Return the cells whose squared distance to ``point`` is at most ``radius``."""
        return np.flatnonzero(
            _squared_box_distances(point, self._lows, self._highs) <= radius
        )


class KdTree:
    """A kd-tree split at the median of the widest axis until leaves have at most ``leaf_rows``.

    Only the leaves and their bounding boxes are stored: one vectorised operation computes the
    distance to every box, so a search visits the same leaves as a best-first traversal.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int = 64) -> None:
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= leaf_rows:
                leaves.append(rows)
                continue
            split_axis = np.ptp(points[rows], axis=0).argmax()
            mid = len(rows) // 2
            stack += np.split(
                rows[np.argpartition(points[rows, split_axis], mid)], [mid]
            )

        # Pad short leaves by repeating their rows. Searches never return the padding.
        width = max(map(len, leaves))
        self.rows = np.array([np.resize(rows, width) for rows in leaves])
        self.points = points[self.rows]
        is_valid = np.arange(width) < np.array([[len(rows)] for rows in leaves])
        self.squared_norms = np.where(is_valid, (self.points**2).sum(axis=2), np.nan)
        self.lows, self.highs = self.points.min(axis=1), self.points.max(axis=1)
        self.size = len(points)


class Cursor:
    """An incremental search from one query point. All distances are squared."""

    def __init__(self, tree: KdTree, point: np.ndarray) -> None:
        self._tree, self._point = tree, point
        self._to_leaves = _squared_box_distances(point, tree.lows, tree.highs)
        self._rows = np.empty(0, int)
        self._distances = np.empty(0)
        self.remaining = tree.size

    def first_radius(self, k: int) -> float:
        """Scan the nearest leaf and return a radius covering ``k`` of its points (all, if fewer)."""
        self._open(self._to_leaves.argmin(keepdims=True))
        return np.sort(self._distances[~np.isnan(self._distances)])[:k][-1]

    def advance(self, radius: float) -> np.ndarray:
        """Return the row indices of points within ``radius`` that have not been returned yet."""
        if len(leaves := np.flatnonzero(self._to_leaves <= radius)):
            self._open(leaves)
        matches = np.flatnonzero(self._distances <= radius)
        self._distances[matches] = np.nan
        self.remaining -= len(matches)
        return self._rows[matches]

    def _open(self, leaves: np.ndarray) -> None:
        tree, point = self._tree, self._point
        dot_products = tree.points[leaves].reshape(-1, len(point)) @ point
        distances = (
            tree.squared_norms[leaves].ravel() - 2 * dot_products + point @ point
        )
        self._rows = np.concatenate([self._rows, tree.rows[leaves].ravel()])
        self._distances = np.concatenate([self._distances, distances])
        self._to_leaves[leaves] = np.nan


def _median_plane(points: np.ndarray) -> tuple[int, float]:
    """Return the axis with the highest variance and the median along it."""
    if not len(points):
        return 0, 0.0
    axis = int(points.var(axis=0).argmax())
    return axis, float(np.median(points[:, axis]))


def _squared_box_distances(
    point: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    deltas = point - point.clip(lows, highs)
    return np.einsum("ij,ij->i", deltas, deltas)
