"""Weighted sums of Euclidean distances between low-dimensional points, computed within a single task.

The distance to a far point is smooth over a bounding box, so a polynomial interpolates it to within rounding error.
The box's weights can therefore be transferred to a small grid of proxy points that gives the same sum (the
barycentric tree method of Wilson, Vaughn and Krasny, 2021). Near-field distances are computed pairwise.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np

from tillroll.operators.tiles import TILE_POINTS, row_blocks, summed_differences

# Target relative error for sizing grids, comparable to the rounding error of naively summing 10,000 doubles.
ROUNDING_TOLERANCE = 1e-14

# In higher dimensions, a proxy grid has more points than the box it approximates.
MAX_DIMENSIONS = 3

LEAF_POINTS = 128


class Box:
    """A tree node covering the given ``rows`` of a point matrix, with one row of ``weights`` per point.

    The proxy ``grid`` can replace these points at distances of at least ``reach``. A leaf box uses its own
    points as the grid and has a ``reach`` of 0.
    """

    def __init__(
        self,
        points: np.ndarray,
        weights: np.ndarray | None = None,
        rows: np.ndarray | None = None,
    ):
        self.points, self.weights = points, weights
        self.rows = np.arange(len(points)) if rows is None else rows
        axis_values = [np.unique(coords) for coords in points[self.rows].T]
        self.low, self.high = (
            [float(coords[end]) for coords in axis_values] for end in (0, -1)
        )
        longest_edge = max(high - low for low, high in zip(self.low, self.high))
        self._nodes = [_nodes(coords, longest_edge) for coords in axis_values]
        self.reach = (
            longest_edge
            if len(self.rows) > max(LEAF_POINTS, math.prod(map(len, self._nodes)))
            else 0.0
        )

    @cached_property
    def halves(self) -> list["Box"]:
        """The two child boxes formed by bisecting the longest edge."""
        axis = np.subtract(self.high, self.low).argmax()
        is_above = self.points[self.rows, axis] - self.low[axis] > self.reach / 2
        return [
            Box(self.points, self.weights, self.rows[mask])
            for mask in (~is_above, is_above)
        ]

    @cached_property
    def grid(self) -> np.ndarray:
        """The proxy points, one per row."""
        if not self.reach:
            return self.points[self.rows]
        return np.stack(np.meshgrid(*self._nodes, indexing="ij"), axis=-1).reshape(
            -1, len(self._nodes)
        )

    @cached_property
    def grid_weights(self) -> np.ndarray:
        """The proxy point weights. They have the same sum as the original weights and can be negative."""
        if not self.reach:
            return self.weights[self.rows]
        partial_sums = (
            leading @ _pairwise_row_products(last, self.weights[rows].T).T
            for rows, leading, last in self._shares()
        )
        return sum(partial_sums).reshape(len(self.grid), -1)

    def from_grid(self, values: np.ndarray) -> np.ndarray:
        """Interpolate ``values`` from the proxy grid to the box's points."""
        if not self.reach:
            return values
        blocks = []
        for rows, leading, last in self._shares():
            last_axis_values = (values.reshape(len(leading), -1).T @ leading).reshape(
                len(last), -1, len(rows)
            )
            blocks.append(np.einsum("nvp,np->pv", last_axis_values, last))
        return np.concatenate(blocks)

    def seen_from(
        self, low: Sequence[float], high: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a reduced set of points and weights giving the same sums for targets between ``low`` and ``high``."""
        return _proxy_points(_split_far_and_near([self], low, high, 0.0)[0])

    def _shares(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block of rows with its interpolation coefficients, factored into leading axes and last axis."""
        for start in range(0, len(self.rows), TILE_POINTS):
            rows = self.rows[start : start + TILE_POINTS]
            *leading, last = (
                _lagrange_basis(nodes, self.points[rows, axis])
                for axis, nodes in enumerate(self._nodes)
            )
            yield rows, reduce(
                _pairwise_row_products, leading, np.ones((1, len(rows)))
            ), last


def distance_sums(
    targets: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the matrix of distances from ``targets`` to ``points``, multiplied by ``weights``."""
    sums = np.zeros((len(targets), weights.shape[1]))
    stack = [(Box(targets), [Box(points, weights)])]
    while stack:
        target_box, source_boxes = stack.pop()
        far, near = _split_far_and_near(
            source_boxes, target_box.low, target_box.high, target_box.reach
        )
        if far:
            sums[target_box.rows] += target_box.from_grid(
                _direct_distance_sums(target_box.grid, *_proxy_points(far))
            )
        if near:
            stack += [(child, near) for child in target_box.halves]
    return sums


def _split_far_and_near(
    boxes: Sequence[Box],
    low: Sequence[float],
    high: Sequence[float],
    min_distance: float,
) -> tuple[list[Box], list[Box]]:
    """Split boxes into the far field and near field of the target box from ``low`` to ``high``.

    A box is far if its distance from the target is at least both its own ``reach`` and ``min_distance``.
    Otherwise it is bisected if its ``reach`` exceeds ``min_distance``, and is near if not.
    """
    far, near, stack = [], [], list(boxes)
    while stack:
        box = stack.pop()
        bounds = zip(low, high, box.low, box.high)
        distance = math.hypot(
            *(
                max(start - box_end, box_start - end, 0.0)
                for start, end, box_start, box_end in bounds
            )
        )
        if distance >= max(box.reach, min_distance):
            far.append(box)
        elif box.reach > min_distance:
            stack += box.halves
        else:
            near.append(box)
    return far, near


def _proxy_points(boxes: Sequence[Box]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([box.grid for box in boxes]), np.concatenate(
        [box.grid_weights for box in boxes]
    )


def _direct_distance_sums(
    targets: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(targets), weights.shape[1]))
    for start in range(0, len(points), TILE_POINTS):
        tile = slice(start, start + TILE_POINTS)
        coords = np.ascontiguousarray(points[tile].T)
        for block in row_blocks(len(targets), coords.shape[1]):
            sq_distances = summed_differences(targets[block], coords, np.square)
            sums[block] += np.sqrt(sq_distances, out=sq_distances) @ weights[tile]
    return sums


def _nodes(values: np.ndarray, min_distance: float) -> np.ndarray:
    """Return enough Chebyshev nodes over ascending ``values`` for points ``min_distance`` away, or ``values`` if fewer."""
    half_width = (values[-1] - values[0]) / 2
    if half_width <= min_distance * ROUNDING_TOLERANCE**2:
        return values[:1]
    n_nodes = math.ceil(
        -math.log(ROUNDING_TOLERANCE) / math.asinh(min_distance / half_width)
    )
    if len(values) <= n_nodes:
        return values
    return np.unique(
        values[0]
        + half_width * (1 + np.cos(np.pi * (np.arange(n_nodes) + 0.5) / n_nodes))
    )


def _lagrange_basis(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Evaluate each node's Lagrange basis polynomial at ``values`` using the barycentric formula."""
    offsets = values - nodes[:, None]
    on_node = (offsets == 0) | (len(nodes) == 1)
    is_node = on_node.any(axis=0)
    if is_node.all():
        return on_node.astype(float)
    span = nodes[-1] - nodes[0]
    offsets[on_node] = span
    terms = (
        span
        / ((nodes[:, None] - nodes) / span + np.eye(len(nodes))).prod(
            axis=1, keepdims=True
        )
        / offsets
    )
    terms[:, is_node] = on_node[:, is_node]
    return terms / terms.sum(axis=0)


def _pairwise_row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply every row of ``left`` element-wise by every row of ``right``."""
    return (left[:, None] * right).reshape(-1, left.shape[1])
