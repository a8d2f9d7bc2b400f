"""Partition points into spatial cells of bounded size, so that a search can prune most cells.

As in Spark's range partitioner, splits are fitted on a bounded sample. Top-level splits and bounding boxes are
shipped in task closures. Oversized cells are split further on the executors, level by level, and their boxes
stay in DataFrames. Splits only affect how work is distributed; bounding boxes are computed from all points.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_ordinal
from tillroll.operators.tiles import as_matrix, compare_in_tiles, row_blocks
from tillroll.schemas import BIGINT
from tillroll.session import materialize

SAMPLE_PER_CELL = 32

# Approximate maximum fan-out per level, which bounds a cell's sample size and number of child boxes.
MAX_BRANCHES = 2048

_MIN_SPLIT_SIZE = SAMPLE_PER_CELL // 4
_SPLITS_SCHEMA = (
    "cell bigint, axes array<bigint>, thresholds array<double>, children array<bigint>"
)


@dataclass(frozen=True)
class Boxes:
    """The IDs, bounding boxes and point counts of a set of cells."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, id_col: str = "cell") -> "Boxes":
        """Build from a table with cell IDs in ``id_col``, ``low`` and ``high`` corners, and ``size``."""
        low, high = (
            as_matrix(table[corner]) if len(table) else np.empty((0, 0))
            for corner in ("low", "high")
        )
        return cls(table[id_col].to_numpy(), low, high, table["size"].to_numpy())

    def in_reach(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, box index, distance) for boxes within each query's Manhattan radius, sorted by query.

        Queries are processed in blocks of similar radius. Each block is compared only with the boxes within
        its largest radius of the bounding box of all queries.
        """
        lower_bounds = self._gaps(
            queries.min(axis=0, keepdims=True),
            queries.max(axis=0, keepdims=True),
            slice(None),
        )[0]
        by_radius = np.argsort(-radii)
        matches, n_processed = [], 0
        while n_processed < len(queries):
            candidates = np.flatnonzero(lower_bounds <= radii[by_radius[n_processed]])
            rows = by_radius[n_processed:][
                next(row_blocks(len(queries), len(candidates) * queries.shape[1]))
            ]
            distances = self._gaps(queries[rows], queries[rows], candidates)
            row, column = np.nonzero(distances <= radii[rows, None])
            matches.append((rows[row], candidates[column], distances[row, column]))
            n_processed += len(rows)
        query_idx, box_idx, match_distances = map(np.concatenate, zip(*matches))
        order = np.argsort(query_idx)
        return query_idx[order], box_idx[order], match_distances[order]

    def _gaps(
        self, low: np.ndarray, high: np.ndarray, box_idx: np.ndarray | slice
    ) -> np.ndarray:
        axis_distances = np.maximum(
            self.low[box_idx] - high[:, None], low[:, None] - self.high[box_idx]
        )
        return np.maximum(axis_distances, 0, out=axis_distances).sum(axis=2)


@dataclass(frozen=True)
class Cuts:
    """A k-d tree stored as arrays of each node's split axis, threshold and left child index.

    The right child directly follows the left. A child index of 0 marks a leaf, which represents a cell.
    """

    axes: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Cuts":
        """Split the sample until each leaf holds about ``SAMPLE_PER_CELL`` points."""
        nodes, queue = [], deque([sample])
        while queue:
            next_node_id = len(nodes) + len(queue)
            points = queue.popleft()
            split = (
                _find_best_split(points)
                if len(points) > 1.5 * SAMPLE_PER_CELL
                else None
            )
            nodes.append((*split, next_node_id) if split else (0, 0.0, 0))
            if split:
                is_above = points[:, split[0]] > split[1]
                queue += [points[~is_above], points[is_above]]
        return cls(*map(np.array, zip(*nodes)))

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell ID and its distance to the nearest split bounding that cell."""
        nodes = np.zeros(len(vectors), np.int64)
        margins = np.full(len(vectors), np.inf)
        while len(rows := np.flatnonzero(self.children[nodes])):
            current = nodes[rows]
            offsets = vectors[rows, self.axes[current]] - self.thresholds[current]
            nodes[rows], margins[rows] = self.children[current] + (
                offsets > 0
            ), np.minimum(margins[rows], np.abs(offsets))
        return np.cumsum(self.children == 0)[nodes] - 1, margins

    def cell_of(self, vector: Column) -> Column:
        """Return the ID of the cell containing ``vector``."""

        @F.arrow_udf(BIGINT)
        def find_cell_ids(vectors: pa.Array) -> pa.Array:
            return pa.array(self.descend(as_matrix(vectors))[0])

        return (
            find_cell_ids(vector) if len(self.children) > 1 else F.lit(0).cast(BIGINT)
        )


@dataclass(frozen=True)
class Cells:
    """A spatial index: ``rows`` assigned to cells, the ``top`` bounding boxes, and a DataFrame of boxes per deeper level.

    Each row has its leaf ``cell``, its ``top_cell``, and a ``margin``: a lower bound on its distance to any
    other cell under the same top-level cell.
    """

    rows: DataFrame
    top: Boxes
    levels: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        with_vector: Callable[[DataFrame], DataFrame],
        is_point: Column,
        points_per_cell: int,
        max_points: float,
        max_branches: int = MAX_BRANCHES,
    ) -> "Cells":
        """Fit cells of about ``points_per_cell`` rows matching ``is_point``; other rows are only assigned a cell.

        A cell exceeds ``max_points`` only if no split separates its points. ``with_vector`` adds the ``vector``
        column for each row's ``point``.
        """
        points = with_vector(rows).filter(is_point)
        n_points, n_dimensions = points.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        n_cells = min(n_points // points_per_cell, max_branches)
        sample = np.empty((0, n_dimensions))
        if n_cells > 1:
            sample = as_matrix(
                points.filter(_is_sampled(n_cells, F.lit(n_points)))
                .select("vector")
                .toArrow()["vector"]
            )
        assigned = (
            with_vector(rows)
            .withColumn("cell", Cuts.fit(sample).cell_of(F.col("vector")))
            .drop("vector")
        )
        cell = F.col("cell")
        top_level_cols = {"top_cell": cell, "parent": cell, "margin": F.lit(np.inf)}
        assigned = with_vector(materialize(assigned).withColumns(top_level_cols))
        top_boxes = _compute_cell_stats(
            assigned.filter(is_point), n_dimensions
        ).toArrow()
        if not (top_boxes["size"].to_numpy() > max_points).any():
            return cls(assigned, Boxes.of(top_boxes), [])

        leaf_dfs = []
        levels = []
        boxes = rows.sparkSession.createDataFrame(top_boxes)
        while not (
            oversized := boxes.filter(F.col("size") > max_points).select("cell", "size")
        ).isEmpty():
            n_branches = F.least(
                F.floor(F.col("size") / points_per_cell), F.lit(max_branches)
            )
            samples = lookup_join(assigned.filter(is_point), oversized, ["cell"])
            samples = samples.filter(_is_sampled(n_branches, F.col("size")))
            splits = _fit_cell_splits(samples, boxes.agg(F.max("cell")).first()[0] + 1)
            leaf_dfs.append(
                lookup_join(assigned, splits.select("cell"), ["cell"], "left_anti")
            )
            reassigned = compare_in_tiles(
                assigned, splits, _assign_tile_to_branches, assigned.schema
            )
            assigned = with_vector(materialize(reassigned.drop("vector")))
            boxes = materialize(
                _compute_cell_stats(assigned.filter(is_point), n_dimensions)
            )
            levels.append(boxes)
        return cls(
            reduce(DataFrame.unionByName, leaf_dfs, assigned),
            Boxes.of(top_boxes),
            levels,
        )

    def final_cells_in_reach(self, visits: DataFrame) -> DataFrame:
        """Expand each query on a top-level ``cell`` to one row per leaf of it within ``reach`` of the query ``vector``."""
        leaf_visits = []
        for boxes in self.levels:
            branches = boxes.withColumnRenamed("cell", "point_id").withColumnRenamed(
                "parent", "cell"
            )
            leaf_visits.append(
                lookup_join(
                    visits, branches.select("cell").distinct(), ["cell"], "left_anti"
                )
            )
            visits = materialize(
                compare_in_tiles(
                    visits, branches, _find_branches_in_radius, visits.schema
                )
            )
        return reduce(DataFrame.unionByName, leaf_visits, visits)


def _is_sampled(n_cells: Column | int, n_points: Column) -> Column:
    """Sample by hashing the narrow ``point`` column, which avoids building vectors for unsampled rows."""
    return F.pmod(F.xxhash64("point", n_points), n_points) < n_cells * SAMPLE_PER_CELL


def _compute_cell_stats(points: DataFrame, n_dimensions: int) -> DataFrame:
    low, high = (
        ", ".join(f"{agg_func}(vector[{axis}])" for axis in range(n_dimensions))
        for agg_func in ("min", "max")
    )
    corners = F.expr(f"array({low}) AS low"), F.expr(f"array({high}) AS high")
    return points.groupBy("parent", "cell").agg(*corners, F.count("*").alias("size"))


def _fit_cell_splits(samples: DataFrame, next_cell_id: int) -> DataFrame:
    """Fit a tree for each splittable cell and reserve a range of unused child IDs starting at ``first_branch``."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = Cuts.fit(as_matrix(sample["vector"]))
        row = pa.table(
            {
                "cell": sample["cell"][:1],
                **{name: [values] for name, values in vars(tree).items()},
            }
        )
        return row[: int(len(tree.children) > 1)]

    fitted = materialize(
        samples.select("cell", "vector")
        .groupBy("cell")
        .applyInArrow(fit_tree, _SPLITS_SCHEMA)
    )
    (max_nodes,) = fitted.agg(F.max(F.size("children"))).first()
    indexed = with_ordinal(fitted, ["cell"], "point_id")
    return indexed.withColumn(
        "first_branch", next_cell_id + F.col("point_id") * (max_nodes or 0)
    )


def _assign_tile_to_branches(rows: pa.Table, fitted: pa.Table) -> pa.Table:
    tree = Cuts(
        *(
            fitted[name][0].values.to_numpy()
            for name in ("axes", "thresholds", "children")
        )
    )
    branches, margins = tree.descend(as_matrix(rows["vector"]))
    cell_ids = branches + fitted["first_branch"][0].as_py()
    return _replaced(
        rows,
        parent=rows["cell"],
        cell=cell_ids,
        margin=np.minimum(margins, rows["margin"]),
    )


def _find_branches_in_radius(visits: pa.Table, branches: pa.Table) -> pa.Table:
    boxes = Boxes.of(branches, "point_id")
    visit_idx, box_idx, _ = boxes.in_reach(
        as_matrix(visits["vector"]), visits["reach"].to_numpy()
    )
    return _replaced(visits.take(visit_idx), cell=boxes.cells[box_idx])


def _replaced(table: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the (axis, threshold) of the best split, or None if there is no valid split.

    The score favours balanced sides and a wide gap between them, which few searches need to cross.
    """
    sorted_coords = np.sort(points, axis=0)
    n_below = np.arange(1, len(points))
    n_smaller_side = np.minimum(n_below, len(points) - n_below)
    n_smaller_side[n_smaller_side < max(_MIN_SPLIT_SIZE, len(points) // 64)] = 0
    scores = np.diff(sorted_coords, axis=0) * n_smaller_side[:, None]
    row, axis = np.unravel_index(scores.argmax(), scores.shape)
    if scores[row, axis] <= 0:
        return None
    lower = sorted_coords[row, axis]
    upper = sorted_coords[row + 1, axis]
    midpoint = (lower + upper) / 2
    return axis, midpoint if midpoint < upper else lower
