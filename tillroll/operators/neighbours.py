"""Exact nearest neighbours by Manhattan distance, which MLlib does not offer.

1. Deduplicate rows with equal features into one point; a training point keeps only its k lowest keys.
2. Partition the space into cells of bounded size and search each query's own (home) cell to get a search radius.
3. For the few queries whose radius intersects other cells' bounding boxes, search those cells too.

The cost therefore scales with the number of distinct points rather than the number of pairs. With dense,
high-dimensional data no bounding box can be pruned, and step 3 becomes a brute-force search in large tiles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.operators.cells import MAX_BRANCHES, Boxes, Cells
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_k
from tillroll.operators.tiles import (
    TILE_POINTS,
    as_matrix,
    compare_all,
    compare_in_tiles,
    row_blocks,
    summed_differences,
)
from tillroll.schemas import BIGINT, schema_of
from tillroll.session import materialize

# Distances are rounded to this many decimal places before comparison, so floating-point error cannot break
# ties. The search radius is padded slightly to include every distance that rounds to the same value.
DISTANCE_DIGITS = 9
SLACK = 2 * 10.0**-DISTANCE_DIGITS

# A query with more than this fraction of the top-level cells left to search falls back to brute force, using
# tiles LARGE_TILE_FACTOR times the usual size.
UNPRUNABLE_SHARE = 0.5
LARGE_TILE_FACTOR = 8


@dataclass(frozen=True)
class FeatureSpace:
    """The feature ``columns`` that define a row's point, and the ``vector`` of finite doubles built from them.

    Rows with the same point are deduplicated, unless duplicates are too rare to justify the group-by and join.
    """

    columns: Sequence[str]
    vector: Column
    points_repeat: bool = True

    @classmethod
    def of_numbers(cls, *columns: str) -> "FeatureSpace":
        """Create a feature space with one dimension per numeric column."""
        return cls(columns, F.array(*(F.col(name).cast("double") for name in columns)))

    @classmethod
    def of_array(cls, column: str) -> "FeatureSpace":
        """Create a feature space from a single array column of coordinates."""
        return cls([column], F.col(column).cast("array<double>"), points_repeat=False)


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for the ``k`` nearest training rows, with ties broken by the lowest integer ``key``.

    With ``min_recall`` below 1, the most expensive queries skip step 3, provided that at least that fraction
    of all returned rows is guaranteed to lie within the true k-th nearest distance.
    """

    space: FeatureSpace
    key: str = "row_id"
    label: str = "label"
    k: int = 14
    min_recall: float = 1.0
    tile_points: int = TILE_POINTS
    max_branches: int = MAX_BRANCHES

    @property
    def query_columns(self) -> Sequence[str]:
        """The join keys between query rows and the output of :meth:`neighbour_lists`."""
        return self.space.columns if self.space.points_repeat else [self.key]

    def neighbours(self, train: DataFrame, queries: DataFrame) -> DataFrame:
        """Return one row per query and neighbour: key, ``place``, ``neighbour_<key>``, its label and ``distance``."""
        joined = lookup_join(
            queries, self.neighbour_lists(train, queries), self.query_columns
        )
        return joined.select(
            self.key, F.posexplode("neighbours").alias("position", "neighbour")
        ).select(
            self.key,
            (F.col("position") + 1).alias("place"),
            F.col("neighbour.key").alias(f"neighbour_{self.key}"),
            F.col("neighbour.label").alias("neighbour_label"),
            "neighbour.distance",
        )

    def neighbour_lists(self, train: DataFrame, queries: DataFrame) -> DataFrame:
        """Return one row per distinct query point with its :attr:`query_columns` and ``neighbours``.

        ``neighbours`` is an array of (``distance``, ``key``, ``label``), nearest first. The result is empty
        if there are no training rows.
        """
        is_training = F.col("members").isNotNull()
        points_per_cell = max(1, self.tile_points // (4 if self.min_recall >= 1 else 8))
        distinct = self._distinct_points(train, queries)
        cells = Cells.fit(
            distinct,
            self._with_vector,
            is_training,
            points_per_cell,
            self.tile_points,
            self.max_branches,
        )
        points = cells.rows.filter(is_training).select(
            "cell", "point_id", "vector", "members"
        )
        home_results = self._search_home_cells(
            cells.rows.filter(~is_training).drop("members"), points, cells.top
        )

        n_cells = F.col("n_cells")
        is_incomplete = F.size("neighbours") < self.k
        costs = home_results.groupBy(n_cells, is_incomplete).agg(
            F.sum("n_rows"), F.sum(F.col("n_rows") * F.col("n_doubtful"))
        )
        costs = sorted(costs.collect(), reverse=True)
        max_cells = self._most_cells_to_visit(costs, cells.top)
        pending_counts = {
            count
            for count, incomplete, *_ in costs
            if count and (incomplete or count <= max_cells)
        }

        needs_search = (n_cells > 0) & (is_incomplete | (n_cells <= max_cells))
        output_cols = [
            *(F.col("point")[name].alias(name) for name in self.query_columns),
            "neighbours",
        ]
        if not pending_counts:
            return home_results.select(*output_cols)
        expanded_results = self._search_other_cells(
            home_results.filter(needs_search), points, cells, pending_counts
        )
        updated_results = (
            home_results.filter(needs_search)
            .drop("neighbours")
            .join(expanded_results, "point_id")
        )
        return (
            home_results.filter(~needs_search)
            .select(*output_cols)
            .union(updated_results.select(*output_cols))
        )

    def _distinct_points(self, train: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the union of the training points (with ``members``) and the query points (with ``n_rows``)."""
        columns = self.space.columns
        member = F.struct(
            F.col(self.key).cast("bigint").alias("key"),
            F.col(self.label).alias("label"),
        )

        # A leading hash makes the sort cheap, and the group-by reuses the top-k shuffle.
        group_keys = ["_hash", *columns]
        candidates = top_k(
            train.withColumn("_hash", F.xxhash64(*columns)),
            [self.key],
            self.k,
            group_keys,
        )
        training_points = candidates.select(*columns, F.array(member).alias("members"))
        if self.space.points_repeat:
            training_points = candidates.groupBy(*group_keys).agg(
                F.collect_list(member).alias("members")
            )
        point_cols = list(dict.fromkeys([*columns, *self.query_columns]))
        query_points = queries.groupBy(*point_cols).agg(F.count("*").alias("n_rows"))

        id_cols = {
            "point_id": F.monotonically_increasing_id(),
            "point": F.struct(*point_cols),
        }
        all_points = training_points.unionByName(
            query_points, allowMissingColumns=True
        ).withColumns(id_cols)
        return materialize(all_points.select(*id_cols, "members", "n_rows"))

    def _search_home_cells(
        self, probes: DataFrame, points: DataFrame, top: Boxes
    ) -> DataFrame:
        """Search each query's home cell, then count and list the top-level ``cells`` that may hold closer points."""
        query_cols = ["point_id", "point", "n_rows", "cell"]
        pruning_fields = {
            "n_cells": BIGINT,
            "cells": ArrayType(BIGINT),
            "n_doubtful": BIGINT,
        }
        schema = schema_of(
            probes.select(query_cols).schema,
            neighbours=_neighbours_type(points),
            **pruning_fields,
        )
        search = partial(_search_home_tile, top=top, k=self.k)
        results = materialize(
            compare_in_tiles(probes, points, search, schema, self.tile_points)
        )
        if (
            not (top.sizes > self.tile_points).any()
            or results.count() == probes.count()
        ):
            return results

        # An unsplittable cell spanned several tiles. A cell pruned by any one of those tiles is safe to skip.
        best_tiles = results.groupBy("point_id").agg(
            F.min_by(F.struct(*query_cols[1:], *pruning_fields), "n_cells").alias(
                "tile"
            )
        )
        return materialize(
            best_tiles.select("point_id", "tile.*").join(
                self._best_of([results]), "point_id"
            )
        )

    def _search_other_cells(
        self,
        pending_queries: DataFrame,
        points: DataFrame,
        cells: Cells,
        counts: set[int],
    ) -> DataFrame:
        """Search the remaining cells within each query's radius. ``counts`` holds the queries' ``n_cells`` values."""
        radius = F.get("neighbours", self.k - 1)["distance"]
        search_radius = F.coalesce(_add_tolerance(radius), F.lit(np.finfo(float).max))
        probes = self._with_vector(pending_queries).withColumn("reach", search_radius)
        query_cols = ["point_id", "vector", "reach"]
        search = partial(_search_tile, k=self.k)
        schema = schema_of(point_id=BIGINT, neighbours=_neighbours_type(points))

        results = []
        max_cells = _max_candidate_cells(cells.top)
        if min(counts) <= max_cells:
            prunable = probes.filter(F.col("n_cells") <= max_cells)
            query_cells = prunable.select(
                *query_cols,
                F.col("cell").alias("home"),
                F.explode("cells").alias("cell"),
            )
            query_cells = cells.final_cells_in_reach(query_cells).filter(
                F.col("cell") != F.col("home")
            )
            results += [
                prunable,
                compare_in_tiles(query_cells, points, search, schema, self.tile_points),
            ]
        if max(counts) > max_cells:
            unprunable = probes.filter(F.col("n_cells") > max_cells).select(query_cols)
            results.append(
                compare_all(
                    unprunable,
                    points,
                    search,
                    schema,
                    LARGE_TILE_FACTOR * self.tile_points,
                )
            )
        return self._best_of(results)

    def _best_of(self, results: Sequence[DataFrame]) -> DataFrame:
        candidates = reduce(
            DataFrame.union,
            (df.select("point_id", F.inline("neighbours")) for df in results),
        )
        nearest = top_k(candidates, ["distance", "key"], self.k, ["point_id"]).groupBy(
            "point_id"
        )
        return nearest.agg(
            F.sort_array(F.collect_list(F.struct("distance", "key", "label"))).alias(
                "neighbours"
            )
        )

    def _most_cells_to_visit(self, costs: Sequence[tuple], top: Boxes) -> int:
        """Return the lowest top-level cell limit per query that ensures ``min_recall``, given descending ``costs``."""
        if self.min_recall >= 1:
            return len(top.cells)
        n_returned = sum(n_rows for _, _, n_rows, _ in costs) * min(
            self.k, top.sizes.sum()
        )
        error_budget = (1 - self.min_recall) * n_returned
        for n_cells, _, _, n_unconfirmed in costs:
            error_budget -= n_unconfirmed
            if error_budget < 0:
                return n_cells
        return 0

    def _with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``vector`` of each ``point``. Vectors are much wider than points, so they are computed on demand."""
        unpacked = df.select(F.struct("*").alias("_row"), "point.*")
        return unpacked.select("_row.*", self.space.vector.alias("vector"))


def _neighbours_type(points: DataFrame) -> ArrayType:
    label_type = points.schema["members"].dataType.elementType["label"].dataType
    return ArrayType(schema_of(distance=DoubleType(), key=BIGINT, label=label_type))


def _max_candidate_cells(top: Boxes) -> int:
    return int(UNPRUNABLE_SHARE * len(top.cells)) + 1


def _search_tile(probes: pa.Table, points: pa.Table, k: int) -> pa.Table:
    neighbours = _nearest(
        as_matrix(probes["vector"]), probes["reach"].to_numpy(), points, k
    )
    return pa.table({"point_id": probes["point_id"], "neighbours": neighbours})


def _search_home_tile(
    probes: pa.Table, points: pa.Table, top: Boxes, k: int
) -> pa.Table:
    """Add each query's neighbours in one tile, its candidate top-level ``cells`` and unconfirmed neighbour count."""
    queries = as_matrix(probes["vector"])
    neighbours = _nearest(queries, np.full(len(queries), np.inf), points, k)
    offsets = neighbours.offsets.to_numpy()
    distances = neighbours.values.field("distance").to_numpy()
    n_found = np.diff(offsets)
    max_distance = distances[offsets[1:] - 1]
    search_radius = np.where(
        n_found == k, _add_tolerance(max_distance), np.finfo(float).max
    )

    query_idx, box_idx, lower_bound = top.in_reach(queries, search_radius)
    lower_bound = np.where(
        top.cells[box_idx] == probes["top_cell"][0].as_py(),
        probes["margin"].to_numpy()[query_idx],
        lower_bound,
    )
    query_idx, box_idx, lower_bound = (
        values[lower_bound <= search_radius[query_idx]]
        for values in (query_idx, box_idx, lower_bound)
    )
    n_cells = np.bincount(query_idx, minlength=len(queries))
    is_prunable = n_cells[query_idx] <= _max_candidate_cells(top)

    # A neighbour is confirmed if no unsearched cell can contain a closer point.
    confirmed_radius = np.full(len(queries), np.inf)
    np.minimum.at(confirmed_radius, query_idx, lower_bound)
    is_unconfirmed = distances > np.repeat(confirmed_radius, n_found)
    return (
        probes.append_column("neighbours", neighbours)
        .append_column("n_cells", pa.array(n_cells))
        .append_column(
            "cells",
            _group_into_lists(
                query_idx[is_prunable],
                len(queries),
                pa.array(top.cells[box_idx[is_prunable]]),
            ),
        )
        .append_column(
            "n_doubtful", pa.array(np.add.reduceat(is_unconfirmed, offsets[:-1]))
        )
    )


def _nearest(
    queries: np.ndarray, radius: np.ndarray, points: pa.Table, k: int
) -> pa.ListArray:
    """Return the k nearest members of ``points`` within each query's radius."""
    vectors = as_matrix(points["vector"])
    candidates = []
    for start in range(0, len(points), TILE_POINTS):
        query_idx, point_idx, distance = _nearest_points(
            queries, radius, vectors[start : start + TILE_POINTS], k
        )
        candidates.append((query_idx, point_idx + start, distance))
    query_idx, point_idx, distance = map(np.concatenate, zip(*candidates))

    # Expand each candidate point into its member rows, then rank them by distance and key.
    members = pc.list_flatten(points["members"]).combine_chunks()
    n_members = pc.list_value_length(points["members"]).to_numpy()
    repeats = n_members[point_idx]
    member_idx = np.arange(repeats.sum()) + np.repeat(
        n_members.cumsum()[point_idx] - repeats.cumsum(), repeats
    )
    query_idx = np.repeat(query_idx, repeats)
    distance = np.repeat(distance, repeats)
    order = np.lexsort(
        (members.field("key").to_numpy()[member_idx], distance, query_idx)
    )
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)

    top_k_idx = order[rank < k]
    fields = [
        pa.array(distance[top_k_idx]),
        *members.take(member_idx[top_k_idx]).flatten(),
    ]
    return _group_into_lists(
        query_idx[top_k_idx],
        len(queries),
        pa.StructArray.from_arrays(fields, ["distance", "key", "label"]),
    )


def _nearest_points(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Return (query index, point index, distance) for the k nearest points in each query's radius, including ties."""
    # Most indicator features are constant within a cell, so compute their distance contribution once per query.
    is_varying = (points != points[0]).any(axis=0)
    base_distance = np.abs(queries[:, ~is_varying] - points[0, ~is_varying]).sum(axis=1)
    queries = queries[:, is_varying]
    coords = np.ascontiguousarray(points[:, is_varying].T)

    nearest = []
    for block in row_blocks(len(queries), len(points)):
        distances = (
            summed_differences(queries[block], coords, np.abs)
            + base_distance[block, None]
        )
        cutoff = radius[block]
        if len(points) > k:
            cutoff = np.minimum(
                cutoff, np.partition(distances, k - 1, axis=1)[:, k - 1]
            )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(distances <= _add_tolerance(cutoff)[:, None]), len(points)
        )
        nearest.append(
            (
                query_idx + block.start,
                point_idx,
                distances[query_idx, point_idx].round(DISTANCE_DIGITS),
            )
        )
    return map(np.concatenate, zip(*nearest))


def _group_into_lists(
    parent_indices: np.ndarray, n_lists: int, items: pa.Array
) -> pa.ListArray:
    """Group ``items`` into lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), items
    )


def _add_tolerance(distance: np.ndarray | Column) -> np.ndarray | Column:
    return distance * (1 + 1e-12) + SLACK
