"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance rather than MLlib's squared Euclidean distance.

An exact score needs the sum of a point's distances to every other point. Duplicate points are merged and distances
are summed within bounded tiles, so point pairs are never stored or shuffled. With up to three features, points are
partitioned into spatial cells that exchange weighted proxy points in place of distant points. This preserves the
sums up to rounding error and scales roughly linearly. With more features, scoring every point takes quadratic
time, so use :func:`sampled_silhouette` for many millions of points.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.operators.cells import Boxes, Cells
from tillroll.operators.distance_sums import MAX_DIMENSIONS, Box, distance_sums
from tillroll.operators.joins import lookup_join
from tillroll.operators.tiles import (
    TILE_POINTS,
    as_matrix,
    compare_all,
    compare_in_tiles,
    row_blocks,
    summed_differences,
)
from tillroll.schemas import BIGINT, schema_of
from tillroll.session import materialize, task_count

# Larger tiles reduce point replication in the shuffle. A pair of tiles this size takes minutes to process.
MAX_TILE_POINTS = 1 << 18

# Small enough that a cell and the proxy points it receives usually fit in one tile.
CELL_POINTS = 1 << 16

_SUMS = schema_of(
    point_id=BIGINT,
    own=BIGINT,
    other=BIGINT,
    n_rows=DoubleType(),
    distance=DoubleType(),
)
_STAND_INS = schema_of(
    cell=BIGINT, group=BIGINT, n_rows=DoubleType(), vector=ArrayType(DoubleType())
)


def silhouette_scores(
    df: DataFrame,
    features: Sequence[str],
    cluster: str = "cluster",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and ``silhouette`` to rows with integer cluster labels.

    ``df`` may be a subset of ``among``, the reference rows that distances are measured to. ``own_distance``
    is the mean distance to the rest of the row's cluster and ``other_distance`` the lowest mean distance to
    another cluster. The score is null if there is no other cluster, and 0 for a singleton cluster.
    """
    keys = [cluster, *features]

    def count_by_point(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))

    # Even a small sample is replicated once per reference tile, so repartition to parallelize that work.
    probes = _as_points(
        count_by_point(df).repartition(task_count(df.sparkSession)), features, cluster
    )
    ref_df = (
        None
        if among is None
        else _as_points(count_by_point(among), features, cluster).drop(*keys)
    )
    points = probes.drop(*keys)
    if among is None and len(features) <= MAX_DIMENSIONS and _all_finite(points):
        sums = _sum_distances_by_cell(points)
    else:
        sums = compare_all(
            points,
            ref_df,
            partial(_sum_tile_distances, mirrored=among is None),
            _SUMS,
            MAX_TILE_POINTS,
        )

    is_own_cluster = F.col("own") == F.col("other")
    cluster_distances = sums.groupBy("point_id", "own", "other").agg(
        F.try_divide(
            F.sum("distance"), F.rint(F.sum("n_rows")) - is_own_cluster.cast("int")
        ).alias("mean")
    )
    distances = cluster_distances.groupBy("point_id").agg(
        F.min(F.when(is_own_cluster, F.col("mean"))).alias("own_distance"),
        F.min(F.when(~is_own_cluster, F.col("mean"))).alias("other_distance"),
    )
    intra = F.col("own_distance")
    inter = F.col("other_distance")
    score = F.when(
        inter.isNotNull(),
        F.coalesce(F.try_divide(inter - intra, F.greatest(intra, inter)), F.lit(0.0)),
    )
    scores = (
        probes.select("point_id", *keys)
        .join(distances, "point_id")
        .withColumn("silhouette", score)
    )
    return lookup_join(df, scores.drop("point_id"), keys)


def sampled_silhouette(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    cluster: str = "cluster",
    sample_size: int | None = 2000,
    seed: int = 42,
) -> DataFrame:
    """Return one row with ``n_sampled`` and the mean ``silhouette`` of a uniform sample scored against all rows.

    The sample depends only on the seed and the unique ``key``. If ``sample_size`` is None, every row is scored.
    """
    if sample_size is None:
        scores = silhouette_scores(df, features, cluster)
    else:
        sample = materialize(
            df.orderBy(F.xxhash64(key, F.lit(seed)), key).limit(sample_size)
        )
        scores = silhouette_scores(sample, features, cluster, among=df)
    return scores.agg(
        F.count("*").alias("n_sampled"), F.avg("silhouette").alias("silhouette")
    )


def _as_points(
    distinct_df: DataFrame, features: Sequence[str], cluster: str
) -> DataFrame:
    return materialize(
        distinct_df.withColumn("point_id", F.monotonically_increasing_id())
    ).withColumns(
        {
            "group": F.col(cluster).cast("bigint"),
            "vector": F.array(*(F.col(name).cast("double") for name in features)),
        }
    )


def _all_finite(points: DataFrame) -> bool:
    return points.filter(
        F.exists("vector", lambda value: value.isNull() | (F.abs(value) >= math.inf))
    ).isEmpty()


def _sum_distances_by_cell(points: DataFrame) -> DataFrame:
    """Sum distances per cell after an all-to-all exchange of nearby points and proxies for distant ones."""
    n_tasks = task_count(points.sparkSession)
    cell_size = min(max(points.count() // n_tasks, TILE_POINTS), CELL_POINTS)
    rows = points.withColumnRenamed("vector", "point")
    cells = Cells.fit(
        rows,
        lambda df: df.withColumn("vector", F.col("point")),
        F.lit(True),
        cell_size,
        math.inf,
    )
    cell_points = cells.rows.select("cell", *points.columns)
    boxes = cells.top

    def build_proxies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _build_proxy_points(pa.Table.from_batches(batches), boxes)

    n_salts = int(boxes.sizes.max(initial=0)) // MAX_TILE_POINTS + 1
    salted = cell_points.withColumn(
        "part", F.col("cell") * n_salts + F.pmod(F.hash("point_id"), F.lit(n_salts))
    )
    partitioned = salted.withColumn(
        "task", F.pmod("part", F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")
    proxies = partitioned.groupBy("task", "part").applyInArrow(
        build_proxies, _STAND_INS
    )
    proxies = materialize(
        proxies.withColumn("point_id", F.monotonically_increasing_id())
    )
    return compare_in_tiles(
        cell_points, proxies, _sum_cell_distances, _SUMS, MAX_TILE_POINTS
    )


def _build_proxy_points(
    points: pa.Table, target_boxes: Boxes
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per target cell with the weighted proxy points that represent ``points``."""
    clusters, weights = _cluster_membership(points)
    box = Box(as_matrix(points["vector"]), weights)
    for cell, low, high in zip(
        target_boxes.cells, target_boxes.low.tolist(), target_boxes.high.tolist()
    ):
        vectors, proxy_weights = box.seen_from(low, high)
        row_idx, cluster_idx = np.nonzero(proxy_weights)
        offsets = np.arange(len(row_idx) + 1, dtype=np.int32) * vectors.shape[1]
        yield pa.record_batch(
            {
                "cell": np.full(len(row_idx), cell),
                "group": clusters[cluster_idx],
                "n_rows": proxy_weights[row_idx, cluster_idx],
                "vector": pa.ListArray.from_arrays(offsets, vectors[row_idx].ravel()),
            }
        )


def _sum_cell_distances(probes: pa.Table, stand_ins: pa.Table) -> pa.Table:
    clusters, weights = _cluster_membership(stand_ins)
    sums = distance_sums(
        as_matrix(probes["vector"]), as_matrix(stand_ins["vector"]), weights
    )
    return _to_distance_sum_table(probes, sums, clusters, weights)


def _sum_tile_distances(probes: pa.Table, points: pa.Table, mirrored: bool) -> pa.Table:
    """Sum the distances between two tiles per probe, and also per point if the symmetric tile pair is skipped."""
    is_diagonal = mirrored and probes["tile"][0] == points["tile"][0]
    points = probes if is_diagonal else points
    (probe_clusters, probe_weights), (point_clusters, point_weights) = (
        _cluster_membership(probes),
        _cluster_membership(points),
    )
    rows = as_matrix(probes["vector"])
    points_t = np.ascontiguousarray(as_matrix(points["vector"]).T)

    probe_sums = np.zeros((len(probes), len(point_clusters)))
    point_sums = np.zeros((len(probe_clusters), len(points)))
    slices = [
        [slice(i, i + TILE_POINTS) for i in range(0, len(tile), TILE_POINTS)]
        for tile in (probes, points)
    ]
    for row_slice, col_slice in (
        combinations_with_replacement(slices[0], 2) if is_diagonal else product(*slices)
    ):
        for block in row_blocks(len(rows[row_slice]), points_t[:, col_slice].shape[1]):
            squared_distances = summed_differences(
                rows[row_slice][block], points_t[:, col_slice], np.square
            )
            distances = np.sqrt(squared_distances, out=squared_distances)
            probe_sums[row_slice][block] += distances @ point_weights[col_slice]
            if mirrored and not (is_diagonal and row_slice == col_slice):
                point_sums[:, col_slice] += (
                    probe_weights[row_slice][block].T @ distances
                )

    if is_diagonal:
        return _to_distance_sum_table(
            probes, probe_sums + point_sums.T, point_clusters, point_weights
        )
    tables = [_to_distance_sum_table(probes, probe_sums, point_clusters, point_weights)]
    if mirrored:
        tables.append(
            _to_distance_sum_table(points, point_sums.T, probe_clusters, probe_weights)
        )
    return pa.concat_tables(tables)


def _cluster_membership(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's cluster labels and a point-by-cluster matrix of row counts."""
    clusters = np.unique(tile["group"])
    return clusters, (tile["group"].to_numpy()[:, None] == clusters) * tile[
        "n_rows"
    ].to_numpy()[:, None].astype(float)


def _to_distance_sum_table(
    tile: pa.Table, sums: np.ndarray, clusters: np.ndarray, weights: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "point_id": np.repeat(tile["point_id"].to_numpy(), len(clusters)),
            "own": np.repeat(tile["group"].to_numpy(), len(clusters)),
            "other": np.tile(clusters, len(tile)),
            "n_rows": np.tile(weights.sum(axis=0), len(tile)),
            "distance": sums.ravel(),
        }
    )
