"""Tiled pairwise comparison of two point sets, without materializing point pairs as rows.

Each task holds a bounded tile from each side, aggregates their distances in NumPy and returns only the
aggregate. Used for both nearest-neighbour search and silhouette scores.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.joins import lookup_join
from tillroll.session import materialize, task_count

TILE_POINTS = 4096

# Number of distances computed per block, chosen to keep the working arrays in the CPU cache.
DISTANCES_AT_ONCE = 1 << 15


def compare_in_tiles(
    probes: DataFrame,
    points: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Apply ``compare`` to tile pairs so that each probe is compared with every point in its cell exactly once.

    Both DataFrames need an integer ``cell`` and a ``point_id``, and are read twice. A cell with too many rows
    on either side is hash-partitioned into several tiles.
    """
    tagged_df = probes.select("cell", F.lit(True).alias("is_probe")).union(
        points.select("cell", F.lit(False))
    )
    n_across, n_down = (
        F.ceil(F.count_if(side) / tile_points)
        for side in (F.col("is_probe"), ~F.col("is_probe"))
    )
    layout = tagged_df.groupBy("cell").agg(
        n_across.alias("n_across"), n_down.alias("n_down")
    )
    layout = materialize(layout.filter(F.least("n_across", "n_down") > 0))

    pair = F.col("cell") + F.col("down") * F.col("n_across") + F.col("across")
    joined_dfs = (lookup_join(df, layout, ["cell"]) for df in (probes, points))
    return _cogroup_tile_pairs(
        *joined_dfs, ["cell"], pair, task_count(probes.sparkSession), compare, schema
    )


def compare_all(
    probes: DataFrame,
    points: DataFrame | None,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    max_tile_points: int,
) -> DataFrame:
    """Compare every probe with every point, using one pair of large tiles per task to minimize replication.

    If ``points`` is None, the probes are compared with each other and each unordered tile pair is processed
    once. The ``tile`` column holds each row's tile ID.
    """

    def count_tiles(n_rows: int, target_tiles: float) -> int:
        return max(
            min(round(target_tiles), 4 * n_rows // TILE_POINTS),
            math.ceil(n_rows / max_tile_points),
            1,
        )

    n_probes = probes.count()
    n_tasks = task_count(probes.sparkSession)
    if points is None:
        n_across = n_down = count_tiles(n_probes, math.sqrt(2 * n_tasks))
    else:
        n_points = points.count()
        n_across = count_tiles(
            n_probes, min(math.sqrt(n_tasks * n_probes / max(n_points, 1)), n_tasks)
        )
        n_down = count_tiles(n_points, n_tasks / n_across)

    probe_tile = F.col("across")
    point_tile = F.col("down")
    pair = point_tile * n_across + probe_tile
    n_pairs = n_across * n_down
    if points is None:
        # Comparing a tile with itself takes half the time, so schedule diagonal pairs last to fill idle slots.
        points = probes
        n_pairs = n_across * (n_across + 1) // 2
        pair = F.when(
            probe_tile < point_tile,
            F.shiftright(point_tile * (point_tile - 1), 1) + probe_tile,
        )
        pair = pair.when(probe_tile == point_tile, n_pairs - 1 - point_tile)
    layout = {"n_across": F.lit(n_across), "n_down": F.lit(n_down)}
    return _cogroup_tile_pairs(
        probes.withColumns(layout),
        points.withColumns(layout),
        [],
        pair,
        n_pairs,
        compare,
        schema,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a distance matrix into blocks of about ``DISTANCES_AT_ONCE`` entries."""
    step = max(1, DISTANCES_AT_ONCE // max(1, n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def summed_differences(
    rows: np.ndarray, points_t: np.ndarray, size: np.ufunc
) -> np.ndarray:
    """Return the matrix of ``size(row - point)`` summed over coordinates. ``points_t`` has one point per column."""
    total = np.zeros((len(rows), points_t.shape[1]))
    diff = np.empty_like(total)
    with np.errstate():
        # NumPy copies broadcast rows that are shorter than its buffer, which halves the speed.
        np.setbufsize(256)
        for row_coords, point_coords in zip(rows.T, points_t):
            np.subtract(row_coords[:, None], point_coords, out=diff)
            total += size(diff, out=diff)
    return total


def _cogroup_tile_pairs(
    probes: DataFrame,
    points: DataFrame,
    keys: list[str],
    pair: Column,
    n_tasks: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup and compare tile pairs. Their costs are similar, so round-robin balances tasks better than hashing."""

    def group_by_pair(df: DataFrame, own_axis: str, other_axis: str) -> GroupedData:
        columns = df.drop("n_across", "n_down").columns
        return (
            df.withColumn(own_axis, F.pmod(F.hash("point_id"), f"n_{own_axis}"))
            .withColumn(
                other_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{other_axis}") - 1)),
            )
            .select(*columns, own_axis, pair, F.pmod(pair, n_tasks).cast("int"))
            .toDF(*columns, "tile", "pair", "task")
            .filter(F.isnotnull("pair"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "pair", *keys)
        )

    empty = to_arrow_schema(schema).empty_table()

    def compare_non_empty(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            compare(left, right).select(schema.names).cast(empty.schema)
            if len(left) and len(right)
            else empty
        )

    tile_pairs = group_by_pair(probes, "across", "down").cogroup(
        group_by_pair(points, "down", "across")
    )
    return tile_pairs.applyInArrow(compare_non_empty, schema)
