"""Lloyd's algorithm for a batch of k-means models, with one shared Spark job per iteration.

Each task assigns its own points and returns only per-cluster sums, so the amount collected to the driver
scales with the size of the models rather than the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.operators.tiles import row_blocks, summed_differences

# Up to this many partitions, partial sums are merged on the driver, which saves a shuffle per iteration.
MAX_UNMERGED_PARTITIONS = 64


@dataclass(frozen=True)
class Assignment:
    """Summary statistics from assigning every point to the nearest of ``centres``.

    ``means`` holds each cluster's centroid, or its current centre if it is empty. ``n_moved`` counts the
    points that changed cluster since the previous iteration.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    n_moved: int
    rounds: int


def run_lloyd(
    coordinates: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_rounds: int,
    refill: bool = False,
) -> list[Assignment]:
    """Fit one model per set of initial centres and return each model's final assignment.

    ``coordinates`` has one double column per dimension. A model stops when no point changes cluster, or after
    ``max_rounds``. With ``refill``, an empty cluster is reseeded at the point farthest from its nearest centre.
    """
    latest: list[Assignment | None] = [None] * len(initial_centres)
    active_centres = dict(enumerate(initial_centres))
    n_partitions = coordinates.rdd.getNumPartitions()
    while active_centres:
        assignments = _run_assignment_step(
            coordinates,
            n_partitions,
            [
                (centres, latest[model_idx])
                for model_idx, centres in active_centres.items()
            ],
        )
        for model_idx, assignment in zip(list(active_centres), assignments):
            latest[model_idx] = assignment
            needs_reseed = refill and not assignment.sizes.all()
            if assignment.rounds >= max_rounds or (
                assignment.n_moved == 0 and not needs_reseed
            ):
                del active_centres[model_idx]
                continue
            active_centres[model_idx] = assignment.means.copy()
            if needs_reseed:
                farthest_first = squared_distance_to(
                    assignment.means, coordinates.columns
                ).desc()
                active_centres[model_idx][assignment.sizes.argmin()] = (
                    coordinates.orderBy(farthest_first, *coordinates.columns).first()
                )
    return latest


def nearest_centres(
    coords: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centre's index and squared distance for each point (a column of ``coords``)."""
    clusters = np.empty(coords.shape[1], np.int64)
    costs = np.empty(coords.shape[1])
    for block in row_blocks(coords.shape[1], len(centres)):
        squared_distances = summed_differences(centres, coords[:, block], np.square)
        clusters[block], costs[block] = squared_distances.argmin(
            axis=0
        ), squared_distances.min(axis=0)
    return clusters, costs


def squared_distance_to(centres: np.ndarray, features: Sequence[str]) -> Column:
    """Return the squared distance to the nearest centre via a UDF, as one SQL expression cannot handle hundreds."""

    @F.arrow_udf(DoubleType())
    def cost(points: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centres(
                np.stack([column.to_numpy() for column in points.flatten()]), centres
            )[1]
        )

    return cost(F.struct(*(F.col(name).cast("double") for name in features)))


def _run_assignment_step(
    coordinates: DataFrame,
    n_partitions: int,
    models: Sequence[tuple[np.ndarray, Assignment | None]],
) -> list[Assignment]:
    """Assign the points for all models in one pass. Each model is a (centres, previous assignment) pair."""
    centre_pairs = [
        (centres, previous and previous.centres) for centres, previous in models
    ]
    end_offsets = np.cumsum([2 + len(centres) + centres.size for centres, _ in models])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            coords = np.stack([column.to_numpy() for column in batch.columns])
            totals += np.concatenate(
                [_compute_partial_sums(coords, *pair) for pair in centre_pairs]
            )
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    sums = coordinates.mapInArrow(sum_partition, "slot bigint, total double")
    if n_partitions > MAX_UNMERGED_PARTITIONS:
        sums = sums.groupBy("slot").agg(F.sum("total").alias("total"))
    collected = sums.toArrow()
    totals = np.bincount(
        collected["slot"].to_numpy(), collected["total"].to_numpy(), end_offsets[-1]
    )
    return [
        _assignment_from_sums(model_sums, *model)
        for model_sums, model in zip(np.split(totals, end_offsets[:-1]), models)
    ]


def _compute_partial_sums(
    coords: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> np.ndarray:
    """Pack inertia, reassignment count, cluster sizes and coordinate sums into one array to sum across tasks."""
    clusters, costs = nearest_centres(coords, centres)
    n_moved = (
        len(clusters)
        if prev_centres is None
        else (clusters != nearest_centres(coords, prev_centres)[0]).sum()
    )
    per_cluster = [
        np.bincount(clusters, weights, len(centres)) for weights in (None, *coords)
    ]
    return np.concatenate([[costs.sum(), n_moved], *per_cluster])


def _assignment_from_sums(
    sums: np.ndarray, centres: np.ndarray, previous: Assignment | None
) -> Assignment:
    inertia = float(sums[0])
    per_cluster = sums[2:].reshape(-1, len(centres)).T
    sizes = per_cluster[:, :1]
    return Assignment(
        centres,
        means=np.divide(per_cluster[:, 1:], sizes, out=centres.copy(), where=sizes > 0),
        sizes=sizes.ravel().astype(np.int64),
        inertia=inertia,
        n_moved=int(sums[1]),
        rounds=previous.rounds + 1 if previous else 1,
    )
