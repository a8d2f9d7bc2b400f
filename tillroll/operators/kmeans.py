"""K-means segmentation, elbow curves and nearest-centre assignment.

An elbow curve and ten restarts would take 28 MLlib fits, each scanning all points on every iteration, and MLlib
can neither start from given centres nor run until assignments stop changing. Here the models share each pass over
the data. Initialization follows k-means|| (Bahmani et al., 2012), using a few hundred weighted candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lloyd import (
    Assignment,
    nearest_centres,
    run_lloyd,
    squared_distance_to,
)
from tillroll.operators.tiles import summed_differences

Centres = Sequence[Sequence[float]]

MAX_ITERATIONS = 300
MAX_CONVERGENCE_ITERATIONS = 3000

CANDIDATE_SAMPLING_ROUNDS = 3
CANDIDATES_PER_ROUND = 128
SEEDINGS_PER_START = 3
TRIALS_PER_CENTRE = 4


@dataclass(frozen=True)
class KMeans:
    """K-means on the ``features`` of ``points``, which is read several times and must have a unique ``key``."""

    points: DataFrame
    features: Sequence[str]
    key: str
    seed: int = 42

    def segments(self, k: int = 3, n_init: int = 10) -> DataFrame:
        """Add each point's ``cluster`` from the best of ``n_init`` initializations, each run to convergence.

        Clusters are numbered by ascending centre. With fewer than k distinct points, each gets its own cluster.
        """
        with self._cached_coordinates() as coordinates:
            candidates, weights = self._candidates(coordinates, k)
            if not len(candidates):
                return self.points.withColumn("cluster", F.lit(0))
            initial_centres = _choose_initial_centres(
                candidates, weights, min(k, len(candidates)), n_init, self.seed
            )
            fits = run_lloyd(
                coordinates, initial_centres, MAX_CONVERGENCE_ITERATIONS, refill=True
            )
        centres = min(fits, key=lambda fit: fit.inertia).centres
        return assign_clusters(
            self.points, self.features, centres[_argsort_centres(centres)]
        ).drop("distance")

    def elbow(self, k_values: Iterable[int] = range(2, 20)) -> DataFrame:
        """Return one row per ``k`` and ``cluster`` with its size ``n``, its centre and the ``inertia`` for that k.

        Each fit runs to convergence or for 300 iterations. Any k above the number of distinct points is skipped.
        """
        k_values = list(k_values)
        with self._cached_coordinates() as coordinates:
            candidates, weights = self._candidates(coordinates, max(k_values))
            initial_centres = [
                _choose_initial_centres(candidates, weights, k, 1, self.seed)[0]
                for k in k_values
                if k <= len(candidates)
            ]
            fits = run_lloyd(coordinates, initial_centres, MAX_ITERATIONS, refill=True)

        integer_fields = {"k": pa.int32(), "cluster": pa.int32(), "n": pa.int64()}
        schema = pa.schema(
            integer_fields | dict.fromkeys([*self.features, "inertia"], pa.float64())
        )
        rows = [
            dict(
                zip(
                    schema.names,
                    [
                        len(fit.centres),
                        label,
                        fit.sizes[cluster],
                        *fit.centres[cluster],
                        fit.inertia,
                    ],
                )
            )
            for fit in fits
            for label, cluster in enumerate(_argsort_centres(fit.centres))
        ]
        return self.points.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, schema)
        )

    def refine(self, centres: Centres, max_rounds: int = MAX_ITERATIONS) -> DataFrame:
        """Run Lloyd's algorithm from ``centres`` until assignments stop changing, for at most ``max_rounds``.

        Adds ``cluster`` (numbered as in ``centres``), the ``distance`` to its final centre and the iteration
        count ``rounds``. The centre of an empty cluster is left unchanged.
        """
        fit = self.settle(centres, max_rounds)
        distance = F.sqrt(
            F.get(_squared_distances(self.features, fit.means), "cluster")
        )
        assigned = assign_clusters(self.points, self.features, fit.centres)
        return assigned.withColumns({"distance": distance, "rounds": F.lit(fit.rounds)})

    def settle(self, centres: Centres, max_rounds: int = MAX_ITERATIONS) -> Assignment:
        """Fit as in :meth:`refine` and return the last assignment, whose ``means`` are the final centres."""
        with self._cached_coordinates() as coordinates:
            return run_lloyd(coordinates, [np.array(centres, float)], max_rounds)[0]

    @contextmanager
    def _cached_coordinates(self) -> Iterator[DataFrame]:
        coordinates = self.points.select(
            *(F.col(name).cast("double") for name in self.features)
        ).persist()
        try:
            yield coordinates
        finally:
            coordinates.unpersist()

    def _candidates(
        self, coordinates: DataFrame, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and sizes of a few hundred small clusters, at least ``min_candidates`` if possible.

        Each round samples points with probability proportional to their squared distance from the nearest
        point already sampled, so even a single distant outlier is found.
        """
        sampled = np.empty((0, len(self.features)))
        round_idx = 0
        while round_idx < CANDIDATE_SAMPLING_ROUNDS or len(sampled) < min_candidates:
            uniform = (
                F.shiftrightunsigned(
                    F.xxhash64(self.key, F.lit(self.seed), F.lit(round_idx)), 12
                )
                + 0.5
            ) / 2**52
            with_cost = self.points.withColumn(
                "_cost",
                (
                    squared_distance_to(sampled, self.features)
                    if round_idx
                    else F.lit(1.0)
                ),
            )
            sample_df = with_cost.orderBy(
                F.col("_cost") / F.log(uniform), self.key
            ).limit(CANDIDATES_PER_ROUND)
            new_points = [
                point
                for cost, *point in sample_df.select("_cost", *self.features).collect()
                if cost > 0
            ]
            if not new_points:
                break
            sampled = np.unique(
                np.vstack([sampled, np.array(new_points, float)]), axis=0
            )
            round_idx = round_idx + 1
        if not round_idx:
            return sampled, np.empty(0)
        (assignment,) = run_lloyd(coordinates, [sampled], max_rounds=1)
        return assignment.means, assignment.sizes


def assign_clusters(
    df: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's index as ``cluster`` and its Euclidean ``distance``. Ties go to the lowest index."""
    min_squared = F.array_min("_squares")
    assignment = {
        "cluster": (F.array_position("_squares", min_squared) - 1).cast("int"),
        "distance": F.sqrt(min_squared),
    }
    return (
        df.withColumn("_squares", _squared_distances(features, centres))
        .withColumns(assignment)
        .drop("_squares")
    )


def cluster_summary(
    df: DataFrame, features: Sequence[str], cluster_col: str = "cluster"
) -> DataFrame:
    """Return each cluster's size ``n``, centroid and ``cluster_inertia``, along with the total ``inertia``."""
    variance = sum((F.var_pop(name) for name in features), F.lit(0.0))
    clusters = df.groupBy(cluster_col).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in features),
        (F.count("*") * variance).alias("cluster_inertia"),
    )
    return clusters.withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())
    )


def _squared_distances(features: Sequence[str], centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [
            F.col(name).cast("double") - float(x)
            for name, x in zip(features, centre, strict=True)
        ]
        return sum((diff * diff for diff in diffs), F.lit(0.0))

    return F.array(*map(squared_distance, centres))


def _argsort_centres(centres: np.ndarray) -> np.ndarray:
    return np.lexsort(centres.T[::-1])


def _choose_initial_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, n_init: int, seed: int
) -> list[np.ndarray]:
    """Return up to ``n_init`` distinct sets of k initial centres, each the best of several k-means++ seedings."""
    rng = np.random.default_rng([seed, k])
    initial_centres = []
    for _ in range(n_init):
        seedings = [
            _kmeans_plus_plus(candidates, weights, k, rng)
            for _ in range(SEEDINGS_PER_START)
        ]
        centres, _ = min(seedings, key=lambda seeding: seeding[1])
        initial_centres.append(centres[_argsort_centres(centres)])
    return list(np.unique(initial_centres, axis=0))


def _kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run greedy k-means++, then Lloyd's algorithm, on the weighted candidates; return the centres and their cost."""
    coords = np.ascontiguousarray(candidates.T)
    chosen = []
    sampling_weights = weights
    costs = np.full(len(candidates), np.inf)
    for _ in range(k):
        trials = rng.choice(
            len(candidates),
            TRIALS_PER_CENTRE if chosen else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_costs = np.minimum(
            costs, summed_differences(candidates[trials], coords, np.square)
        )
        best = (trial_costs @ weights).argmin()
        chosen.append(trials[best])
        costs = trial_costs[best]
        sampling_weights = trial_costs[best] * weights

    centres = candidates[chosen]
    for _ in range(MAX_ITERATIONS):
        clusters, costs = nearest_centres(coords, centres)
        member_weights = (clusters == np.arange(k)[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        means = np.divide(
            member_weights @ candidates, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres, float(costs @ weights)
