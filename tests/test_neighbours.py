"""Test nearest-neighbour search and classification against a brute-force NumPy reference."""

import hashlib
import math
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_df, write_tables
from tillroll.operators import neighbours
from tillroll.operators.cells import Cells
from tillroll.operators.neighbours import FeatureSpace, NeighbourSearch
from tillroll.queries.feed import STREAM_CLEAN_FEED_SQL

POINTS_SCHEMA = "row_id bigint, x array<double>, label int"


def brute_force_neighbours(
    train: list[tuple], test: list[tuple], k: int = 14
) -> dict[int, list[tuple]]:
    """Given (key, vector, label) rows, map each test key to its k nearest (key, label, distance), nearest first."""
    if not train:
        return {}
    keys, vectors, labels = zip(*sorted(train))
    matrix = np.array(vectors, float)
    neighbours_by_key = {}
    for key, vector, _ in test:
        distances = np.abs(matrix - vector).sum(axis=1).round(9)
        neighbours_by_key[key] = [
            (keys[i], labels[i], distances[i])
            for i in np.argsort(distances, kind="stable")[:k]
        ]
    return neighbours_by_key


def neighbours_to_rows(neighbours_by_key: dict) -> list[tuple]:
    return [
        (key, rank, *row)
        for key, nearest in neighbours_by_key.items()
        for rank, row in enumerate(nearest, 1)
    ]


def majority_vote(labels) -> tuple:
    return min(
        Counter(labels).items(),
        key=lambda label_count: (-label_count[1], label_count[0]),
    )


def classify(test: list[tuple], nearest: dict, k: int = 14) -> list[tuple]:
    return [
        (key, label, *majority_vote(row[1] for row in nearest[key][:k]))
        for key, _, label in test
        if nearest
    ]


def generate_points(kind: str, n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    vectors = {
        "lattice": lambda: rng.integers(0, 12, (n, 3)) * 0.1,
        "heavy tails": lambda: rng.standard_cauchy((n, 2)),
        "dense": lambda: rng.normal(size=(n, 24)),
        "islands": lambda: rng.integers(0, 2, (n, 6)) * 50 + rng.integers(0, 3, (n, 6)),
    }[kind]().astype(float)
    vectors[::3] = vectors[0]
    return [
        (int(key), vector.tolist(), int(key % 4))
        for key, vector in zip(rng.permutation(n), vectors)
    ]


@pytest.mark.parametrize("kind", ["lattice", "heavy tails", "dense", "islands"])
def test_search_over_many_cells_is_exact(spark, kind, as_if_large):
    train = generate_points(kind, 1500, 1)
    test = generate_points(kind, 300, 2)
    search = NeighbourSearch(FeatureSpace.of_array("x"), tile_points=64)
    actual = search.neighbours(
        create_df(spark, train, POINTS_SCHEMA), create_df(spark, test, POINTS_SCHEMA)
    )
    assert_same_rows(actual, neighbours_to_rows(brute_force_neighbours(train, test)))


def test_search_is_exact_when_cells_exceed_tile_size_and_have_fewer_than_k_points(
    spark,
):
    train = generate_points("heavy tails", 300, 3)
    test = generate_points("heavy tails", 45, 4)
    search = NeighbourSearch(FeatureSpace.of_array("x"), k=25, tile_points=16)
    input_dfs = create_df(spark, train, POINTS_SCHEMA), create_df(
        spark, test, POINTS_SCHEMA
    )
    assert_same_rows(
        search.neighbours(*input_dfs),
        neighbours_to_rows(brute_force_neighbours(train, test, 25)),
    )
    assert replace(search, min_recall=0.0).neighbours(*input_dfs).count() == 45 * 25


def test_distance_computations_scale_linearly_with_multilevel_cells(spark, monkeypatch):
    n_distances = spark.sparkContext.accumulator(0)
    original_nearest = neighbours._nearest
    fitted = []

    def spy_nearest(queries, radius, points, k):
        n_distances.add(len(queries) * len(points))
        return original_nearest(queries, radius, points, k)

    def spy_fit(*args):
        fitted.append(Cells.fit(*args))
        return fitted[-1]

    monkeypatch.setattr(neighbours, "_nearest", spy_nearest)
    monkeypatch.setattr(neighbours, "Cells", SimpleNamespace(fit=spy_fit))
    search = NeighbourSearch(
        FeatureSpace.of_array("x"), k=3, tile_points=256, max_branches=4
    )
    distance_counts = []
    for n_points in (2000, 8000):
        rows = [
            (key, vector, 0)
            for key, vector in enumerate(
                np.random.default_rng(7).random((n_points, 2)).tolist()
            )
        ]
        train = rows[n_points // 10 :]
        test = rows[: n_points // 10]
        count_before = n_distances.value
        actual = search.neighbours(
            create_df(spark, train, POINTS_SCHEMA),
            create_df(spark, test, POINTS_SCHEMA),
        )
        distance_counts.append(n_distances.value - count_before)
        assert_same_rows(
            actual, neighbours_to_rows(brute_force_neighbours(train, test, 3))
        )

    assert len(fitted[-1].top.cells) < 10 and len(fitted[-1].levels) >= 2
    assert (
        max(
            size
            for _, size in fitted[-1]
            .rows.dropna(subset="members")
            .groupBy("cell")
            .count()
            .collect()
        )
        <= 256
    )
    assert 0 < distance_counts[1] < 8 * distance_counts[0] and distance_counts[
        1
    ] < 400 * len(test)


def test_search_covers_all_tiles_of_unsplittable_cell(spark):
    train = [(key, [float(key % 2), float(key)], 0) for key in range(200)]
    test = [(900, [0.2, 0.0], 0), (901, [5.0, 0.0], 0)]
    search = NeighbourSearch(
        FeatureSpace(["x"], F.slice("x", 1, 1)), k=5, tile_points=32
    )
    projected = (
        [(key, vector[:1], label) for key, vector, label in split]
        for split in (train, test)
    )
    actual = search.neighbours(
        create_df(spark, train, POINTS_SCHEMA), create_df(spark, test, POINTS_SCHEMA)
    )
    assert_same_rows(actual, neighbours_to_rows(brute_force_neighbours(*projected, 5)))


@pytest.mark.parametrize("kind", ["heavy tails", "dense"])
def test_approximate_search_meets_min_recall(spark, kind):
    train = generate_points(kind, 3000, 5)
    test = generate_points(kind, 400, 6)
    search = NeighbourSearch(
        FeatureSpace.of_array("x"), min_recall=0.9, tile_points=512
    )
    actual = collect_rows(
        search.neighbours(
            create_df(spark, train, POINTS_SCHEMA),
            create_df(spark, test, POINTS_SCHEMA),
        )
    )
    exact = brute_force_neighbours(train, test)
    train_vectors, test_vectors = (
        {key: np.array(vector) for key, vector, _ in split} for split in (train, test)
    )

    assert (
        len({(key, neighbour_key) for key, _, neighbour_key, _, _ in actual})
        == len(actual)
        == 400 * 14
    )
    for key, _, neighbour_key, _, distance in actual:
        assert distance == pytest.approx(
            np.abs(test_vectors[key] - train_vectors[neighbour_key]).sum(), abs=1e-9
        )
    assert (
        np.mean([distance <= exact[key][-1][2] for key, *_, distance in actual]) >= 0.9
    )


def test_numeric_columns_and_fewer_training_rows_than_k(spark):
    schema = "row_id bigint, a int, b decimal(5,1), label string"
    train = spark.sql("VALUES (1, 0, 0.5, 'x'), (2, 3, 0.0, 'y')").toDF(
        "row_id", "a", "b", "label"
    )
    test = create_df(spark, [], schema).union(spark.sql("VALUES (9, 2, 0.0, 'z')"))
    actual = NeighbourSearch(FeatureSpace.of_numbers("a", "b")).neighbours(train, test)
    assert_same_rows(actual, [(9, 1, 2, "y", 1.0), (9, 2, 1, "x", 2.5)])
