"""Test k-means against its invariants and a multi-restart reference, and silhouettes against all pairwise distances."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import create_df, line, write_tables
from tillroll.analyses.customers import customer_features
from tillroll.analyses.segments import (
    POINT_COLUMNS,
    DEFAULT_CENTRES,
    segmentation_report,
)
from tillroll.operators import distance_sums, silhouette, spreading
from tillroll.operators.kmeans import KMeans, cluster_summary
from tillroll.operators.lloyd import MAX_UNMERGED_PARTITIONS, run_lloyd
from tillroll.operators.silhouette import sampled_silhouette, silhouette_scores
from tillroll.queries import segments
from tillroll.session import materialize


@cache
def customer_points(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = sorted(collect_rows(run_sql(segments.STANDARDIZE_CUSTOMERS_SQL, data_dir)))
    return [row[0] for row in rows], np.array([row[1:] for row in rows]).reshape(-1, 3)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)


def reference_kmeans(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray, int]:
    centres = np.array(centres, float)
    previous_clusters = None
    n_iterations = 0
    while True:
        clusters = squared_distances(points, centres).argmin(axis=1)
        n_iterations = n_iterations + 1
        for cluster in set(clusters):
            centres[cluster] = points[clusters == cluster].mean(axis=0)
        if np.array_equal(clusters, previous_clusters):
            return clusters, centres, n_iterations
        previous_clusters = clusters


def best_reference_inertia(points: np.ndarray, k: int, restarts: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centres = [rng.choice(points)]
        while len(centres) < k:
            costs = squared_distances(points, centres).min(axis=1)
            centres.append(rng.choice(points, p=costs / costs.sum()))
        inertias.append(
            squared_distances(points, reference_kmeans(points, centres)[1])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def reference_silhouettes(points: np.ndarray, clusters: np.ndarray) -> list[tuple]:
    scores = []
    for point, cluster in zip(points, clusters):
        distances, in_cluster = (
            np.linalg.norm(points - point, axis=1),
            clusters == cluster,
        )
        intra = (
            distances[in_cluster].sum() / (in_cluster.sum() - 1)
            if in_cluster.sum() > 1
            else None
        )
        inter = min(
            (distances[clusters == c].mean() for c in set(clusters) - {cluster}),
            default=None,
        )
        score = (
            0.0
            if intra is None or not (intra or inter)
            else inter and (inter - intra) / max(intra, inter)
        )
        scores.append((int(cluster), intra, inter, None if inter is None else score))
    return scores


def make_1d_kmeans(spark, values: list[float]) -> KMeans:
    return KMeans(
        create_df(spark, list(enumerate(map(float, values))), "id bigint, x double"),
        ["x"],
        "id",
    )


@pytest.fixture(params=["larger", "odd"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_segments_are_converged_near_optimal_and_deterministic(spark, filled_dir):
    customer_ids, points = customer_points(filled_dir)
    rows = sorted(collect_rows(segments.kmeans_segments(spark, filled_dir)))
    clusters = np.array([row[-1] for row in rows])
    centres = [tuple(points[clusters == cluster].mean(axis=0)) for cluster in range(3)]
    sq_distances = squared_distances(points, centres)

    assert [row[0] for row in rows] == customer_ids
    assert centres == sorted(centres)
    assert np.array_equal(sq_distances.argmin(axis=1), clusters)
    assert sq_distances.min(axis=1).sum() <= 1.02 * best_reference_inertia(
        points, 3, restarts=50
    )
    assert_same_rows(segments.kmeans_segments(spark, filled_dir), rows)


def test_elbow_sizes_and_inertia_match_reported_centres(spark, filled_dir):
    _, points = customer_points(filled_dir)
    rows = sorted(collect_rows(segments.kmeans_elbow(spark, filled_dir)))
    assert [row[:2] for row in rows] == [
        (k, cluster) for k in range(2, 20) for cluster in range(k)
    ]
    for k in range(2, 20):
        sizes, centres, inertias = zip(
            *((row[2], row[3:6], row[6]) for row in rows if row[0] == k)
        )
        sq_distances = squared_distances(points, centres)
        assert list(centres) == sorted(centres)
        assert (
            min(sizes) > 0
            and list(sizes) == np.bincount(sq_distances.argmin(axis=1)).tolist()
        )
        assert inertias == pytest.approx([sq_distances.min(axis=1).sum()] * k)
        assert inertias[0] <= 1.25 * best_reference_inertia(points, k, restarts=10)


def test_report_metrics_match_reported_centres(spark, filled_dir):
    _, points = customer_points(filled_dir)
    report = sorted(collect_rows(segments.segmentation_report(spark, filled_dir)))
    sq_distances = squared_distances(points, [row[2:5] for row in report])
    clusters = sq_distances.argmin(axis=1)
    costs = sq_distances.min(axis=1)
    overall = (
        costs.sum(),
        np.mean([score for *_, score in reference_silhouettes(points, clusters)]),
    )
    masks = [clusters == cluster for cluster in range(3)]
    expected = [
        (i, m.sum(), *points[m].mean(axis=0), costs[m].sum(), *overall)
        for i, m in enumerate(masks)
    ]
    assert_same_rows(report, expected)


def test_kmeans_from_centres_matches_reference_lloyd(spark, data_dir):
    customer_ids, points = customer_points(data_dir)
    clusters, centres, n_iterations = reference_kmeans(points, DEFAULT_CENTRES)
    distances = np.linalg.norm(points - centres[clusters], axis=1)
    expected = [(*row, n_iterations) for row in zip(customer_ids, clusters, distances)]
    assert_same_rows(segments.kmeans_from_centres(spark, data_dir), expected)


def test_silhouettes_for_default_centres_match_reference(spark, data_dir):
    customer_ids, points = customer_points(data_dir)
    scores = reference_silhouettes(
        points, squared_distances(points, DEFAULT_CENTRES).argmin(axis=1)
    )
    expected = [
        (customer_id, *score) for customer_id, score in zip(customer_ids, scores)
    ]
    assert_same_rows(segments.silhouette_scores(spark, data_dir), expected)

    mean = np.mean([score for *_, score in scores]) if scores else None
    assert_same_rows(
        segments.silhouette_sampled(spark, data_dir),
        [(len(customer_ids), len(customer_ids), mean)],
    )


@pytest.mark.parametrize(
    "query",
    [segments.kmeans_segments, segments.kmeans_elbow, segments.segmentation_report],
)
def test_empty_input_returns_no_segments(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_two_well_separated_clusters(spark):
    clustered_df = make_1d_kmeans(spark, [5, 0, 4, 1]).segments(k=2)
    assert_same_rows(
        cluster_summary(clustered_df, ["x"]),
        [(0, 2, 0.5, 0.5, 1.0), (1, 2, 4.5, 0.5, 1.0)],
    )
    assert_same_rows(
        sampled_silhouette(clustered_df, ["x"], "id"), [(4, 0.746032)], rel=1e-6
    )


def test_fewer_distinct_points_than_clusters(spark):
    kmeans = make_1d_kmeans(spark, [0.1] * 2000 + [7])
    assert_same_rows(kmeans.segments().groupBy("cluster").count(), [(0, 2000), (1, 1)])
    assert_same_rows(kmeans.elbow(), [(2, 0, 2000, 0.1, 0.0), (2, 1, 1, 7.0, 0.0)])


def test_every_elbow_fit_converges(spark):
    values = np.random.default_rng(3).random(4000)
    curve = collect_rows(make_1d_kmeans(spark, values).elbow([4, 7]))
    for k in (4, 7):
        centres = [[centre] for n_clusters, _, _, centre, _ in curve if n_clusters == k]
        assert reference_kmeans(values[:, None], centres)[1] == pytest.approx(
            np.array(centres), abs=1e-12
        )


def test_refine_keeps_empty_cluster_centre_and_stops_at_max_rounds(spark):
    kmeans = make_1d_kmeans(spark, [0, 1, 2, 9])
    refined_df = kmeans.refine([[0], [2], [100]], max_rounds=1).drop("x")
    assert_same_rows(
        refined_df, [(0, 0, 0.5, 1), (1, 0, 0.5, 1), (2, 1, 3.5, 1), (3, 1, 3.5, 1)]
    )


def test_refill_reseeds_empty_cluster_from_farthest_point(spark):
    coordinates_df = make_1d_kmeans(spark, [0, 1, 2, 9]).points.select("x")
    (fit,) = run_lloyd(
        coordinates_df, [np.array([[0.0], [100.0]])], max_rounds=10, refill=True
    )
    assert (fit.centres.tolist(), fit.sizes.tolist(), fit.inertia) == (
        [[1], [9]],
        [3, 1],
        2,
    )


def test_segments_do_not_depend_on_partitioning(spark):
    kmeans = make_1d_kmeans(
        spark, np.random.default_rng(1).integers(0, 3, 600) * 50 + np.arange(600) % 7
    )
    repartitioned_kmeans = KMeans(
        materialize(kmeans.points.repartition(MAX_UNMERGED_PARTITIONS + 1)), ["x"], "id"
    )
    assert_same_rows(repartitioned_kmeans.segments(), kmeans.segments())


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([1, 1, 1, 1], [0, 0, 1, 1]),
        ([1, 2, 3], [4, 4, 4]),
        ([1, 2, 9], [0, 0, -1]),
        ([3], [0]),
    ],
    ids=["all on one point", "one cluster", "a lone member", "one row"],
)
def test_silhouette_edge_cases(spark, values, clusters):
    df = create_df(spark, list(zip(values, clusters)), "x bigint, cluster int")
    expected = reference_silhouettes(np.array(values)[:, None], np.array(clusters))
    assert_same_rows(
        silhouette_scores(df, ["x"]),
        [(x, *score) for x, score in zip(values, expected)],
    )


def test_tiled_and_sampled_silhouettes_match_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("tillroll.operators.silhouette.TILE_POINTS", 300)
    rng = np.random.default_rng(2)
    clusters = rng.integers(0, 4, 3600)
    points = rng.normal(size=(3600, 2)) + 2 * clusters[:, None]
    points[::3], clusters[::3] = points[0], clusters[0]
    rows = [
        (n, *point, cluster)
        for n, (point, cluster) in enumerate(zip(points.tolist(), clusters.tolist()))
    ]
    df = create_df(spark, rows, "id bigint, x double, y double, cluster int")
    expected = reference_silhouettes(points, clusters)

    assert_same_rows(
        silhouette_scores(df, ["x", "y"]).drop("x", "y"),
        [(n, *s) for n, s in enumerate(expected)],
    )
    estimate_df = sampled_silhouette(df, ["x", "y"], "id", sample_size=500)
    assert_same_rows(
        estimate_df, [(500, np.mean([score for *_, score in expected]))], absolute=0.05
    )


def generate_points(shape: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    sizes = rng.lognormal(size=n)
    counts = rng.geometric(0.4, n)
    return {
        "customers": np.stack(
            [sizes * counts * rng.lognormal(size=n) / 300, sizes, counts], axis=1
        ),
        "line": sizes[:, None] ** 4,
        "plane": rng.normal(size=(n, 2)),
        "ball": rng.normal(size=(n, 3)),
        "far from zero": 1e9 + rng.random((n, 2)),
        "repeated": rng.integers(0, 40, (n, 2)).astype(float),
    }[shape]


@pytest.mark.parametrize(
    "shape", ["customers", "line", "plane", "ball", "far from zero", "repeated"]
)
def test_proxy_point_distance_sums_match_brute_force(shape):
    points = generate_points(shape, 12000)
    weights = np.stack(
        [np.ones(12000), points[:, 0] > np.median(points[:, 0]), np.arange(12000) == 0],
        axis=1,
    )
    expected = np.sqrt(squared_distances(points[::40], points)) @ weights
    assert distance_sums.distance_sums(points, points, weights)[::40] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


@pytest.fixture
def n_distances(spark, monkeypatch):
    """Return an accumulator that counts the distances computed by silhouette tasks."""
    accumulator = spark.sparkContext.accumulator(0)

    def instrument(compare_tiles):
        def wrapper(query_points, points, compare, *args):
            def compare_and_count(*tiles):
                sqrt = np.sqrt
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(
                        np,
                        "sqrt",
                        lambda squares, out: accumulator.add(squares.size)
                        or sqrt(squares, out),
                    )
                    return compare(*tiles)

            return compare_tiles(query_points, points, compare_and_count, *args)

        return wrapper

    for name in ("compare_all", "compare_in_tiles"):
        monkeypatch.setattr(silhouette, name, instrument(getattr(silhouette, name)))
    return accumulator


def test_silhouette_distance_count_scales_near_linearly(spark, n_distances):
    distance_counts = []
    for n in (10000, 40000):
        n_distances.value = 0
        df = spark.range(n).selectExpr(
            "sqrt(id) AS x", "id % 3 * 50 AS y", "CAST(id % 2 AS int) AS cluster"
        )
        assert silhouette_scores(df, ["x", "y"]).count() == n
        distance_counts.append(n_distances.value)
    assert 0 < distance_counts[1] < 6 * distance_counts[0]


@pytest.mark.parametrize("n_features", [3, 4])
def test_silhouettes_match_reference_across_cells_and_dimensions(
    spark, monkeypatch, n_features
):
    monkeypatch.setattr(silhouette, "TILE_POINTS", 1200)
    monkeypatch.setattr(silhouette, "MAX_TILE_POINTS", 1500)
    points = generate_points("customers", 5000)[:, [0, 1, 2, 1][:n_features]]
    clusters = np.digitize(points[:, 1], [0.5, 2])
    features = ["a", "b", "c", "d"][:n_features]
    rows = [
        (n, cluster, *point)
        for n, (cluster, point) in enumerate(zip(clusters.tolist(), points.tolist()))
    ]
    df = create_df(
        spark,
        rows,
        ", ".join(["id bigint, cluster int", *(f"{name} double" for name in features)]),
    )
    expected = [
        (n, *score) for n, score in enumerate(reference_silhouettes(points, clusters))
    ]
    assert_same_rows(
        silhouette_scores(df, features).drop(*features),
        expected,
        rel=1e-12,
        absolute=1e-12,
    )


def test_segmentation_report_avoids_all_pairs_distances(spark, n_distances):
    n = 30000
    points_df = spark.range(n).selectExpr(
        "id", "CAST(id % 3 AS int)", "0D", "sqrt(id)", "id % 3 * 50"
    )
    report = segmentation_report(
        points_df.toDF("customer_id", "cluster", *POINT_COLUMNS)
    ).collect()
    assert [row.n_customers for row in report] == [n // 3] * 3
    assert 0 < n_distances.value < n * n / 20


@pytest.mark.parametrize(
    "query", [segments.segmentation_report, segments.standardize_customers]
)
def test_each_invoice_is_aggregated_in_one_partition(
    spark, tmp_path, as_if_large, monkeypatch, query
):
    invoice_partitions = []

    def spy_customer_features(df):
        invoice_partitions.extend(
            df.select("invoice_no", F.spark_partition_id().alias("task"))
            .distinct()
            .collect()
        )
        return customer_features(df)

    monkeypatch.setattr(
        "tillroll.analyses.customers.customer_features", spy_customer_features
    )
    monkeypatch.setattr(spreading, "SAMPLE_SHARE", 1.0)
    lines = [
        line(n, invoice_no=str(n % 100), customer_id=n % 4, quantity=n)
        for n in range(800)
    ]
    assert query(spark, write_tables(tmp_path, invoice_lines=lines)).count() > 0
    assert (
        len(invoice_partitions) == 100
        and len({row.task for row in invoice_partitions}) > 1
    )
