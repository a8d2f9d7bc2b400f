"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    reference_components,
    min_non_null_id,
    read_table_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillroll.llm import embedding_dedup, queries, vector_cells
from tillroll.llm.embedding_dedup import group_similar_embeddings
from tillroll.llm.vector_cells import CellIndex, place_in_cells

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = [
        min_non_null_id(ids[list(component)])
        for component in reference_components(len(rows), np.argwhere(adjacency))
    ]
    return list(zip(ids, adjacency.sum(axis=1), component_ids, ids == component_ids))


def generate_similar_vectors(
    rng: np.random.Generator, vectors: np.ndarray, min_cosine: float, max_cosine: float
) -> np.ndarray:
    """Generate one vector per input vector, with cosine similarity between ``min_cosine`` and ``max_cosine``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    cosines = rng.uniform(min_cosine, max_cosine, (len(unit_vectors), 1))
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_embedding_rows(vectors: list[np.ndarray], n_labels: int = 1) -> list[tuple]:
    return [
        (7919 * n % 100_003, vector.tolist(), n % n_labels)
        for n, vector in enumerate(np.concatenate(vectors))
    ]


@pytest.fixture
def placements(monkeypatch) -> list:
    """Capture the cell assignments used by each similarity search."""
    assignments = []

    def place_in_cells_spy(*args):
        assignments.append(place_in_cells(*args))
        return assignments[-1]

    monkeypatch.setattr(embedding_dedup, "place_in_cells", place_in_cells_spy)
    return assignments


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir), brute_force_groups(rows)
    )


def test_counts_each_edge_once_across_cells_cores_tiles_and_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vector_cells, "ROWS_PER_CHUNK", 100)
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(150, 8))
    identical_vectors = np.ones((100, 8))
    similar_vectors = [
        generate_similar_vectors(rng, random_vectors, 0.9, 0.96),
        generate_similar_vectors(rng, identical_vectors, 0.95, 1),
    ]
    rows = make_embedding_rows(
        [
            random_vectors,
            *similar_vectors,
            identical_vectors,
            random_vectors[:20],
            3 * random_vectors[:10],
        ],
        n_labels=2,
    )
    index = CellIndex(cell_size=50, max_branches=3, border_reach=float("inf"))
    assert_same_rows(
        group_similar_embeddings(
            create_df(spark, rows, EMBEDDINGS_SCHEMA), index=index, tile_rows=40
        ),
        brute_force_groups(rows),
    )


def test_recall_just_above_threshold_with_two_level_index(spark, placements):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(2000, 64))
    rows = make_embedding_rows(
        [random_vectors, generate_similar_vectors(rng, random_vectors, 0.9301, 0.94)]
    )
    actual = collect_rows(
        group_similar_embeddings(
            create_df(spark, rows, EMBEDDINGS_SCHEMA),
            index=CellIndex(cell_size=100, max_branches=16),
        )
    )
    expected_degrees = {
        vec_id: n_links for vec_id, n_links, *_ in brute_force_groups(rows)
    }
    assert all(n_links <= expected_degrees[vec_id] for vec_id, n_links, *_ in actual)
    assert sum(row[1] for row in actual) >= 0.93 * sum(expected_degrees.values())

    cells = collect_rows(
        placements[0].select("cell", "n_residents", "n_outer").distinct()
    )
    assert all(
        cell.count("/") >= 2 and n_residents <= 100 for cell, n_residents, _ in cells
    )
    assert (
        sum(n_residents * n_outer for _, n_residents, n_outer in cells)
        < len(rows) ** 2 / 10
    )


def test_groups_dense_cluster_without_all_pairs_comparison(spark, placements):
    rng = np.random.default_rng(2)
    rows = make_embedding_rows(
        [
            generate_similar_vectors(rng, np.ones((3000, 32)), 0.99, 1),
            rng.normal(size=(600, 32)),
        ]
    )
    actual = collect_rows(
        group_similar_embeddings(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        .groupBy("n_links", "kept")
        .count()
    )
    assert sorted(actual) == [(0, True, 600), (2999, False, 2999), (2999, True, 1)]
    cells = collect_rows(
        placements[0].select("cell", "n_residents", "n_outer").distinct()
    )
    assert sum(n_residents * n_outer for _, n_residents, n_outer in cells) < 3000**2 / 4


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (40, [1.0, 1.0], None),
        (41, [1.0, 1.0], None),
        (42, [1.0, 1.0], 2),
        (43, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (5, [1.0, 1.0], 1),
        (5, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (6, [1e-300, 1.1e-300], 1),
    ]
    expected += [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        "cell",
        "vector",
        "digest",
        "node",
        "kept",
        "n_links",
    )
    assert_same_rows(group_similar_embeddings(vectors), expected)


def test_empty_input(spark):
    assert (
        group_similar_embeddings(create_df(spark, [], EMBEDDINGS_SCHEMA)).count() == 0
    )
