"""Test the Jaccard similarity join against a brute-force comparison of all pairs of sets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import (
    documents,
    reference_components,
    min_non_null_id,
    edge_case_rows,
    generate_text,
)
from tests.made_up import create_df
from tillroll.llm import jaccard_join, queries, shingle_sets
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    fragment_overlaps,
    group_near_duplicates,
    find_similar_pairs,
)
from tillroll.llm.shingle_sets import SimilarityConfig

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_sizes_and_overlaps(
    rows: list[tuple], similarity: SimilarityConfig
) -> tuple[list[int], dict[tuple[int, int], int]]:
    """Return each row's shingle count and each similar pair's overlap, using bitsets with one bit per shingle."""
    width = similarity.shingle_words
    shingle_to_bit = {}
    bitsets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        bitsets.append(
            sum(
                1 << shingle_to_bit.setdefault(shingle, len(shingle_to_bit))
                for shingle in shingles
            )
        )
    sizes = [bitset.bit_count() for bitset in bitsets]
    min_percent = similarity.min_percent
    return sizes, {
        (i, j): overlap
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := (bitsets[i] & bitsets[j]).bit_count())
        and 100 * overlap >= min_percent * (sizes[i] + sizes[j] - overlap)
    }


def brute_force_groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    sizes, edges = brute_force_sizes_and_overlaps(rows, similarity)
    components = reference_components(len(rows), edges)
    return [
        (doc_id, size, min_non_null_id(rows[i][0] for i in component))
        for (doc_id, _), size, component in zip(rows, sizes, components)
    ]


def generate_near_duplicates(seed: int, n_rows: int) -> list[tuple]:
    """Repeatedly copy texts and replace, delete or insert a few words, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, i), rng.choice([4, 25, 60, 150])).split()
        for i in range(12)
    ]
    while len(texts) < n_rows:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            start = rng.randint(0, len(words))
            words[start : start + rng.choice([0, 1, 6])] = rng.choice(texts)[
                : rng.choice([0, 1, 5])
            ]
        texts.append(words)
    return list(zip(rng.sample(range(-50, 5000), n_rows), map(" ".join, texts)))


def test_query_matches_sql(spark, larger_dir):
    assert_same_rows(
        queries.jaccard_components(spark, larger_dir),
        run_sql(queries.JACCARD_COMPONENTS_SQL, larger_dir),
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(*pair) for pair in [(3, 90), (5, 80), (1, 60), (2, 100)]],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.min_percent, 700)
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), similarity).select(*COLUMNS),
        brute_force_groups(rows, similarity),
    )


def test_pairs_are_unique_and_degrees_include_duplicates(spark, as_if_large):
    rows = [*generate_near_duplicates(7, 400), *edge_case_rows()]
    similarity = SimilarityConfig(2, 60)
    sizes, edges = brute_force_sizes_and_overlaps(rows, similarity)
    actual = find_similar_pairs(
        documents(spark, rows, "digest", "node", "one", "n_copies", "n_links"),
        similarity,
    )

    degrees = Counter(node for edge in edges for node in edge)
    assert_same_rows(
        actual.members.drop("digest"),
        [(doc_id, degrees[node]) for node, (doc_id, _) in enumerate(rows)],
    )

    min_id_by_text = {
        text: min_non_null_id(doc_id for doc_id, doc_text in rows if doc_text == text)
        for _, text in rows
    }
    metrics_by_text_pair = {
        frozenset((rows[i][1], rows[j][1])): (
            overlap,
            overlap / (sizes[i] + sizes[j] - overlap),
        )
        for (i, j), overlap in edges.items()
        if rows[i][1] != rows[j][1]
    }
    expected = [
        (
            *sorted(
                map(min_id_by_text.get, texts),
                key=lambda doc_id: (doc_id is not None, doc_id or 0),
            ),
            *metrics,
        )
        for texts, metrics in metrics_by_text_pair.items()
    ]
    assert len(rows) < len(expected) < len(edges)
    assert_same_rows(
        actual.pairs.select("doc_id", "other_id", "overlap", "jaccard"), expected
    )


def test_edge_case_rows_without_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 20_000)
    words = generate_text("edge", 12).split()
    boundary_rows = [
        (300, " ".join(words)),
        (301, " ".join(words[:-1])),
        (302, " ".join(words[:-2])),
    ]
    rows = [
        *edge_case_rows(),
        *boundary_rows,
        (303, None),
        (304, "TWO\twords"),
        *[(400 - n, "x") for n in range(50)],
    ]
    rows += [(500, "y"), (None, "z")] * 30
    docs = documents(
        spark, rows, "digest", "block", "node", "component_id", "n_shingles", "surplus"
    )
    expected = brute_force_groups(rows, SimilarityConfig(3, 90))
    assert {(301, 9, 300), (302, 8, 302), (303, 0, 303)} <= set(expected)
    assert_same_rows(
        group_near_duplicates(docs, SimilarityConfig(3, 90)).select(*COLUMNS), expected
    )


def test_large_near_duplicate_clusters_generate_few_candidate_pairs(spark, monkeypatch):
    rng, template, rows = random.Random(0), generate_text("template", 80), []
    for n_changed in (1, 3):
        for _ in range(600):
            words = generate_text(n_changed, 150).split()
            for position in rng.sample(range(150), n_changed):
                words[position] = f"own{len(rows)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, f"{generate_text(i, 12)} {template}") for i in range(600)]

    pair_counts = []

    def fragment_overlaps_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return fragment_overlaps(pairs, *args)

    monkeypatch.setattr(jaccard_join, "fragment_overlaps", fragment_overlaps_spy)
    groups = group_near_duplicates(documents(spark, rows), SimilarityConfig(3, 90))
    assert_same_rows(
        groups.select(*COLUMNS), brute_force_groups(rows, SimilarityConfig(3, 90))
    )
    assert sum(pair_counts) < 4 * len(rows)


def test_total_overlap_is_independent_of_fragment_boundaries(spark):
    sets = create_df(
        spark,
        [(1, [1, 5, 9, 20]), (2, [5, 9, 10, 20]), (3, [2])],
        "node bigint, shared array<bigint>",
    )
    pairs = create_df(spark, [(2, 1), (3, 1)], "node bigint, parent bigint")
    for boundaries in ([], [5, 10, 15]):
        assert collect_rows(fragment_overlaps(pairs, sets, boundaries)) == [(2, 1, 3)]


def test_keeps_one_unchanged_row_per_group(spark):
    text = generate_text("kept", 60)
    other_text = generate_text("other", 60)
    rows = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (None, text),
        (8, other_text),
        (8, other_text + " more"),
    ]
    rows += [(1, ""), (2, None)]
    deduplicated = collect_rows(
        drop_near_duplicates(documents(spark, rows, "digest", "row", "kept")).orderBy(
            "doc_id"
        )
    )
    assert [row[0] for row in deduplicated] == [1, 2, 7, 8]
    assert deduplicated[1:3] == [
        (2, None, "clash", "clash", "clash"),
        (7, text, "clash", "clash", "clash"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert [table.count() for table in find_similar_pairs(documents(spark, []))] == [
        0,
        0,
    ]
