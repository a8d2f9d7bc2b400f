"""Test decontamination against a brute-force sliding-window search."""

import random

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], matching: MatchConfig
) -> list[tuple]:
    windows = []
    for item_id, text in items:
        words = plain_words(text)
        window_size = min(len(words), matching.window_words)
        windows += [
            (item_id, words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
            if words
        ]

    def is_match(window: list[str], words: list[str]) -> bool:
        if matching.min_percent == 100:
            return window == words
        width = min(len(window), matching.shingle_words)
        shingle_matches = [
            window[start : start + width] == words[start : start + width]
            for start in range(len(window) - width + 1)
        ]
        return 100 * sum(shingle_matches) >= matching.min_percent * len(shingle_matches)

    expected = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = plain_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return expected


def assert_matches_brute_force(
    spark, rows: list[tuple], items: list[tuple], matching: MatchConfig = MatchConfig()
) -> None:
    docs = documents(spark, rows, "row", "digest", "n_words", "posting", "spans")
    benchmark = with_conflicting_columns(
        create_df(spark, items, BENCHMARK_SCHEMA), "phrase", "words", "doc_id"
    )
    actual = [
        (
            doc_id,
            n_words,
            n_matched,
            [
                position
                for span in spans
                for position in range(span["start"], span["end"])
            ],
            item_ids,
        )
        for doc_id, _, n_words, n_matched, spans, item_ids in collect_rows(
            find_contamination(docs, benchmark, matching)
        )
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items, matching))


def test_query_matches_sql(spark, larger_dir):
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, larger_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, larger_dir), expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(8, 2, 70)], ids=str)
def test_overlapping_matches_with_two_word_vocabulary(spark, matching):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(4, 22))) for _ in range(220)]
    assert_matches_brute_force(
        spark, list(enumerate(texts[20:])), list(enumerate(texts[:20])), matching
    )


def test_edge_cases_with_saturated_filter_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", 1)
    suffix = " ".join(generate_text("long", 30_000).split()[-11:])
    item_words = generate_text("item", 12).split()
    items = [
        (1, suffix.upper()),
        (1, "TWO, words!"),
        (None, "x"),
        (2, None),
        (3, "?!"),
        (10, "木の盆。"),
    ]
    items.append((4, " ".join(item_words)))
    partial_copies = [
        (300, " ".join(item_words[:9])),
        (301, " ".join(item_words[9:])),
        (302, "-".join(item_words[1:11])),
    ]
    assert_matches_brute_force(
        spark,
        edge_case_rows() + partial_copies,
        [*items, items[-1], (5, " ".join(item_words[:11]))],
    )


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark,
        [(1, "a leaked answer"), (1, "clean"), (None, "leaked"), (None, None)],
        "digest",
        "row",
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, "Leaked")], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        clean_df, [(1, "clean", "clash", "clash"), (None, None, "clash", "clash")]
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
