"""Tests for sequence packing against a naive best-fit-decreasing reference implementation."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    checksum,
    documents,
    id_bytes,
    edge_case_rows,
    reference_token_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillroll.llm import queries
from tillroll.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def assert_best_fit(placements: list[tuple], capacity: int) -> None:
    """Assert that (sequence, offset, length) rows are contiguous and match the reference fill levels."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills.values()) == reference_best_fit(
        [length for *_, length in placements], capacity
    )


def reference_pieces(rows: list[tuple], capacity: int, digest_fn) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = reference_token_ids(text) + [1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), digest_fn(piece)))
    return pieces


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in plan_best_fit(histogram, 40)
        for sequence_index in range(run.n_sequences)
        for slot in range(run.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert_best_fit(placements, 40)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(
            list(
                plan_best_fit(
                    {length: 10**12 // length for length in range(1, 4097)}, 4096
                )
            )
        )
        < 5 * 4096
    )


def test_packed_pieces_query_matches_reference(spark, sample_dir):
    packed = collect_rows(queries.packed_pieces(spark, sample_dir))
    expected = reference_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096, checksum
    )
    assert_same_rows([row[:5] for row in packed], expected)
    assert_best_fit(
        [
            (sequence_id, offset, length)
            for *_, length, _, sequence_id, offset in packed
        ],
        4096,
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, as_if_large):
    packed = pack_pieces(
        tokenize_and_split(
            documents(spark, edge_case_rows(), "piece", "length", "tokens"), 200
        ),
        200,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "tokens"))
    )
    recovered = [
        (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, length, _, sequence_id, offset in collect_rows(packed)
    ]
    assert Counter(recovered) == Counter(
        reference_pieces(edge_case_rows(), 200, id_bytes)
    )


def test_packing_handles_skewed_lengths_and_conflicting_columns(spark, as_if_large):
    rows = [(i // 2, 0, 3 if i % 3 else i % 10 + 1) for i in range(900)]
    pieces = with_conflicting_columns(
        create_df(spark, rows, "doc_id int, piece int, length int"),
        "offset",
        "ordinal",
        "row",
    )
    packed = pack_pieces(pieces, 10)
    assert packed.columns == [
        "doc_id",
        "piece",
        "length",
        "ordinal",
        "row",
        "sequence_id",
        "offset",
    ]
    assert_best_fit(collect_rows(packed.select("sequence_id", "offset", "length")), 10)
    with pytest.raises(ValueError, match="no length from 1 to 9"):
        pack_pieces(pieces, 9)


def test_empty_corpus_produces_no_sequences(spark):
    assert queries.build_packing_manifest(documents(spark, [])).count() == 0
