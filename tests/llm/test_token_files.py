"""Tests for token files: lossless round trips, Parquet layout and selective reads."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    checksum,
    documents,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    read_table_rows,
)
from tillroll.llm import queries
from tillroll.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)


def expected_stream(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids_per_doc = [reference_token_ids(text) + [1] for _, text in sorted_rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, starts, ids_per_doc)
    ]


def test_checksum_query_matches_reference_token_ids(spark, sample_dir):
    stream = expected_stream(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.token_file_checksums(spark, sample_dir),
        [(*row, checksum(ids)) for *row, ids in stream],
    )


def test_edge_case_rows_and_token_ranges_round_trip_across_shards(
    spark, tmp_path, as_if_large
):
    write_token_files(
        documents(spark, edge_case_rows(), "shard", "token_ids", "start"), str(tmp_path)
    )
    expected = expected_stream(edge_case_rows())
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
        == expected
    )
    assert len(list(tmp_path.glob("tokens/part-*"))) > 3

    stream = [token for *_, ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (7, 7),
        (150, 9000),
        (expected[3][1], expected[9][1]),
        (len(stream) - 3, 10**9),
    ]:
        range_rows = collect_rows(
            read_token_range(spark, str(tmp_path), start, stop).orderBy("start")
        )
        assert [token for *_, ids in range_rows for token in ids] == stream[start:stop]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_controls_encoding_row_groups_and_page_indexes(
    spark, tmp_path, encoding, stored_as
):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(150)]
    layout = TokenLayout(encoding, row_group_bytes=40_000, page_rows=4)
    write_token_files(documents(spark, rows), str(tmp_path), layout=layout)
    assert collect_rows(
        read_token_files(spark, str(tmp_path)).filter("doc_id = 77")
    ) == [expected_stream(rows)[77]]

    (metadata,) = map(pq.read_metadata, tmp_path.glob("tokens/part-*"))
    assert metadata.num_row_groups > 2
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        assert (
            stored_as in row_group.column(4).encodings
            and row_group.column(4).total_compressed_size < 60_000
        )
        assert "DELTA_BINARY_PACKED" in row_group.column(0).encodings
        assert (
            row_group.column(0).has_column_index
            and row_group.column(4).has_offset_index
        )


def test_metadata_read_pushes_down_filter_and_prunes_token_ids(spark, tmp_path, capsys):
    write_token_files(documents(spark, [(1, "a")]), str(tmp_path))
    read_token_files(spark, str(tmp_path)).filter("doc_id = 1").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,1)" in plan and "token_ids" not in plan


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == read_token_range(spark, str(tmp_path), 0, 5).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path))
