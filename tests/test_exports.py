"""Test the export jobs against a reference parser built on Python's csv module."""

import csv
import os
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HEADER, EDGE_CASE_EXPORTS, SAMPLE_EXPORT_CSV, create_df, line
from tillroll.analyses.cleaning import clean_transactions
from tillroll.plans import ingest
from tillroll.queries import exports
from tillroll.sources.clean_csv import read_clean_csv, write_clean_csv
from tillroll.sources.exports import read_csv_columns, read_transactions_csv
from tillroll.sources.landing import land_export_files
from tillroll.sources.results import ResultStore
from tillroll.sources.tables import read_table
from tillroll.streaming.exports import ExportLoader

HEADER_COLUMNS = HEADER.split(",")


def read_archived_files(data_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{data_dir}/export_files.parquet").sort_by("file_id").to_pylist()
    )


def parse_csv_file(content: bytes) -> tuple[list | None, list]:
    """The header and records of a file as lists of fields; a line with broken quoting has no fields."""
    rows = []
    for text in filter(None, re.split("\r?\n", content.decode("latin-1"))):
        try:
            fields = next(csv.reader([text.replace("\r", "␍")], strict=True))
        except csv.Error:
            fields = []
        rows.append(
            [
                None if f in ("", "NA", "N/A", "NULL", "NaN") else f.replace("␍", "\r")
                for f in fields
            ]
        )
    return (rows[0], rows[1:]) if rows else (None, [])


def parse_number(
    text: str | None, scale: int, low: int, high: int
) -> Decimal | int | None:
    if text is None:
        return None
    if (
        not re.fullmatch(r"[+-]?[\d.]+", text)
        or (Fraction(text) * 10**scale) % 1
        or not low <= Fraction(text) < high
    ):
        raise ValueError(text)
    return round(Decimal(text), scale) if scale else int(Fraction(text))


def accepted_records(content: bytes) -> list[tuple]:
    header, records = parse_csv_file(content)
    if header is None or any(header.count(name) != 1 for name in HEADER_COLUMNS):
        return []
    accepted = []
    for fields in records:
        try:
            record = dict(zip(header, fields, strict=True))
            record["UnitPrice"] = parse_number(record["UnitPrice"], 3, -(10**9), 10**9)
            for name in ("Quantity", "CustomerID"):
                record[name] = parse_number(record[name], 0, -(2**63), 2**63)
        except ValueError:
            continue
        accepted.append(tuple(record[name] for name in HEADER_COLUMNS))
    return accepted


def raw_lines(data_dir: str) -> list[tuple]:
    files = read_archived_files(data_dir)
    records = [
        (file["file_id"], *record)
        for file in files
        for record in accepted_records(file["csv_bytes"])
    ]
    return [(row_id, *record) for row_id, record in enumerate(records)]


@pytest.fixture
def odd_folder(tmp_path) -> str:
    export_dir = tmp_path / "sales desks"
    export_dir.mkdir()
    for file_id, text in EDGE_CASE_EXPORTS.items():
        (export_dir / f"{file_id}_trade fair 5%+.csv").write_bytes(
            text.encode("latin-1")
        )
    return str(export_dir)


def test_ingest_assigns_row_ids_to_accepted_records(spark, data_dir):
    assert_same_rows(exports.ingest_export_files(spark, data_dir), raw_lines(data_dir))


def test_clean_csv_contains_cleaned_records(spark, data_dir):
    raw_df = create_df(
        spark, [(row_id, *record) for row_id, _, *record in raw_lines(data_dir)]
    )
    assert_same_rows(
        exports.clean_export_files(spark, data_dir), clean_transactions(raw_df)
    )


def test_stream_assigns_record_numbers_per_file(spark, data_dir):
    expected = [
        (file["file_id"], record_no, *record)
        for file in read_archived_files(data_dir)
        for record_no, record in enumerate(accepted_records(file["csv_bytes"]))
    ]
    assert_same_rows(exports.stream_export_files(spark, data_dir), expected)


def test_descriptions_are_counted_in_every_file_that_has_the_column(spark, data_dir):
    expected = Counter()
    for file in read_archived_files(data_dir):
        header, records = parse_csv_file(file["csv_bytes"])
        if header and header.count("Description") == 1:
            expected.update(
                filter(
                    None,
                    (
                        dict(zip(header, fields)).get("Description")
                        for fields in records
                    ),
                )
            )
    assert_same_rows(
        exports.read_export_descriptions(spark, data_dir), expected.items()
    )


def test_audit_checks_every_file(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file in read_archived_files(data_dir):
        content = file["csv_bytes"]
        header, records = parse_csv_file(content)
        status = (
            "empty"
            if header is None
            else (
                "ok"
                if all(header.count(n) == 1 for n in HEADER_COLUMNS)
                else "bad_header"
            )
        )
        n_accepted = len(accepted_records(content))
        counts = (len(records), n_accepted, len(records) - n_accepted)
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                status,
                *counts,
                first_id_by_content.get(content),
            )
        )
        first_id_by_content.setdefault(content, file["file_id"])
    assert_same_rows(exports.export_file_audit(spark, data_dir), expected)


def test_landed_files_are_byte_identical(spark, odd_dir, tmp_path):
    land_export_files(read_table(spark, odd_dir, "export_files"), str(tmp_path))
    landed_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert landed_files == {
        f"{file_id}.csv": text.encode("latin-1")
        for file_id, text in EDGE_CASE_EXPORTS.items()
    }


def test_relative_landing_path_resolves_to_spark_read_path(
    spark, tmp_path, monkeypatch
):
    rel_path = os.path.relpath(tmp_path / "landing")
    (tmp_path / "a/b/c/d").mkdir(parents=True)
    monkeypatch.chdir(tmp_path / "a/b/c/d")
    land_export_files(
        create_df(
            spark,
            [(1, SAMPLE_EXPORT_CSV.encode("latin-1"))],
            "file_id bigint, csv_bytes binary",
        ),
        rel_path,
    )
    assert read_transactions_csv(spark, rel_path).count() == 13


def test_only_a_leading_quote_opens_a_quoted_field(spark, tmp_path):
    valid_fields = {
        '7" TRAY': '7" TRAY',
        '7"" TRAY': '7"" TRAY',
        ' "x"': ' "x"',
        '"7"", x"': '7", x',
    }
    records = "".join(
        f"1,A,{field},1,,1,1,France\n"
        for field in [*valid_fields, '"7" TRAY"', '"open']
    )
    (tmp_path / "1.csv").write_text(f"{HEADER}\n{records}")
    loaded_df = read_transactions_csv(spark, str(tmp_path))
    assert_same_rows(
        loaded_df.select("row_id", "description"), enumerate(valid_fields.values())
    )


def test_quarantine_records_reason_for_every_rejection(spark, odd_folder, tmp_path):
    for _ in range(2):
        ingest.clean_exports(spark, odd_folder, str(tmp_path / "out"))
    store = ResultStore(spark, str(tmp_path / "out"))

    rejected_files = {
        row.file_id: row for row in store.read(ingest.REFUSED_FILES).collect()
    }
    assert sorted(rejected_files) == [2, 3, 11, 12, 13, 14]
    assert tuple(rejected_files[2]) == ("2_trade fair 5%+.csv", 2, "empty file")
    assert rejected_files[12].reason == "header must have exactly one Description"
    assert Counter(
        row.reason for row in store.read(ingest.REJECTED_RECORDS).collect()
    ) == {
        "refused file": 5,
        "wrong number of fields": 3,
        "broken quoting": 2,
        "invalid Quantity": 5,
        "invalid UnitPrice": 3,
        "invalid CustomerID": 1,
    }
    assert [
        row.invoice_date for row in store.read(ingest.UNREADABLE_DATES).collect()
    ] == ["soon"]


def test_reports_files_missing_requested_column(spark, odd_folder):
    _, rejected_files_df = read_csv_columns(spark, odd_folder, ["Description"])
    assert sorted(row.file_id for row in rejected_files_df.collect()) == [2, 3, 12, 13]


def test_rejects_partitioned_subdirectories(spark, tmp_path):
    (tmp_path / "desk=1").mkdir()
    (tmp_path / "desk=1" / "a.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="subfolders"):
        read_transactions_csv(spark, str(tmp_path))


@pytest.mark.parametrize("headers_fit_a_broadcast", [True, False])
def test_preserves_record_order_across_input_splits(
    spark, tmp_path, configure, request, headers_fit_a_broadcast
):
    if not headers_fit_a_broadcast:
        request.getfixturevalue("as_if_large")
    configure("spark.sql.files.maxPartitionBytes", "4000")
    for name, start in [("b.csv", 1200), ("a.csv", 800), ("10.csv", 400), ("9.csv", 0)]:
        records = "".join(
            f"{n},A,CAFÉ,1,,1,1,France\r\n" for n in range(start, start + 400)
        )
        (tmp_path / name).write_bytes(
            ("\n" * 4500 + f"{HEADER}\r\n{records}").encode("latin-1")
        )
    lines_df = read_transactions_csv(spark, str(tmp_path)).select(
        "row_id", "invoice_no", "description"
    )
    assert_same_rows(lines_df, [(n, str(n), "CAFÉ") for n in range(1600)])


def test_clean_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'say "7"',
        '""',
        "a,b",
        "é木",
        "\\",
        "\\N",
        "NULL",
        "#x",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\t",
    ]
    texts += ['a\0"b', "\0\0", '\\"']
    rows = [
        line(n, stock_code=text, country=text, unit_price=Decimal("0.001"))
        for n, text in enumerate(texts)
    ]
    rows += [
        line(20, invoice_date=None, quantity=None, unit_price=None),
        line(21, invoice_date="3/27/11 1:30"),
    ]
    clean_df = clean_transactions(create_df(spark, rows))
    assert_same_rows(
        read_clean_csv(spark, write_clean_csv(clean_df, str(tmp_path / "csv"))),
        clean_df,
    )


def test_loader_ingests_each_file_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for new_files in [
        {"8.csv": SAMPLE_EXPORT_CSV, "9.csv": ""},
        {},
        {"1.csv": SAMPLE_EXPORT_CSV, "2.csv": "a,b\n1,2"},
    ]:
        for name, text in new_files.items():
            (landing_dir / name).write_bytes(text.encode("latin-1"))
        loader = ExportLoader(spark, output_dir)
        loader.catch_up(str(landing_dir))
    assert_same_rows(loader.read().groupBy("file_id").count(), [(1, 13), (8, 13)])
    assert sorted(row.file_id for row in loader.refused_files.read().collect()) == [
        2,
        9,
    ]
    assert collect_rows(loader.rejected_records.read().select("line", "reason")) == [
        ("1,2", "refused file")
    ]


def test_running_loader_quarantines_each_rejected_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    loader = ExportLoader(spark, str(tmp_path / "output"))
    landing_dir.mkdir()
    stream = loader.start(str(landing_dir), every="200 milliseconds")
    try:
        for name, text in [("1.csv", ""), ("2.csv", f"{HEADER},Country\n")]:
            (landing_dir / ".hidden").write_text(text)
            (landing_dir / ".hidden").rename(landing_dir / name)
            stream.processAllAvailable()
    finally:
        stream.stop()
    rejected_files_df = loader.refused_files.read().select("file_id", "reason")
    assert_same_rows(
        rejected_files_df,
        [(1, "empty file"), (2, "header must have exactly one Country")],
    )
