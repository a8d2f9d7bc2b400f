"""Tests for the staged analysis pipeline, its result store and the CLI."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import SAMPLE_EXPORT_CSV, create_df, line
from tillroll import cli
from tillroll.plans.analysis import STAGES, full_analysis
from tillroll.queries import calendar, cleaning, reports
from tillroll.schemas import MissingColumnsError
from tillroll.sources.folders import UNFINISHED
from tillroll.sources.results import (
    ResultStore,
    IncompleteResultError,
    write_result_tables,
)
from tillroll.sources.tables import read_table


def test_full_run_writes_all_results_and_rerun_overwrites_them(
    spark, sample_dir, tmp_path
):
    raw_df = read_table(spark, sample_dir, "invoice_lines")
    store = ResultStore(spark, str(tmp_path))
    first_run = collect_rows(full_analysis(spark, raw_df, store.folder))
    assert len(first_run) == 16 and {stage for stage, *_ in first_run} == set(STAGES)
    assert_same_rows(full_analysis(spark, raw_df, store.folder), first_run)

    assert all(store.read(name).count() == n_rows > 0 for _, name, n_rows in first_run)
    assert_same_rows(
        store.read("clean_transactions"),
        run_sql(cleaning.CLEAN_TRANSACTIONS_SQL, sample_dir),
    )
    assert_same_rows(
        store.read("daily_revenue"), run_sql(calendar.DAILY_REVENUE_SQL, sample_dir)
    )
    assert store.is_finished("top_customers") and store.is_finished(
        "quarantine/unreadable_dates"
    )
    for chart in ("timeline", "period_bars"):
        assert store.read(f"charts/{chart}").columns[-2:] == ["ci_low", "ci_high"]


def test_full_run_on_empty_input_writes_only_fixed_rows(spark, empty_dir):
    counts = {
        name: n_rows
        for _, name, n_rows in collect_rows(reports.full_analysis(spark, empty_dir))
    }
    assert len(counts) == 16
    assert {name: n_rows for name, n_rows in counts.items() if n_rows} == {
        "descriptive_report": 106,
        "chart_datasets": 1,
        "kruskal_report": 3,
        "linear_model_report": 1,
        "line_correlations": 36,
        "customer_correlations": 9,
        "forecast_report": 1,
    }


@pytest.mark.parametrize(
    "request_, error, message",
    [
        ({"stages": ["clean", "trends"]}, ValueError, "unknown stage"),
        ({"stages": []}, ValueError, "no stage"),
        ({"stages": ["clean"], "mode": "merge"}, ValueError, "unknown write mode"),
        ({}, MissingColumnsError, "description"),
        ({"stages": ["tests"]}, IncompleteResultError, "clean_transactions"),
    ],
)
def test_invalid_request_fails_before_writing_output(
    spark, tmp_path, request_, error, message
):
    with pytest.raises(error, match=message):
        full_analysis(
            spark,
            create_df(spark, [line(1)]).drop("description"),
            str(tmp_path),
            **request_,
        )
    assert not list(tmp_path.iterdir())


def test_stage_does_not_modify_other_stage_results(spark, tmp_path):
    full_analysis(spark, create_df(spark, [line(1)]), str(tmp_path), ["clean", "words"])
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.rglob("*")
        if path.name != UNFINISHED
    }
    full_analysis(spark, None, str(tmp_path), ["forecast"])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )


def test_failed_overwrite_preserves_previous_result(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="power cut"):
        store.write(
            "numbers", spark.range(9).filter(F.raise_error("power cut").isNull())
        )
    assert_same_rows(
        store.write("numbers", store.read("numbers").filter("id > 0")), [(1,), (2,)]
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_failed_append_marks_result_incomplete(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="power cut"):
        store.write(
            "numbers",
            spark.range(3).filter(F.raise_error("power cut").isNull()),
            "append",
        )

    with pytest.raises(IncompleteResultError):
        store.read("numbers")
    assert store.write("numbers", spark.range(5)).count() == 5


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    unrelated_file = tmp_path / "notes" / "letter.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="letter.txt"):
        ResultStore(spark, str(tmp_path)).write("notes", spark.range(1))
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_results_round_trip_in_every_format(spark, tmp_path, format):
    rows = [(1, ' a "b", é ', 0.5), (2, None, None)]
    tables = {"figures": create_df(spark, rows, "n bigint, text string, x double")}
    write_result_tables(tables, str(tmp_path), format, "append")
    assert_same_rows(
        write_result_tables(tables, str(tmp_path), format, "append")["figures"],
        rows * 2,
    )


def test_cli_builds_reports_from_single_csv(spark, tmp_path, capsys):
    (tmp_path / "shop.csv").write_bytes(SAMPLE_EXPORT_CSV.encode("latin-1"))
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "analyse",
            output_dir,
            "--exports",
            str(tmp_path / "shop.csv"),
            "--stages",
            "clean",
            "words",
        ]
    )
    cli.main(["analyse", output_dir, "--stages", "forecast", "--format", "csv"])
    assert "forecast_report" in capsys.readouterr().out
    cli.main(["--rows", "1", "show", output_dir, "word_cloud_weights"])
    assert "HEART" in capsys.readouterr().out
    assert ResultStore(spark, output_dir).read("clean_transactions").count() == 10
    assert ResultStore(spark, output_dir, "csv").read("forecast_holdout").count() == 8


def test_cli_runs_query_stream_and_merge_commands(spark, sample_dir, tmp_path, capsys):
    history_path, feed_path = (
        f"{sample_dir}/{table}.parquet" for table in ("invoice_lines", "invoice_feed")
    )
    spark.read.parquet(feed_path).write.parquet(str(tmp_path / "landing"))
    cli.main(["query", "top_customers", sample_dir, "--output", str(tmp_path)])
    cli.main(
        [
            "stream",
            "word-frequencies",
            str(tmp_path / "landing"),
            str(tmp_path / "words"),
        ]
    )
    cli.main(
        [
            "merge",
            "clean-lines",
            feed_path,
            str(tmp_path / "clean"),
            "--batch",
            "0",
            "--history",
            history_path,
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("total_spend", "word_key", "special_period")
    )
