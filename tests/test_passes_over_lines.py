"""Test that full-scan optimizations take effect without changing results. All invoice lines are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tests.made_up import create_df, line
from tillroll.analyses.classifiers import build_holdout_problem
from tillroll.analyses.cleaning import clean_transactions
from tillroll.analyses.profile import describe_numeric
from tillroll.operators import spreading
from tillroll.operators.correlation import correlation_matrix
from tillroll.plans.ingest import store_clean_table
from tillroll.queries import inputs
from tillroll.sources.results import ResultStore


def test_store_clean_table_writes_each_invoice_to_one_file(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(spreading, "SAMPLE_SHARE", 1.0)
    raw = create_df(
        spark, [line(n, invoice_no=str(n % 100), quantity=n % 800) for n in range(1000)]
    )
    clean = store_clean_table(raw, ResultStore(spark, str(tmp_path)))
    invoice_files = (
        clean.select("invoice_no", F.input_file_name().alias("file"))
        .distinct()
        .collect()
    )
    assert len(invoice_files) == 100 and len({row.file for row in invoice_files}) > 1
    assert_same_rows(clean.select("row_id"), [(n,) for n in range(800)])


def test_partitioning_by_invoice_preserves_schema_and_rows(spark, data_dir):
    raw = inputs.read_raw_lines(spark, data_dir)
    partitioned = clean_transactions(raw, by_invoice=True)
    baseline = clean_transactions(raw)
    assert partitioned.schema == baseline.schema
    assert_same_rows(partitioned, baseline)


@pytest.mark.parametrize("invoice_no", ["7", None])
def test_skewed_invoice_is_split_across_partitions(
    spark, as_if_large, monkeypatch, invoice_no
):
    monkeypatch.setattr(spreading, "SAMPLE_SHARE", 1.0)
    raw = create_df(
        spark, [line(n, invoice_no=invoice_no, quantity=n % 800) for n in range(1000)]
    )
    partition_counts = (
        clean_transactions(raw, by_invoice=True).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts.collect()]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200


def test_train_test_split_supports_column_pruning(spark):
    problem = build_holdout_problem(
        clean_transactions(create_df(spark, [line(n) for n in range(10)]))
    )
    plan = get_physical_plan(problem.train.select("quantity"))
    assert "FileScan parquet" in plan and "weekday" not in plan
    assert (problem.train.count(), problem.test.count()) == (8, 2)


def test_describe_numeric_aggregates_duplicates_before_unpivot(
    spark, checkpointed_plans
):
    df = create_df(spark, [(1, 2)] * 3 + [(1, None), (6, 2)], "a bigint, b bigint")
    summary = describe_numeric(df, ["a", "b"]).select("column_name", "n", "mean", "p75")
    assert_same_rows(summary, [("a", 5, 2.0, 1.0), ("b", 4, 2.0, 2.0)])
    assert "HashAggregate" in checkpointed_plans[0].partition("Expand")[2]


def test_correlation_is_numerically_stable_across_batches_and_partitions(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    x = 1e9 + np.arange(200.0)
    y = x + np.random.default_rng(5).normal(scale=50, size=200)
    non_null = (np.arange(200) > 20) & (np.arange(200) % 3 > 0)
    df = create_df(
        spark,
        [(a, b if has_y else None) for a, b, has_y in zip(x, y, non_null)],
        "x double, y double",
    )
    matrix = correlation_matrix(df.coalesce(3), ["x", "y"])
    expected = [
        ("x", 200, 1.0),
        ("y", non_null.sum(), np.corrcoef(x[non_null], y[non_null])[0, 1]),
    ]
    assert_same_rows(matrix.filter("row_name = 'x'").drop("row_name"), expected)
    assert "covar_pop" not in get_physical_plan(matrix)


@pytest.mark.parametrize("odd", [float("nan"), float("inf")])
def test_correlation_is_null_for_non_finite_values(spark, odd):
    df = create_df(spark, [(1.0, 2.0), (2.0, odd), (3.0, 1.0)], "x double, y double")
    matrix = correlation_matrix(df, ["x", "y"]).filter("row_name = 'x'")
    assert_same_rows(matrix.drop("row_name"), [("x", 3, 1.0), ("y", 0, None)])
