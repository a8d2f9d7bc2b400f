"""Test that duplicate detection keeps partition sizes bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df, line
from tillroll.analyses.cleaning import duplicate_lines
from tillroll.operators import spreading


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(spreading, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(spreading, "TASK_ROWS", 200)


@pytest.mark.parametrize("n_lines", [2000, 6000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_lines):
    raw_df = create_df(
        spark, [line(n, invoice_no=str(n // 2)) for n in range(n_lines)]
    ).coalesce(1)
    duplicates_df = duplicate_lines(raw_df)
    assert_same_rows(
        duplicates_df, [(n + 1, n, False, False) for n in range(0, n_lines, 2)]
    )
    assert (
        max(
            size
            for _, size in duplicates_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 150
    )


def test_reports_all_hot_key_duplicates_without_partition_skew(spark):
    hot_key_rows = [
        line(n, invoice_no=None, invoice_date=None, customer_id=n % 2)
        for n in range(10, 2000)
    ]
    invalid_date_rows = [
        line(n, invoice_no=number, invoice_date="soon")
        for n, number in enumerate([None, "7"])
    ]
    duplicate_pair = [
        line(n, invoice_no="7", invoice_date=None, unit_price=price)
        for n, price in ((5, None), (6, 1))
    ]
    duplicates_df = duplicate_lines(
        create_df(spark, hot_key_rows + invalid_date_rows + duplicate_pair).repartition(
            8
        )
    )
    assert_same_rows(
        duplicates_df,
        [(6, 5, True, False), *((n, 10, False, n % 2 == 1) for n in range(11, 2000))],
    )
    assert (
        max(
            size
            for _, size in duplicates_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )
