"""Test the streaming jobs under replays, failures and different micro-batch boundaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import create_df, line
from tillroll.analyses.cleaning import clean_transactions
from tillroll.operators import spreading
from tillroll.queries import feed
from tillroll.schemas import BIGINT, FEED_LINES, TEXT, schema_of
from tillroll.sources import batches
from tillroll.sources.batches import BatchTable, TotalsTable
from tillroll.sources.folders import Folder
from tillroll.sources.landing import split_into_deliveries, land_feed_rows
from tillroll.sources.tables import read_table
from tillroll.streaming.job import BatchOrderError
from tillroll.streaming.lines import CleanLines, CorrectedLines
from tillroll.streaming.totals import (
    CustomerFeatures,
    DailyRevenue,
    DaypartSales,
    InvoiceTotals,
    RevenueTrend,
)
from tillroll.streaming.words import WordFrequencies


def delivery(spark, *rows):
    return create_df(spark, list(rows), FEED_LINES)


def unplug_disk(*_):
    raise OSError("disk unplugged")


@pytest.mark.parametrize("n_deliveries", [1, 5])
def test_result_is_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path, n_deliveries
):
    job = DailyRevenue(spark, str(tmp_path))
    feed_df = read_table(spark, odd_dir, "invoice_feed")
    for batch_id, batch_df in enumerate(
        split_into_deliveries(feed_df, "row_id", n_deliveries)
    ):
        job.apply(batch_df, batch_id)
    assert job.lines.finished.latest() == n_deliveries - 1
    assert_same_rows(job.read(), run_sql(feed.STREAM_DAILY_REVENUE_SQL, odd_dir))


def test_replays_and_redeliveries_are_idempotent(spark, tmp_path):
    history_df = create_df(spark, [line(1), line(2, customer_id=2)])
    redelivered_row = line(0, invoice_no="2", unit_price=Decimal(99), customer_id=3)
    first_df = delivery(
        spark, redelivered_row, line(1, stock_code="B2"), line(2, invoice_date="soon")
    )
    second_df = delivery(
        spark, line(3, invoice_no="1", invoice_date=None), line(4, customer_id=4)
    )
    for batch_df, batch_id in [
        (first_df, 0),
        (first_df, 0),
        (second_df, 1),
        (first_df, 0),
        (second_df, 2),
    ]:
        job = CustomerFeatures(spark, str(tmp_path))
        job.load_history(history_df)
        job.apply(batch_df, batch_id)
    assert_same_rows(
        job.read().select("customer_id", "n_lines", "n_invoices", "status"),
        [(1, 3, 1, "updated"), (2, 1, 1, "unchanged"), (4, 1, 1, "inserted")],
    )
    assert collect_rows(job.unreadable.read().select("row_id", "invoice_date")) == [
        (2, "soon")
    ]


@pytest.mark.parametrize("n_moves", [0, 1, 2])
def test_partially_written_batch_is_invisible_until_replayed(
    spark, tmp_path, monkeypatch, n_moves
):
    df = create_df(spark, [(1, 10), (2, 20), (None, 30)], "part int, n int")
    moves = [Folder.move] * n_moves
    table = BatchTable(spark, str(tmp_path), df.schema, "part")
    table.append(0, df.filter("part = 1"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk unplugged"):
        patch.setattr(
            Folder, "move", lambda *args: (moves.pop() if moves else unplug_disk)(*args)
        )
        table.append(1, df)

    assert collect_rows(table.read()) == [(1, 10, 0)]
    table.append(1, df)
    assert_same_rows(table.read(), [(1, 10, 0), (1, 10, 1), (2, 20, 1), (None, 30, 1)])


@pytest.mark.parametrize("job_type", [InvoiceTotals, DailyRevenue, CustomerFeatures])
def test_batch_reads_only_affected_day_and_customer_partitions(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path))
    job.load_history(create_df(spark, [line(1)]))
    history_files = set(tmp_path.rglob("*.parquet"))
    job.apply(
        delivery(
            spark,
            *(line(n, invoice_date=f"3/{n}/11 9:05", customer_id=n) for n in (6, 8)),
        ),
        0,
    )

    # Corrupt the unaffected partitions for the duration of the batch, so that reading them fails.
    unaffected_files = set(tmp_path.rglob("*.parquet")) - history_files
    backups = {
        path: path.read_bytes()
        for path in unaffected_files
        if "epoch=" not in str(path)
    }
    assert len(backups) >= 2
    for path in backups:
        path.write_bytes(b"deliberately not Parquet")
    job.apply(
        delivery(
            spark, line(20, invoice_no="1"), line(21, invoice_no="1", stock_code="B2")
        ),
        1,
    )
    for path, content in backups.items():
        path.write_bytes(content)
    assert_same_rows(job.read().select("n_lines"), [(1,), (1,), (2,)])


def test_rejects_batch_split_that_changes_deduplication_result(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    land_feed_rows(
        delivery(spark, line(9, invoice_no="1", unit_price=Decimal(99))).coalesce(1),
        landing_dir,
    )
    land_feed_rows(delivery(spark, line(1)).coalesce(1), landing_dir)
    single_batch_job, multi_batch_job = (
        CleanLines(spark, str(tmp_path / name)) for name in ("whole", "cut")
    )
    single_batch_job.catch_up(landing_dir)
    assert collect_rows(single_batch_job.read().select("row_id")) == [(1,)]
    with pytest.raises(
        StreamingQueryException, match="row 1 should have won over the stored row 9"
    ):
        multi_batch_job.start(landing_dir, files_per_batch=1).awaitTermination()


def test_out_of_order_deliveries_update_table_and_change_log(spark, tmp_path):
    job = CorrectedLines(spark, str(tmp_path))
    deliveries = [
        [line(9, invoice_no="1"), line(4)],
        [line(5, invoice_no="1"), line(6, invoice_no="4")],
        [line(1)],
    ]
    for batch_id in (0, 1, 0, 2, 3):
        job.apply(delivery(spark, *deliveries[batch_id % 3]), batch_id)
    assert_same_rows(job.read().select("row_id"), [(1,), (4,)])
    assert_same_rows(
        job.change_log().select("delivery", "change", "row_id"),
        [
            (0, "added", 9),
            (0, "added", 4),
            (1, "added", 5),
            (1, "removed", 9),
            (2, "added", 1),
            (2, "removed", 5),
        ],
    )


def test_interrupted_merge_must_complete_before_next_batch(
    spark, tmp_path, monkeypatch
):
    first_df = delivery(spark, line(1))
    second_df = delivery(spark, line(2))
    failing_job = CustomerFeatures(spark, str(tmp_path))
    job = CustomerFeatures(spark, str(tmp_path))
    monkeypatch.setattr(failing_job.customers, "add", unplug_disk)
    with pytest.raises(OSError, match="disk unplugged"):
        failing_job.apply(first_df, 0)

    with pytest.raises(BatchOrderError, match="batch 0 was stopped midway"):
        job.apply(second_df, 1)
    job.apply(first_df, 0)
    job.apply(second_df, 1)
    assert collect_rows(job.read()) == [(1, 2, 5, 2.5, 2, "inserted")]


def test_rejects_out_of_order_batch(spark, tmp_path):
    job = CleanLines(spark, str(tmp_path))
    job.apply(delivery(spark, line(1)), 4)
    with pytest.raises(BatchOrderError, match="comes too late"):
        job.apply(delivery(spark, line(2)), 3)
    with pytest.raises(BatchOrderError, match="would use again"):
        job.start(str(tmp_path / "landing"))


def test_stream_is_exactly_once_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    land_feed_rows(delivery(spark, line(1)), landing_dir)
    DailyRevenue(spark, job_dir).catch_up(landing_dir)

    land_feed_rows(
        delivery(spark, line(2, invoice_no="1", stock_code="B2"), line(3)), landing_dir
    )
    failing_job = DailyRevenue(spark, job_dir)
    monkeypatch.setattr(failing_job.days, "add", unplug_disk)
    with pytest.raises(StreamingQueryException, match="disk unplugged"):
        failing_job.catch_up(landing_dir)

    land_feed_rows(delivery(spark, line(3), line(4)), landing_dir)
    job = DailyRevenue(spark, job_dir)
    job.catch_up(landing_dir)
    assert collect_rows(job.read()) == [(date(2011, 3, 7), 4, 10, 3)]


def test_running_stream_processes_each_delivery(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = CleanLines(spark, str(tmp_path / "job"))
    land_feed_rows(delivery(spark, line(1)), landing_dir)
    stream = job.start(landing_dir, every="200 milliseconds")
    try:
        stream.processAllAvailable()
        land_feed_rows(delivery(spark, line(2, invoice_no="1"), line(3)), landing_dir)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(job.read().select("row_id"), [(1,), (3,)])


def test_plural_merges_into_singular_from_later_batch(spark, tmp_path):
    job = WordFrequencies(spark, str(tmp_path))
    plural_row = line(1, description="Mugs Mugs")
    job.apply(delivery(spark, plural_row, plural_row), 0)
    assert collect_rows(job.read()) == [("mugs", "Mugs", 2)]
    job.apply(delivery(spark, plural_row, line(2, description="MUG")), 1)
    assert collect_rows(job.read()) == [("mug", "Mug", 3)]


def test_only_lines_over_one_day_late_are_routed_to_late_table(spark, tmp_path):
    deadline = datetime(2011, 3, 8, 12)
    job = DaypartSales(spark, str(tmp_path))
    job.load_history(create_df(spark, [line(9, quantity=-2)]))
    job.apply(
        delivery(
            spark,
            line(1, arrived_at=deadline),
            line(2, arrived_at=deadline.replace(microsecond=1)),
        ),
        0,
    )
    assert collect_rows(job.read()) == [
        (datetime(2011, 3, 7, 6), "France", "Morning", 2, Decimal("2.5"), -5, 1)
    ]
    assert collect_rows(job.late_lines.read().select("row_id")) == [(2,)]


def test_totals_table_writes_only_changed_keys_and_reads_latest_epoch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "EPOCH_BATCHES", 2)
    table = TotalsTable(spark, str(tmp_path), schema_of(key=TEXT), schema_of(n=BIGINT))
    for batch_id, keys in enumerate([["a", "b", None], ["a"], ["c"], [None, None]]):
        table.add(
            batch_id,
            create_df(spark, [(key, 1) for key in keys], "key string, n bigint"),
        )
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 1), (None, 3)])
    assert collect_rows(spark.read.parquet(str(tmp_path / "epoch=0" / "batch=1"))) == [
        ("a", 2)
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_load_history_shuffles_once_without_checkpointing(
    spark, tmp_path, checkpointed_plans, written_plans
):
    job = CleanLines(spark, str(tmp_path))
    job.load_history(
        create_df(spark, [line(1), line(2, invoice_no="1"), line(3, invoice_date=None)])
    )
    (plan,) = [plan for path, plan in written_plans.items() if "/lines/" in path]
    assert plan.count(" Exchange") == plan.count(" Sort ") == 1
    assert not checkpointed_plans
    assert_same_rows(job.read().select("row_id"), [(1,), (3,)])


@pytest.mark.parametrize("n_copies", [1, 3000])
def test_skewed_day_and_hot_key_are_partitioned_evenly(spark, monkeypatch, n_copies):
    monkeypatch.setattr(spreading, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(spreading, "TASK_ROWS", 200)
    dates = ["3/7/11 9:05"] * 7 + ["3/8/11 9:05", None, "soon"]
    rows = [
        line(n, invoice_no=str(n % 2500), invoice_date=dates[n % 10])
        for n in range(3000)
    ]
    raw_df = create_df(
        spark, rows + [line(5000 + n, invoice_no="1") for n in range(n_copies)]
    )
    by_day_df = clean_transactions(raw_df, by_day=True)
    assert_same_rows(by_day_df.drop("invoice_day"), clean_transactions(raw_df))
    assert (
        max(
            size
            for _, size in by_day_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 300
    )


def test_customer_features_scan_history_once_and_skip_empty_anti_join(
    spark, tmp_path, checkpointed_plans, written_plans
):
    job = CustomerFeatures(spark, str(tmp_path))
    job.load_history(
        create_df(
            spark,
            [line(1), line(2, invoice_no="1", quantity=3), line(3, invoice_no=None)],
        )
    )
    plans = [*checkpointed_plans, *written_plans.values()]
    assert sum("FileScan parquet" in plan for plan in plans) == 1
    assert not any("LeftAnti" in plan for plan in plans)
    assert collect_rows(job.read().drop("mean_line")) == [
        (1, 3, Decimal("12.5"), 1, "unchanged")
    ]


def test_revenue_trend_shuffles_batch_lines_once(
    spark, tmp_path, checkpointed_plans, written_plans
):
    job = RevenueTrend(spark, str(tmp_path))
    job.load_history(create_df(spark, [line(1)]))
    checkpointed_plans.clear()
    written_plans.clear()
    job.apply(
        delivery(spark, line(1), line(2, invoice_date="3/8/11 9:05", quantity=3)), 0
    )
    full_row_plans = [
        plan
        for plan in (*checkpointed_plans, *written_plans.values())
        if "special_period" in plan
    ]
    assert sum(plan.count("REPARTITION_BY_NUM") for plan in full_row_plans) == 1
    assert [
        " Exchange" in plan for path, plan in written_plans.items() if "/lines/" in path
    ] == [False]
    assert_same_rows(job.read().select("n_days", "slope"), [(2, 5.0)])
