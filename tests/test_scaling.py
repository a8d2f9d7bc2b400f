"""Test the query plan and session properties that jobs need to run on a large cluster."""

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tillroll import session
from tillroll.functions.dates import DATE_FORMATS
from tillroll.operators import joins, ordering, tiles
from tillroll.queries import catalogue, inputs
from tillroll.sources.exports import read_transactions_csv
from tillroll.sources.landing import land_export_files
from tillroll.sources.tables import read_table


def find_single_partition_bottlenecks(plan: str) -> list[str]:
    """Return plan nodes that feed a single-partition exchange, except per-task, per-range or per-date aggregates."""
    children = [
        child
        for node, child in pairwise(plan.splitlines())
        if "Exchange SinglePartition" in node
    ]
    return [
        node
        for node in children
        if not re.search(r"Aggregate\(keys?=\[((_part|invoice_day)#\d+)?\]", node)
    ]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_shuffles_once_after_map_side_deduplication(
    spark, sample_dir, plan_of
):
    plan = plan_of(inputs.clean(spark, sample_dir))
    assert plan.count(") Exchange") == 1
    assert "1, Partial" in plan
    assert "IsNotNull(customer_id)" in plan
    assert "description" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["daily_revenue", "invoice_totals", "special_period_invoices"]
)
def test_date_filter_does_not_reparse_dates(spark, sample_dir, plan_of, name):
    plan = plan_of(catalogue()[name](spark, sample_dir))
    assert [plan.count(pattern) for pattern in DATE_FORMATS] == [1] * len(DATE_FORMATS)


def test_word_counts_read_only_description_column(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<description:string>" in plan_of(
        catalogue()["word_frequencies"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "align_returns_by_position",
        "clean_with_rule_tables",
        "forecast_by_product",
        "invoice_mid_ranks",
        "lines_in_time_order",
        "match_returns_to_sales",
        "promo_period_sales",
        "silhouette_scores",
    ],
)
def test_plans_avoid_single_partition_bottlenecks_and_nested_loop_joins(
    spark, sample_dir, checkpointed_plans, monkeypatch, name
):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(tiles, "TILE_POINTS", 16)
    final_plan = get_physical_plan(catalogue()[name](spark, sample_dir))
    assert checkpointed_plans
    for plan in [*checkpointed_plans, final_plan]:
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        assert not find_single_partition_bottlenecks(plan), plan


def test_detects_single_partition_bottleneck_in_checkpointed_plan(
    spark, checkpointed_plans
):
    session.materialize(
        spark.range(9).select(F.row_number().over(Window.orderBy(F.desc("id"))))
    )
    assert find_single_partition_bottlenecks(checkpointed_plans[0])


def test_running_totals_shuffle_rows_once(spark, checkpointed_plans, as_if_large):
    totals = ordering.with_running_totals(
        spark.range(4000).withColumn("n", F.lit(2)), ["id"], ["n"]
    )
    nodes = "\n".join([*checkpointed_plans, get_physical_plan(totals)]).splitlines()
    shuffle_inputs = [
        child
        for node, child in pairwise(nodes)
        if " Exchange" in node and "HashAggregate" not in child
    ]
    assert len(shuffle_inputs) == 1
    partition_sizes = [
        size
        for _, size in totals.groupBy(F.spark_partition_id())
        .agg(F.count("n_before"))
        .collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 1000


def test_export_records_are_numbered_without_a_shuffle(
    spark, sample_dir, tmp_path, checkpointed_plans
):
    land_export_files(read_table(spark, sample_dir, "export_files"), str(tmp_path))
    final_plan = get_physical_plan(read_transactions_csv(spark, str(tmp_path)))
    (scan_plan,) = [plan for plan in checkpointed_plans if "FileScan text" in plan]
    assert " Exchange" not in scan_plan
    assert " Exchange" not in final_plan


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_work_folder(
        spark, "results"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: spark.range(3).count(), lambda: 1 / 0)


def test_anti_join_broadcasts_hashes_when_keys_exceed_broadcast_limit(spark, configure):
    configure(joins.BROADCAST_SETTING, "100")
    stored, incoming = (
        spark.range(*args).selectExpr("id", "repeat('x', 99) AS text")
        for args in ([500], [498, 502])
    )
    new_rows = joins.anti_join_stored(incoming, stored, ["id", "text"])
    assert re.search(
        r"BroadcastHashJoin \[xxhash64.*LeftSemi", get_physical_plan(new_rows)
    )
    assert_same_rows(new_rows.select("id"), [(500,), (501,)])
