"""Global row numbers and running totals that avoid the single-task bottleneck of an unpartitioned window.

Rows are shuffled once, into range partitions that stay stable across task retries. Each partition then
numbers or sums its own rows, offset by the total of the preceding partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.operators.joins import join_on
from tillroll.operators.rows import dedupe_keep_first
from tillroll.session import materialize, task_count

Order = Sequence[Column | str]

MIN_RANGE_ROWS = 20_000
SAMPLE_PER_RANGE = 32


def with_ordinal(df: DataFrame, order: Order, name: str = "ordinal") -> DataFrame:
    """Add a consecutive, zero-based row number. ``order`` should end in a unique column to break ties."""
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(helper_cols))

    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1]["_part"] + 1 if partitions else 1)
    n_preceding = 0
    for partition_id, min_id, n_rows in partitions:
        offsets[partition_id] = n_preceding - min_id
        n_preceding += n_rows
    return sorted_df.withColumn(
        name, F.col("_serial") + F.get(F.lit(offsets), "_part")
    ).drop(*helper_cols)


def with_running_totals(
    df: DataFrame, order: Sequence[str], columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add three sums for each of ``columns``, in ascending ``order`` within each ``by`` group.

    ``<column>_before`` sums the rows that sort strictly earlier, ``<column>_tied`` the current row and
    its ties, and ``<column>_all`` the whole group. Groups can be any size, but tied rows go to the same
    task, so pre-aggregate repeated values and pass their counts to avoid skew.
    """
    df = materialize(df)
    n_rows = df.count()
    n_ranges = max(
        1, min(math.ceil(n_rows / MIN_RANGE_ROWS), task_count(df.sparkSession))
    )
    ranged_df = _with_range_partition(df, [*by, *order], n_rows, n_ranges)
    rows = ranged_df.repartitionById(n_ranges, "_part")
    if n_ranges > 1:
        rows = join_on(
            rows,
            F.broadcast(_offsets_of_split_groups(ranged_df, columns, by)),
            [*by, "_part"],
            "left",
        )

    partition_window = Window.partitionBy("_part", *by)
    running_window = partition_window.orderBy(*order)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {}
    for name in columns:
        total, before_col, all_col = F.sum(name), f"{name}_before", f"{name}_all"
        offset, group_total = (
            F.col(column) if n_ranges > 1 else F.lit(None)
            for column in (before_col, all_col)
        )
        totals[before_col] = (
            F.coalesce(offset, F.lit(0))
            + total.over(running_window)
            - total.over(ties_window)
        )
        totals[all_col] = F.coalesce(group_total, total.over(partition_window))
        totals[f"{name}_tied"] = total.over(ties_window)
    return rows.withColumns(totals).drop("_part")


def distinct_in_order(df: DataFrame, column: str, order: str = "row_id") -> DataFrame:
    """Keep the first row for each value of ``column`` and add an ``ordinal`` in order of first appearance."""
    return with_ordinal(dedupe_keep_first(df, [column], [order]), [order])


def align_by_position(
    left: DataFrame, right: DataFrame, left_order: Order, right_order: Order
) -> DataFrame:
    """Left join on row position, added as ``ordinal``. Rows beyond the end of ``right`` get nulls."""
    return with_ordinal(left, left_order).join(
        with_ordinal(right, right_order), "ordinal", "left"
    )


def _with_range_partition(
    df: DataFrame, keys: Sequence[str], n_rows: int, n_ranges: int
) -> DataFrame:
    """Add each row's range partition ID as ``_part``, using a binary search over sampled boundaries.

    Unlike ``repartitionByRange``, this exposes the ID as a column that a window can partition by.
    """
    key = F.struct(*keys)
    df_with_id = df.withColumn("_part", F.lit(0))
    if n_ranges == 1:
        return df_with_id
    sample = df.sample(min(1.0, SAMPLE_PER_RANGE * n_ranges / n_rows), seed=0)
    positions = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: i / n_ranges * F.size("keys"),
    )
    quantiles = F.array_compact(
        F.transform(positions, lambda position: F.get("keys", position.cast("int")))
    )
    (bounds_json,) = (
        sample.agg(F.sort_array(F.collect_list(key)).alias("keys"))
        .select(F.to_json(quantiles))
        .first()
    )
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(df.select(*keys).schema))
    )
    for bit in reversed(range((n_ranges - 1).bit_length())):
        mid = F.col("_part") + (1 << bit)
        df_with_id = df_with_id.withColumn(
            "_part", F.when(F.get(bounds, mid - 1) < key, mid).otherwise(F.col("_part"))
        )
    return df_with_id


def _offsets_of_split_groups(
    ranged_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return per-partition offsets and group totals for the groups that span multiple partitions.

    Each range boundary splits at most one group, so there are at most two rows per partition.
    """
    subtotals = ranged_df.groupBy(*by, "_part").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*by)
    offsets = {"_n_pieces": F.count("*").over(group_window)}
    for name in columns:
        offsets[f"{name}_before"] = F.sum(name).over(
            group_window.orderBy("_part")
        ) - F.col(name)
        offsets[f"{name}_all"] = F.sum(name).over(group_window)
    return (
        subtotals.withColumns(offsets)
        .filter(F.col("_n_pieces") > 1)
        .drop("_n_pieces", *columns)
    )
