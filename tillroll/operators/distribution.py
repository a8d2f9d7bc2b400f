"""Exact summary statistics for a numeric column: moments, quantiles, mid-ranks and histograms.

All start from value counts, which pre-aggregate repeated values before the shuffle. Spark's built-in
exact ``percentile`` would collect those counts in a single task; here they stay range-partitioned.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.rows import drop_missing
from tillroll.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), n_rows: str | None = None
) -> DataFrame:
    """Count the occurrences of each non-null value per group, as ``n``.

    For pre-aggregated input, ``n_rows`` names the column holding each row's frequency weight.
    """
    count = F.count("*") if n_rows is None else F.sum(n_rows)
    return drop_missing(df, [value_col]).groupBy(*by, value_col).agg(count.alias("n"))


def describe(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    n_rows: str | None = None,
) -> DataFrame:
    """Compute ``n``, ``amount`` (the sum), ``mean``, ``std``, ``minimum``, quantiles and ``maximum`` per group.

    Nulls are ignored, ``std`` is the sample standard deviation and quantiles use linear interpolation.
    Without ``by``, the result always has one row. See :func:`value_counts` for ``n_rows``.
    """
    counts = value_counts(df, value_col, by, n_rows).withColumn(
        "amount", F.col(value_col) * F.col("n")
    )
    cumulative = with_running_totals(counts, [value_col], ["n", "amount"], by)

    numeric_value = F.col(value_col).cast("double")
    n = F.sum("n")
    deviation = (F.col(value_col) * F.col("n_all") - F.col("amount_all")).cast(
        "double"
    ) / F.col("n_all")
    return cumulative.groupBy(*by).agg(
        F.coalesce(n, F.lit(0)).alias("n"),
        F.sum("amount").alias("amount"),
        (F.sum("amount").cast("double") / n).alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("n") * deviation * deviation), n - 1)).alias(
            "std"
        ),
        F.min(value_col).alias("minimum"),
        *(_quantile(numeric_value, q).alias(name) for name, q in quantiles.items()),
        F.max(value_col).alias("maximum"),
    )


def with_mid_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``n_tied`` and ``mid_rank``, the 1-based rank with ties assigned their average rank."""
    df = materialize(df)
    cumulative = with_running_totals(value_counts(df, value_col), [value_col], ["n"])
    mid_rank = F.col("n_before") + (F.col("n") + 1) / 2
    ranks = cumulative.select(
        value_col, F.col("n").alias("n_tied"), mid_rank.alias("mid_rank")
    )
    return lookup_join(df, ranks, [value_col], "left")


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Count the values of a decimal or integer column, as ``n``, in equal-width bins from its min to its max.

    The last bin includes its upper edge and empty bins are retained. A constant column uses a range of
    width 1 centred on its value, and an empty or all-null column produces no bins.
    """
    counts = materialize(value_counts(df, value_col))
    low, high = counts.agg(F.min(value_col), F.max(value_col)).first()
    all_bins = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    low, high = Decimal(low or 0), Decimal(high or 0)
    if low == high:
        low, high = low - Decimal("0.5"), high + Decimal("0.5")

    # Integer division of decimals is exact, so a value on a bin edge is never rounded into the previous bin.
    raw_bin = F.call_function(
        "div", (F.col(value_col) - F.lit(low)) * bins, F.lit(high - low)
    )
    binned = counts.select(F.least(raw_bin, F.lit(bins - 1)).alias("bin"), "n")
    totals = (
        binned.union(all_bins.select("id", F.lit(0)))
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )

    def get_bin_edge(index: Column) -> Column:
        return float(low) + index * float(high - low) / bins

    index = F.col("bin")
    return totals.select(
        index.cast("int"),
        get_bin_edge(index).alias("bin_start"),
        get_bin_edge(index + 1).alias("bin_end"),
        "n",
    )


def _quantile(value: Column, q: float) -> Column:
    """Build an aggregate that interpolates the value at position ``q * (n - 1)`` from cumulative value counts."""
    position = (F.col("n_all") - 1) * q

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= index, value))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
