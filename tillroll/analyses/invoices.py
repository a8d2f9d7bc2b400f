"""Net invoice totals and the aggregates used by the overview charts.

Lines are summed per invoice before filtering by sign, so a partially returned invoice counts as one sale.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import mean_amount, sum_amounts
from tillroll.operators.bootstrap import mean_bootstrap_ci
from tillroll.operators.distribution import histogram
from tillroll.operators.rows import drop_missing
from tillroll.rules import BULK_INVOICE_TOTAL, DAYPARTS

# An invoice number with two customers or two timestamps counts as two invoices.
INVOICE_KEY = ("customer_id", "invoice_no", "invoice_ts")
CALENDAR_LABELS = ("year", "month_name", "weekday", "time_of_day", "special_period")

DAYPART_COLUMNS = dict(
    zip(DAYPARTS, ("early_morn", "morning", "afternoon", "evening"), strict=True)
)


def invoice_totals(
    clean: DataFrame,
    keys: Sequence[str] = INVOICE_KEY,
    labels: Sequence[str] = CALENDAR_LABELS,
) -> DataFrame:
    """Aggregate ``n_lines`` and net ``total`` per key, with the ``labels`` the key determines. Drops null keys."""
    grouped = drop_missing(clean, keys).groupBy(*keys, *labels)
    return grouped.agg(
        F.count("*").alias("n_lines"), sum_amounts("total").alias("total")
    )


def filter_sales_invoices(
    invoices: DataFrame, upper_bound: Decimal | None = None
) -> DataFrame:
    """Keep invoices whose net total is non-negative and, if given, strictly below ``upper_bound``."""
    sales = invoices.filter(F.col("total") >= 0)
    return sales if upper_bound is None else sales.filter(F.col("total") < upper_bound)


def invoice_timeline(invoices: DataFrame) -> DataFrame:
    """Compute the count and mean total of sales invoices per ``invoice_ts``."""
    mean_total = mean_amount(sum_amounts("total"), F.count("*")).alias("mean_total")
    return (
        filter_sales_invoices(invoices)
        .groupBy("invoice_ts")
        .agg(F.count("*").alias("n_invoices"), mean_total)
    )


def mean_total_with_interval(invoices: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean sales invoice total per group, with its 95% bootstrap confidence interval."""
    intervals = mean_bootstrap_ci(filter_sales_invoices(invoices), [group_col], "total")
    return intervals.withColumnsRenamed({"n": "n_invoices", "mean": "mean_total"})


def invoice_histogram(
    invoices: DataFrame,
    bins: int = 180,
    upper_bound: Decimal | None = BULK_INVOICE_TOTAL,
) -> DataFrame:
    """Build an equal-width histogram of sales invoice totals, excluding bulk invoices by default."""
    return histogram(
        filter_sales_invoices(invoices, upper_bound), "total", bins
    ).withColumnRenamed("n", "n_invoices")


def weekday_daypart_counts(invoices: DataFrame) -> DataFrame:
    """Count distinct invoice numbers per weekday and time of day, including credit notes."""
    return invoices.groupBy("weekday", "time_of_day").agg(
        F.count_distinct("invoice_no").alias("n_invoices")
    )


def weekday_daypart_pivot(invoices: DataFrame) -> DataFrame:
    """Pivot :func:`weekday_daypart_counts` to one column per time of day; cells without invoices are null."""
    pivoted = (
        weekday_daypart_counts(invoices)
        .groupBy("weekday")
        .pivot("time_of_day", list(DAYPARTS))
        .max("n_invoices")
    )
    return pivoted.toDF("weekday", *DAYPART_COLUMNS.values())


def special_period_yearly_mean(invoices: DataFrame) -> DataFrame:
    """Average each sale period's invoice count, including credit notes, over the years it occurs in."""
    by_period = _count_invoices_by_period_and_year(invoices).groupBy("special_period")
    return by_period.agg(
        F.count("*").alias("n_years"), F.avg("n_invoices").alias("mean_invoices")
    )


def special_period_yearly_interval(invoices: DataFrame) -> DataFrame:
    """Compute :func:`special_period_yearly_mean` with a 95% bootstrap confidence interval across years."""
    intervals = mean_bootstrap_ci(
        _count_invoices_by_period_and_year(invoices), ["special_period"], "n_invoices"
    )
    return intervals.withColumnsRenamed({"n": "n_years", "mean": "mean_invoices"})


def _count_invoices_by_period_and_year(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("special_period", "year").agg(
        F.count_distinct("invoice_no").alias("n_invoices")
    )
