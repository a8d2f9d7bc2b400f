"""Sales metrics by day, weekday and month. Dates without sales are omitted, not zero-filled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import (
    count_lines,
    mean_amount,
    round_half_even,
    sum_amounts,
)
from tillroll.functions.dates import month_name, weekday_name
from tillroll.operators.rows import drop_missing


def with_invoice_day(lines: DataFrame) -> DataFrame:
    """Add the date of ``invoice_ts`` as ``invoice_day``, dropping lines with a null timestamp."""
    return drop_missing(lines, ["invoice_ts"]).withColumn(
        "invoice_day", F.col("invoice_ts").cast("date")
    )


def with_day_index(daily: DataFrame) -> DataFrame:
    """Add a zero-based trading day index to a table with one row per ``invoice_day``.

    The row count is bounded by the number of days, regardless of line volume, so an unpartitioned window is safe.
    """
    return daily.withColumn(
        "day_index",
        (F.row_number().over(Window.orderBy("invoice_day")) - 1).cast("bigint"),
    )


def revenue_series(sales: DataFrame) -> DataFrame:
    """Compute :func:`daily_revenue` without the distinct invoice counts, which avoids a shuffle."""
    daily = (
        with_invoice_day(sales)
        .groupBy("invoice_day")
        .agg(sum_amounts("total").alias("revenue"))
    )
    return with_day_index(daily).select("invoice_day", "day_index", "revenue")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue and the distinct invoice count per trading day."""
    daily = (
        with_invoice_day(sales)
        .groupBy("invoice_day")
        .agg(
            sum_amounts("total").alias("revenue"),
            F.count_distinct("invoice_no").alias("n_invoices"),
        )
    )
    return with_day_index(daily).select(
        "invoice_day", "day_index", "revenue", "n_invoices"
    )


def daily_invoice_summary(daily: DataFrame) -> DataFrame:
    """Return one row with the number of trading days and the mean, min and max daily invoice count."""
    return daily.agg(
        F.count("*").alias("n_days"),
        F.avg("n_invoices").alias("mean_invoices"),
        F.min("n_invoices").alias("min_invoices"),
        F.max("n_invoices").alias("max_invoices"),
    )


def mean_daily_invoices(daily: DataFrame) -> DataFrame:
    """Compute the mean invoice count per trading day, ``grouped_by`` weekday and by month across all years."""
    day = F.col("invoice_day")
    labelled = daily.withColumns(
        {"weekday": weekday_name(day), "month": month_name(day)}
    )
    return (
        labelled.unpivot("n_invoices", ["weekday", "month"], "grouped_by", "label")
        .groupBy("grouped_by", "label")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("n_invoices").alias("mean_invoices"),
            round_half_even(F.sum("n_invoices"), 0, F.count("*"))
            .cast("bigint")
            .alias("mean_rounded"),
        )
    )


def mean_line_by_weekday(
    sales: DataFrame, line_count_col: str | None = None
) -> DataFrame:
    """Compute the mean sales line amount per weekday, both unrounded and rounded to two decimal places."""
    amount = sum_amounts("total")
    line_count = count_lines(line_count_col)
    return (
        drop_missing(sales, ["weekday"])
        .groupBy("weekday")
        .agg(
            line_count.alias("n_lines"),
            mean_amount(amount, line_count).alias("mean_line"),
            round_half_even(amount, 2, line_count)
            .cast("decimal(18,2)")
            .alias("mean_rounded"),
        )
    )
