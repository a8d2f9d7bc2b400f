"""Sales metrics per sale period, using the standard calendar or a custom one."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analyses.trading_days import with_invoice_day
from tillroll.functions.amounts import sum_amounts
from tillroll.functions.dates import special_period
from tillroll.operators.intervals import label_by_period
from tillroll.operators.rows import drop_missing, exclude_values
from tillroll.rules import NO_PERIOD, PARTIAL_YEARS, SalePeriod


def special_period_invoices(
    sales: DataFrame, exclude_years: Collection[int] = PARTIAL_YEARS
) -> DataFrame:
    """Count distinct invoices per sale period and year."""
    filtered = exclude_values(drop_missing(sales, ["year"]), "year", exclude_years)
    return filtered.groupBy("special_period", "year").agg(
        F.count_distinct("invoice_no").alias("n_invoices")
    )


def aggregate_sales_by_period(
    sales: DataFrame, calendar: Sequence[SalePeriod]
) -> DataFrame:
    """Aggregate trading days, invoices and revenue per year and period of ``calendar``."""
    relabelled = with_invoice_day(sales).withColumn(
        "special_period", special_period(F.col("invoice_ts"), calendar)
    )
    return relabelled.groupBy("special_period", "year").agg(
        F.count_distinct("invoice_day").alias("n_days"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        sum_amounts("total").alias("revenue"),
    )


def promo_period_sales(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate lines, invoices and revenue per period name, counting each line once per calendar in ``periods``."""
    invoices = sales.groupBy("invoice_no", "invoice_ts").agg(
        F.count("*").alias("n_lines"), sum_amounts("total").alias("total")
    )
    return (
        label_by_period(invoices, "invoice_ts", periods, NO_PERIOD)
        .groupBy("calendar_name", "period_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            sum_amounts("total").alias("revenue"),
        )
    )
