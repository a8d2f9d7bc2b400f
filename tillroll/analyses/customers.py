"""Customer spend metrics, features and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import count_lines, mean_amount, sum_amounts
from tillroll.operators.distribution import describe
from tillroll.operators.ordering import distinct_in_order
from tillroll.operators.ranking import top_k


def compute_customer_spend(sales: DataFrame) -> DataFrame:
    """Compute each customer's gross ``total_spend``; returns are not deducted."""
    return sales.groupBy("customer_id").agg(sum_amounts("total").alias("total_spend"))


def customer_features(sales: DataFrame, line_count_col: str | None = None) -> DataFrame:
    """Compute each customer's line count, gross spend, mean amount per line (not per invoice) and distinct invoices.

    If ``sales`` is pre-aggregated, ``line_count_col`` names the column holding each row's line count.
    """
    line_count = count_lines(line_count_col)
    return sales.groupBy("customer_id").agg(
        line_count.alias("n_lines"),
        sum_amounts("total").alias("total_spend"),
        mean_amount(sum_amounts("total"), line_count).alias("mean_line"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )


def customer_spend_summary(sales: DataFrame) -> DataFrame:
    """Return one row with the customer count and the mean, 25th and 75th percentile of customer spend."""
    stats = describe(compute_customer_spend(sales), "total_spend")
    return stats.select(
        F.col("n").alias("n_customers"), F.col("mean").alias("mean_spend"), "p25", "p75"
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend, breaking ties by ascending ``customer_id``."""
    ranked = top_k(
        compute_customer_spend(sales), [F.desc("total_spend"), "customer_id"], k
    )
    return ranked.select("place", "customer_id", "total_spend")


def index_customers_by_first_seen(clean: DataFrame) -> DataFrame:
    """Index customers from 0 in first-recorded order, with the country and timestamp of their first line."""
    first_lines = distinct_in_order(
        clean.select("customer_id", "row_id", "country", "invoice_ts"), "customer_id"
    )
    return first_lines.select(
        "customer_id",
        "ordinal",
        F.col("row_id").alias("first_row_id"),
        F.col("country").alias("first_country"),
        F.col("invoice_ts").alias("first_ts"),
    )
