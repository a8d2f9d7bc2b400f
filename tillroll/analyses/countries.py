"""Customer distribution by country and export market rankings."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import count_lines, mean_amount, sum_amounts
from tillroll.operators.ranking import top_k, top_n_with_others
from tillroll.operators.rows import drop_missing, exclude_values
from tillroll.rules import HOME_COUNTRIES

COUNTRY_METRICS = ("n_invoices", "revenue", "mean_line")


def count_customers_per_country(clean: DataFrame) -> DataFrame:
    """Count distinct customers per country, including returns. A customer seen in two countries counts in both."""
    return (
        drop_missing(clean, ["country"])
        .groupBy("country")
        .agg(F.count_distinct("customer_id").alias("n_customers"))
    )


def country_share(clean: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` countries by customer count plus ``Others``, each with its ``percent`` of the total."""
    buckets = top_n_with_others(
        count_customers_per_country(clean), "country", "n_customers", n
    )
    total_customers = F.sum("n_customers").over(Window.partitionBy())
    return buckets.withColumn(
        "percent", F.try_divide(100.0 * F.col("n_customers"), total_customers)
    )


def filter_export_lines(
    lines: DataFrame, home_countries: Collection[str] = HOME_COUNTRIES
) -> DataFrame:
    """Keep rows whose country is non-null and not in ``home_countries``."""
    return exclude_values(drop_missing(lines, ["country"]), "country", home_countries)


def compute_country_metrics(
    sales: DataFrame,
    exclude: Collection[str] = HOME_COUNTRIES,
    n_lines: str | None = None,
) -> DataFrame:
    """Compute the distinct invoice count, revenue and mean line amount per export country."""
    return (
        filter_export_lines(sales, exclude)
        .groupBy("country")
        .agg(
            F.count_distinct("invoice_no").alias("n_invoices"),
            sum_amounts("total").alias("revenue"),
            mean_amount(sum_amounts("total"), count_lines(n_lines)).alias("mean_line"),
        )
    )


def top_countries(
    sales: DataFrame,
    k: int = 10,
    rankings: Sequence[str] = COUNTRY_METRICS,
    n_lines: str | None = None,
) -> DataFrame:
    """Return the top ``k`` export countries for each metric in ``rankings``, breaking ties by ascending name."""
    metrics = compute_country_metrics(sales, n_lines=n_lines).withColumn(
        "exact_revenue", F.col("revenue")
    )
    unpivoted = metrics.unpivot(
        ["country", "exact_revenue"], list(rankings), "ranking", "metric"
    )

    # Doubles lose precision beyond 15 digits, so use the decimal revenue as a tiebreaker.
    exact_revenue = F.when(F.col("ranking") == "revenue", F.col("exact_revenue"))
    ranked = top_k(
        unpivoted, [F.desc("metric"), exact_revenue.desc(), "country"], k, ["ranking"]
    )
    return ranked.select("ranking", "place", "country", F.col("metric").cast("double"))
