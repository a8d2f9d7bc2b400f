"""Queries on customers and their countries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import countries, customers
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL, SALES_LINES_SQL


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's gross spend, mean line amount and invoice count."""
    return customers.customer_features(inputs.sales(spark, data_dir, by_invoice=True))


CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, count(*) AS n_lines, sum(total) AS total_spend, avg(total) AS mean_line,
    count(DISTINCT invoice_no) AS n_invoices
FROM ({SALES_LINES_SQL}) GROUP BY customer_id
"""


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for gross spend per customer."""
    return customers.customer_spend_summary(inputs.sales(spark, data_dir))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT count(*) AS n_customers, avg(total_spend) AS mean_spend,
    quantile_cont(total_spend::DOUBLE, 0.25) AS p25, quantile_cont(total_spend::DOUBLE, 0.75) AS p75
FROM ({CUSTOMER_FEATURES_SQL})
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by gross spend."""
    return customers.top_customers(inputs.sales(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_spend DESC, customer_id))::INT AS place, customer_id, total_spend
FROM ({CUSTOMER_FEATURES_SQL}) QUALIFY place <= 10
"""


def customers_in_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index customers in order of first appearance."""
    return customers.index_customers_by_first_seen(inputs.clean(spark, data_dir))


CUSTOMERS_IN_FIRST_ORDER_SQL = f"""
SELECT customer_id, row_number() OVER (ORDER BY row_id) - 1 AS ordinal, row_id AS first_row_id,
    country AS first_country, invoice_ts AS first_ts
FROM (FROM ({CLEAN_TRANSACTIONS_SQL}) QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id))
"""


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per country."""
    return countries.count_customers_per_country(inputs.clean(spark, data_dir))


CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT customer_id) AS n_customers
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE country IS NOT NULL GROUP BY country
"""


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and percentages for the top five countries and an "Others" bucket."""
    return countries.country_share(inputs.clean(spark, data_dir))


COUNTRY_SHARE_SQL = f"""
WITH ranked AS (
    SELECT (row_number() OVER (ORDER BY n_customers DESC, country))::INT AS place, *
    FROM ({CUSTOMERS_PER_COUNTRY_SQL})
), buckets AS (
    FROM ranked WHERE place <= 5
    UNION ALL SELECT 6, 'Others', coalesce(sum(n_customers), 0)::BIGINT FROM ranked WHERE place > 5
)
SELECT *, 100 * n_customers / nullif(sum(n_customers) OVER (), 0) AS "percent" FROM buckets
"""


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count, revenue and mean line amount for each export country."""
    return countries.compute_country_metrics(inputs.sales(spark, data_dir))


COUNTRY_METRICS_SQL = f"""
SELECT country, count(DISTINCT invoice_no) AS n_invoices, sum(total) AS revenue, avg(total) AS mean_line
FROM ({SALES_LINES_SQL}) WHERE country <> 'United Kingdom' GROUP BY country
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten export countries by invoice count, by revenue and by mean line amount."""
    return countries.top_countries(inputs.sales(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
WITH metrics AS (
    SELECT country, unnest(['n_invoices', 'revenue', 'mean_line']) AS ranking,
        unnest([n_invoices::DOUBLE, revenue::DOUBLE, mean_line]) AS metric
    FROM ({COUNTRY_METRICS_SQL})
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY metric DESC, country))::INT AS place,
    country, metric
FROM metrics QUALIFY place <= 10
"""
