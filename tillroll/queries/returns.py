"""Queries on returned goods."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import returns
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL


def _top_returners_sql(groups_sql: str, key: str, prefix: str = "") -> str:
    return f"""
    WITH totals AS (
        SELECT {prefix}{key} AS {key}, sum(total) AS amount, count(*) AS n_groups
        FROM ({groups_sql}) WHERE {prefix}{key} IS NOT NULL GROUP BY 1
    )
    SELECT 'amount' AS ranking, (row_number() OVER (ORDER BY amount, {key}))::INT AS place, *
    FROM totals QUALIFY place <= 10
    UNION ALL
    SELECT 'count', (row_number() OVER (ORDER BY n_groups DESC, {key}))::INT AS place, *
    FROM totals QUALIFY place <= 10
    """


def return_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return lines by customer, country and amount, with line and invoice counts per group."""
    return returns.aggregate_returns(inputs.clean(spark, data_dir))


RETURN_GROUPS_SQL = f"""
SELECT customer_id, country, total, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE total < 0 AND country IS NOT NULL GROUP BY ALL
"""


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returned amounts and the return ratio at group and line grain."""
    return returns.return_summary(inputs.clean(spark, data_dir))


RETURN_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), amounts AS (
    SELECT 'group' AS grain, total FROM ({RETURN_GROUPS_SQL})
    UNION ALL SELECT 'line', total FROM clean WHERE total < 0
)
SELECT grain, count(total) AS n, coalesce(sum(total), 0) AS amount, avg(total) AS mean, min(total) AS minimum,
    max(total) AS maximum, quantile_cont(total::DOUBLE, 0.25) AS p25,
    quantile_cont(total::DOUBLE, 0.75) AS p75,
    count(total) / (SELECT nullif(count(DISTINCT invoice_no), 0) FROM clean) AS return_ratio
FROM unnest(['group', 'line']) grains(grain) LEFT JOIN amounts USING (grain) GROUP BY grain
"""


def top_return_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by returned amount and by number of return groups."""
    return returns.top_returners(return_groups(spark, data_dir), "customer_id")


TOP_RETURN_CUSTOMERS_SQL = _top_returners_sql(RETURN_GROUPS_SQL, "customer_id")


def top_return_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten countries by returned amount and by number of return groups."""
    return returns.top_returners(return_groups(spark, data_dir), "country")


TOP_RETURN_COUNTRIES_SQL = _top_returners_sql(RETURN_GROUPS_SQL, "country")


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product and compute the net sale amount."""
    lines = inputs.materialize_clean_lines(
        spark, data_dir, "row_id", "customer_id", "stock_code", "invoice_ts", "total"
    )
    return returns.match_returns_to_sales(lines)


MATCH_RETURNS_TO_SALES_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), matched AS (
    SELECT r.row_id, r.customer_id, r.stock_code, r.total, s.row_id AS sale_row_id, s.total AS sale_total,
        (r.invoice_ts::DATE - s.invoice_ts::DATE)::INT AS days_after
    FROM clean r LEFT JOIN clean s
        ON s.total >= 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
            AND s.invoice_ts <= r.invoice_ts
    WHERE r.total < 0
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY s.invoice_ts DESC, s.row_id DESC) = 1
)
SELECT *, sale_total + sum(total) OVER (PARTITION BY sale_row_id) AS sale_net FROM matched
"""


def align_returns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join return groups to cleaned lines by row position, for reconciliation with legacy reports."""
    return returns.align_returns_by_position(
        inputs.materialize_clean_lines(spark, data_dir, "row_id", *returns.GROUP_KEY)
    )


ALIGN_RETURNS_BY_POSITION_SQL = f"""
FROM (
    SELECT row_number() OVER (ORDER BY customer_id, country, total) - 1 AS ordinal, customer_id, country, total
    FROM ({RETURN_GROUPS_SQL})
) JOIN (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS ordinal, row_id AS line_row_id,
        customer_id AS line_customer_id, country AS line_country
    FROM ({CLEAN_TRANSACTIONS_SQL})
) USING (ordinal)
"""


def top_return_customers_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy customer return rankings, which attribute returns by row position."""
    return returns.top_returners_by_position(
        align_returns_by_position(spark, data_dir), "customer_id"
    )


TOP_RETURN_CUSTOMERS_BY_POSITION_SQL = _top_returners_sql(
    ALIGN_RETURNS_BY_POSITION_SQL, "customer_id", "line_"
)


def top_return_countries_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy country return rankings, which attribute returns by row position."""
    return returns.top_returners_by_position(
        align_returns_by_position(spark, data_dir), "country"
    )


TOP_RETURN_COUNTRIES_BY_POSITION_SQL = _top_returners_sql(
    ALIGN_RETURNS_BY_POSITION_SQL, "country", "line_"
)
