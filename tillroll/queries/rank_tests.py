"""Queries that rank order sizes and test them for differences between groups."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import rank_tests
from tillroll.plans.analysis import run_stage
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL, SALES_LINES_SQL

TESTED_INVOICES_SQL = f"""
SELECT invoice_no, weekday, special_period, country, coalesce(sum(total), 0) AS total
FROM ({CLEAN_TRANSACTIONS_SQL}) lines
WHERE invoice_no IS NOT NULL AND weekday IS NOT NULL AND country IS NOT NULL
GROUP BY ALL HAVING coalesce(sum(lines.total), 0) >= 0
"""


def _kruskal_sql(observations_sql: str) -> str:
    """Build SQL for a Kruskal-Wallis test per ``subject`` over (subject, label, x) rows.

    The p-value is computed by numerically integrating the chi-squared tail.
    """
    return f"""
    WITH ranked AS (
        SELECT *, (count(*) OVER (PARTITION BY subject, x))::DOUBLE AS tied,
            rank() OVER (PARTITION BY subject ORDER BY x) + (tied - 1) / 2
                - (count(*) OVER (PARTITION BY subject) + 1) / 2 AS centred
        FROM ({observations_sql})
    ), labels AS (
        SELECT subject, count(*) AS size, sum(centred) AS centred, sum(tied * tied - 1) AS ties
        FROM ranked GROUP BY subject, label
    ), tests AS (
        SELECT subject, sum(size)::BIGINT AS n, count(*) AS n_groups,
            12 * sum(centred ** 2 / size) / n / (n + 1) / nullif(1 - sum(ties) / (n ** 3 - n), 0) AS statistic,
            CASE WHEN n_groups < 2 THEN NULL WHEN statistic < 1e-9 THEN 0 ELSE statistic END AS h,
            CASE WHEN h IS NOT NULL THEN n_groups - 1 END::INT AS dof
        FROM labels GROUP BY subject
    ), tails AS (
        SELECT *, CASE WHEN h = 0 THEN 1 ELSE list_sum([
            t * exp((dof / 2 - 1) * ln(h / 2 + t) - h / 2 - t - lgamma(dof / 2))
            FOR t IN [exp(step / 8) FOR step IN range(-480, 48)]
        ]) / 8 END AS tail
        FROM tests
    )
    SELECT subject, n, n_groups, h, dof, CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value,
        tail < 0.05 AS significant
    FROM tails
    """


def invoice_mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by total, assigning ties their average rank."""
    return rank_tests.invoice_mid_ranks(inputs.clean(spark, data_dir))


INVOICE_MID_RANKS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY total) AS n_tied, rank() OVER (ORDER BY total) + (n_tied - 1) / 2 AS mid_rank
FROM ({TESTED_INVOICES_SQL})
"""


def kruskal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests on invoice totals across weekdays, sale periods and the top export countries."""
    return run_stage("tests", inputs.clean(spark, data_dir), inputs.new_store(spark))[
        "kruskal_report"
    ]


_FACTOR_SAMPLES_SQL = f"""
WITH invoices AS ({TESTED_INVOICES_SQL})
SELECT 'weekday' AS subject, weekday AS label, total AS x FROM invoices WHERE weekday <> 'Saturday'
UNION ALL SELECT 'special_period', special_period, total FROM invoices
UNION ALL SELECT 'country', country, total FROM invoices WHERE country IN (
    SELECT country FROM invoices WHERE country <> 'United Kingdom'
    GROUP BY country ORDER BY sum(total) DESC, country LIMIT 5)
"""

KRUSKAL_REPORT_SQL = f"""
SELECT factor, coalesce(n_groups, 0) AS n_groups, coalesce(n, 0) AS n_invoices, h, dof, p_value, significant
FROM unnest(['weekday', 'special_period', 'country']) factors(factor)
LEFT JOIN ({_kruskal_sql(_FACTOR_SAMPLES_SQL)}) ON subject = factor
"""


def pairwise_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Dunn's test on invoice totals for each pair of weekdays, sale periods and export countries."""
    return rank_tests.pairwise_rank_tests(inputs.clean(spark, data_dir))


PAIRWISE_RANK_TESTS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY subject ORDER BY x) + (count(*) OVER (PARTITION BY subject, x) - 1) / 2 AS mid
    FROM ({_FACTOR_SAMPLES_SQL})
), labels AS (SELECT subject, label, count(*) AS n, avg(mid) AS mean_rank FROM ranked GROUP BY ALL),
spreads AS (SELECT subject, var_samp(mid) AS variance FROM ranked GROUP BY ALL)
SELECT subject AS factor, a.label AS group_a, b.label AS group_b, a.n AS n_a, b.n AS n_b,
    a.mean_rank AS mean_rank_a, b.mean_rank AS mean_rank_b,
    (a.mean_rank - b.mean_rank) / sqrt(nullif(variance, 0) * (1 / a.n + 1 / b.n)) AS z,
    sqrt(2 / pi()) / 8 * list_sum([
        t * exp(-((abs(z) + t) ** 2) / 2) FOR t IN [exp(step / 8) FOR step IN range(-320, 32)]]) AS p_value,
    CASE WHEN z IS NOT NULL THEN least(p_value * count(*) OVER (PARTITION BY subject), 1) END AS p_adjusted,
    p_adjusted < 0.05 AS significant
FROM labels a JOIN labels b USING (subject) JOIN spreads USING (subject) WHERE a.label < b.label
"""


def kruskal_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether line quantities differ between sale periods for each product."""
    return rank_tests.kruskal_by_product(inputs.sales(spark, data_dir))


_PRODUCT_SAMPLES_SQL = f"""
SELECT stock_code AS subject, special_period AS label, quantity AS x
FROM ({SALES_LINES_SQL}) WHERE stock_code IS NOT NULL
"""

KRUSKAL_BY_PRODUCT_SQL = f"""
SELECT subject AS stock_code, n AS n_lines, * EXCLUDE (subject, n) FROM ({_kruskal_sql(_PRODUCT_SAMPLES_SQL)})
"""
