"""Queries on trading days and sale periods."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import sale_periods, trading_days
from tillroll.queries import inputs
from tillroll.queries.cleaning import SALES_LINES_SQL
from tillroll.rules import WHOLE_DAY_CALENDAR
from tillroll.sources.tables import read_table


def daily_series_sql(sales_sql: str) -> str:
    """Build SQL for daily revenue and invoice counts over the lines selected by ``sales_sql``."""
    return f"""
    SELECT invoice_ts::DATE AS invoice_day, row_number() OVER (ORDER BY invoice_day) - 1 AS day_index,
        sum(total) AS revenue, count(DISTINCT invoice_no) AS n_invoices
    FROM ({sales_sql}) WHERE invoice_ts IS NOT NULL GROUP BY invoice_day
    """


def _half_even_sql(dividend: str, divisor: str) -> str:
    quotient = f"({dividend}) // ({divisor})"
    twice_remainder = f"2 * (({dividend}) % ({divisor}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and invoice counts, indexed by trading day."""
    return trading_days.daily_revenue(inputs.sales(spark, data_dir))


DAILY_REVENUE_SQL = daily_series_sql(SALES_LINES_SQL)


def daily_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum number of invoices per trading day."""
    return trading_days.daily_invoice_summary(daily_revenue(spark, data_dir))


DAILY_INVOICE_SUMMARY_SQL = f"""
SELECT count(*) AS n_days, avg(n_invoices) AS mean_invoices, min(n_invoices) AS min_invoices,
    max(n_invoices) AS max_invoices
FROM ({DAILY_REVENUE_SQL})
"""


def mean_daily_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of invoices per trading day, by weekday and by month."""
    return trading_days.mean_daily_invoices(daily_revenue(spark, data_dir))


MEAN_DAILY_INVOICES_SQL = f"""
SELECT grouped_by, label, count(*) AS n_days, avg(n_invoices) AS mean_invoices,
    {_half_even_sql("sum(n_invoices)", "count(*)")}::BIGINT AS mean_rounded
FROM (
    SELECT n_invoices, unnest(['weekday', 'month']) AS grouped_by,
        unnest([dayname(invoice_day), monthname(invoice_day)]) AS label
    FROM ({DAILY_REVENUE_SQL})
) GROUP BY grouped_by, label
"""


def mean_line_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sales line amount by weekday."""
    return trading_days.mean_line_by_weekday(inputs.sales(spark, data_dir))


MEAN_LINE_BY_WEEKDAY_SQL = f"""
SELECT weekday, count(*) AS n_lines, avg(total) AS mean_line,
    ({_half_even_sql("(sum(total) * 1000)::HUGEINT", "count(*) * 10")}::BIGINT * 0.01)::DECIMAL(18, 2)
        AS mean_rounded
FROM ({SALES_LINES_SQL}) WHERE weekday IS NOT NULL GROUP BY weekday
"""


def special_period_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales invoices by sale period and year, excluding the partial year 2010."""
    return sale_periods.special_period_invoices(inputs.sales(spark, data_dir))


SPECIAL_PERIOD_INVOICES_SQL = f"""
SELECT special_period, year, count(DISTINCT invoice_no) AS n_invoices
FROM ({SALES_LINES_SQL}) WHERE year <> 2010 GROUP BY ALL
"""


def whole_day_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by sale period, treating Cyber Monday and Boxing Day as full days."""
    return sale_periods.aggregate_sales_by_period(
        inputs.sales(spark, data_dir), WHOLE_DAY_CALENDAR
    )


WHOLE_DAY_PERIOD_SALES_SQL = f"""
SELECT CASE invoice_ts::DATE WHEN '2011-11-28' THEN 'CyberMonday' WHEN '2010-12-26' THEN 'BoxingDay'
        ELSE special_period END AS special_period,
    year, count(DISTINCT invoice_ts::DATE) AS n_days, count(DISTINCT invoice_no) AS n_invoices,
    sum(total) AS revenue
FROM ({SALES_LINES_SQL}) WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
"""


def promo_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the first matching period in each user-defined calendar."""
    return sale_periods.promo_period_sales(
        inputs.sales(spark, data_dir), read_table(spark, data_dir, "promo_periods")
    )


PROMO_PERIOD_SALES_SQL = f"""
WITH per_calendar AS (
    SELECT *, unnest((SELECT list(DISTINCT calendar_name) FROM promo_periods)) AS calendar_name
    FROM ({SALES_LINES_SQL})
), labelled AS (
    SELECT *, coalesce((
        SELECT arg_min(period_name, period_id) FROM promo_periods p
        WHERE p.calendar_name = per_calendar.calendar_name
            AND invoice_ts >= coalesce(starts_at, '-infinity') AND invoice_ts < coalesce(ends_at, 'infinity')
    ), 'NoSpecial') AS period_name
    FROM per_calendar
)
SELECT calendar_name, period_name, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
    sum(total) AS revenue
FROM labelled GROUP BY ALL
"""
