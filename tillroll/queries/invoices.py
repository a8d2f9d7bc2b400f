"""Queries on net invoice totals, mostly used as chart datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import invoices
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL


def netted_invoices_sql(clean_sql: str) -> str:
    """Build SQL for net invoice totals over the lines selected by ``clean_sql``."""
    return f"""
    SELECT customer_id, invoice_no, invoice_ts, year, month_name, weekday, time_of_day, special_period,
        count(*) AS n_lines, coalesce(sum(total), 0) AS total
    FROM ({clean_sql}) WHERE invoice_no IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY ALL
    """


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean lines into net invoice totals with calendar labels."""
    return invoices.invoice_totals(inputs.clean(spark, data_dir))


INVOICE_TOTALS_SQL = netted_invoices_sql(CLEAN_TRANSACTIONS_SQL)


def invoice_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean invoice total per invoice timestamp."""
    return invoices.invoice_timeline(invoice_totals(spark, data_dir))


INVOICE_TIMELINE_SQL = f"""
SELECT invoice_ts, count(*) AS n_invoices, avg(total) AS mean_total
FROM ({INVOICE_TOTALS_SQL}) WHERE total >= 0 GROUP BY invoice_ts
"""


def timeline_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence interval of the mean invoice total per invoice timestamp."""
    return invoices.mean_total_with_interval(
        invoice_totals(spark, data_dir), "invoice_ts"
    )


def period_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence interval of the mean invoice total per sale period."""
    return invoices.mean_total_with_interval(
        invoice_totals(spark, data_dir), "special_period"
    )


def invoice_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice totals in 180 equal-width bins, excluding negative totals and outliers."""
    return invoices.invoice_histogram(invoice_totals(spark, data_dir))


INVOICE_HISTOGRAM_SQL = f"""
WITH taken AS (
    SELECT (total * 1000)::BIGINT AS units, 500 * (min(units) OVER () = max(units) OVER ())::INT AS padding,
        min(units) OVER () - padding AS low, max(units) OVER () + padding - low AS width
    FROM ({INVOICE_TOTALS_SQL}) WHERE total >= 0 AND total < 1209.334
), counts AS (SELECT least(180 * (units - low) // width, 179) AS bin, count(*) AS n FROM taken GROUP BY bin)
SELECT bin::INT AS bin, (low + bin * width / 180) / 1000 AS bin_start,
    (low + (bin + 1) * width / 180) / 1000 AS bin_end, coalesce(n, 0) AS n_invoices
FROM (SELECT *, unnest(range(180)) AS bin FROM (SELECT DISTINCT low, width FROM taken))
LEFT JOIN counts USING (bin)
"""


def weekday_daypart_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot invoice counts by weekday and time of day."""
    return invoices.weekday_daypart_pivot(invoice_totals(spark, data_dir))


WEEKDAY_DAYPART_PIVOT_SQL = f"""
SELECT weekday,
    nullif(count(DISTINCT invoice_no) FILTER (time_of_day = 'EarlyMorn'), 0) AS early_morn,
    nullif(count(DISTINCT invoice_no) FILTER (time_of_day = 'Morning'), 0) AS morning,
    nullif(count(DISTINCT invoice_no) FILTER (time_of_day = 'Afternoon'), 0) AS afternoon,
    nullif(count(DISTINCT invoice_no) FILTER (time_of_day = 'Evening'), 0) AS evening
FROM ({INVOICE_TOTALS_SQL}) GROUP BY weekday
"""


def special_period_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean yearly invoice count for each sale period."""
    return invoices.special_period_yearly_mean(invoice_totals(spark, data_dir))


SPECIAL_PERIOD_YEARLY_MEAN_SQL = f"""
SELECT special_period, count(*) AS n_years, avg(n) AS mean_invoices
FROM (SELECT special_period, year, count(DISTINCT invoice_no) AS n FROM ({INVOICE_TOTALS_SQL}) GROUP BY ALL)
GROUP BY special_period
"""


def special_period_yearly_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals of mean yearly invoice counts, for the sale-period error bars."""
    return invoices.special_period_yearly_interval(invoice_totals(spark, data_dir))
