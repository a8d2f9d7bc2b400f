"""Queries that replay the recorded feed through the streaming jobs in several batches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import inputs
from tillroll.queries.calendar import daily_series_sql
from tillroll.queries.cleaning import CLEAN_COLUMNS_SQL, line_outcomes_sql
from tillroll.queries.invoices import netted_invoices_sql
from tillroll.queries.trends import trend_sql
from tillroll.queries.words import vocabulary_sql
from tillroll.session import new_work_folder
from tillroll.sources.landing import split_into_deliveries, land_feed_rows
from tillroll.sources.tables import read_table
from tillroll.streaming.job import StreamJob
from tillroll.streaming.lines import CleanLines
from tillroll.streaming.totals import (
    CustomerFeatures,
    DailyRevenue,
    DaypartSales,
    InvoiceTotals,
    RevenueTrend,
)
from tillroll.streaming.words import WordFrequencies

DELIVERIES = 3

CLEAN_FEED_SQL = f"""
SELECT {CLEAN_COLUMNS_SQL}, arrived_at FROM ({line_outcomes_sql("invoice_feed")}) WHERE outcome = 'kept'
"""

_HISTORY_AND_FEED_SQL = """(
    SELECT 'history' AS origin, * FROM invoice_lines UNION ALL BY NAME SELECT 'feed' AS origin, * FROM invoice_feed
)"""


def merge_feed_into_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored clean table, inserting only new lines, and return the table."""
    job = CleanLines(spark, new_work_folder(spark, "merged-lines"))
    _merge_into_history(job, data_dir)
    return job.lines_with_origin()


MERGE_FEED_INTO_CLEAN_SQL = f"""
SELECT origin, {CLEAN_COLUMNS_SQL}
FROM ({line_outcomes_sql(_HISTORY_AND_FEED_SQL, order="origin DESC, row_id")}) WHERE outcome = 'kept'
"""


def upsert_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert customer features from each batch and return the stored table."""
    job = CustomerFeatures(spark, new_work_folder(spark, "customer-features"))
    _merge_into_history(job, data_dir)
    return job.read()


UPSERT_CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, count(*) AS n_lines, sum(total) AS total_spend, avg(total) AS mean_line,
    count(DISTINCT invoice_no) AS n_invoices,
    CASE WHEN bool_and(origin = 'feed') THEN 'inserted' WHEN bool_or(origin = 'feed') THEN 'updated'
        ELSE 'unchanged' END AS status
FROM ({MERGE_FEED_INTO_CLEAN_SQL}) WHERE total >= 0 GROUP BY customer_id
"""


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed into a stored table, deduplicating across batches."""
    return _stream_feed(
        CleanLines(spark, new_work_folder(spark, "clean-feed")), data_dir
    )


STREAM_CLEAN_FEED_SQL = f"SELECT * EXCLUDE arrived_at FROM ({CLEAN_FEED_SQL})"


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and invoice counts from the live feed, updating past days with late data."""
    return _stream_feed(
        DailyRevenue(spark, new_work_folder(spark, "daily-revenue")), data_dir
    )


STREAM_DAILY_REVENUE_SQL = f"""
SELECT invoice_ts::DATE AS invoice_day, count(*) AS n_lines, sum(total) AS revenue,
    count(DISTINCT invoice_no) AS n_invoices
FROM ({CLEAN_FEED_SQL}) WHERE total >= 0 AND invoice_ts IS NOT NULL GROUP BY invoice_day
"""


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net invoice totals from the live feed, where an invoice's lines may span batches."""
    return _stream_feed(
        InvoiceTotals(spark, new_work_folder(spark, "invoice-totals")), data_dir
    )


STREAM_INVOICE_TOTALS_SQL = netted_invoices_sql(CLEAN_FEED_SQL)


def stream_daypart_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by country and six-hour window, counting lines over a day late separately."""
    return _stream_feed(
        DaypartSales(spark, new_work_folder(spark, "daypart-sales")), data_dir
    )


STREAM_DAYPART_SALES_SQL = f"""
SELECT window_start, country, time_of_day, count(*) FILTER (NOT late) AS n_lines,
    coalesce(sum(total) FILTER (NOT late AND total >= 0), 0) AS revenue,
    coalesce(sum(total) FILTER (NOT late AND total < 0), 0) AS returned, count(*) FILTER (late) AS n_late
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, invoice_ts) AS window_start,
        arrived_at > window_start + INTERVAL 30 HOURS AS late
    FROM ({CLEAN_FEED_SQL}) WHERE invoice_ts IS NOT NULL AND country IS NOT NULL AND total IS NOT NULL
) GROUP BY ALL
"""


def stream_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts for the product descriptions in the live feed."""
    return _stream_feed(
        WordFrequencies(spark, new_work_folder(spark, "feed-words")), data_dir
    )


STREAM_WORD_FREQUENCIES_SQL = f"""
SELECT word_key, word, n
FROM ({vocabulary_sql("(SELECT DISTINCT row_id, description FROM invoice_feed)", "description")})
"""


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the historical revenue trend with new and late-arriving data from the live feed."""
    job = RevenueTrend(spark, new_work_folder(spark, "revenue-trend"))
    job.load_history(inputs.read_raw_lines(spark, data_dir))
    return _stream_feed(job, data_dir)


STREAM_REVENUE_TREND_SQL = trend_sql(
    daily_series_sql(f"{MERGE_FEED_INTO_CLEAN_SQL} AND total >= 0")
)


def _read_feed_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_deliveries(
        read_table(spark, data_dir, "invoice_feed"), "row_id", DELIVERIES
    )


def _merge_into_history(job: CleanLines, data_dir: str) -> None:
    job.load_history(inputs.read_raw_lines(job.spark, data_dir))
    for batch_id, delivery in enumerate(_read_feed_deliveries(job.spark, data_dir)):
        job.apply(delivery, batch_id)


def _stream_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the feed one batch at a time; the stream stops after each and resumes from its checkpoint."""
    landing_folder = new_work_folder(job.spark, "feed-landing")
    for delivery in _read_feed_deliveries(job.spark, data_dir):
        land_feed_rows(delivery, landing_folder)
        job.catch_up(landing_folder)
    return job.read()
