"""Profiling queries for the cleaned transactions table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import profile
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table's row and column counts, and each column's name, type and null count."""
    return profile.dataset_info(inputs.clean(spark, data_dir))


DATASET_INFO_SQL = f"""
WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({CLEAN_TRANSACTIONS_SQL})),
declared(place, column_name, data_type) AS (
    VALUES (1, 'row_id', 'bigint'), (2, 'invoice_no', 'string'), (3, 'stock_code', 'string'),
        (4, 'quantity', 'bigint'), (5, 'invoice_ts', 'timestamp_ntz'), (6, 'unit_price', 'decimal(12,3)'),
        (7, 'customer_id', 'bigint'), (8, 'country', 'string'), (9, 'total', 'decimal(18,3)'),
        (10, 'time_of_day', 'string'), (11, 'weekday', 'string'), (12, 'month_name', 'string'),
        (13, 'year', 'int'), (14, 'special_period', 'string')
)
SELECT column_name, place, data_type, n_rows, 14 AS n_columns, n_rows - n_filled AS n_nulls
FROM declared
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled) USING (column_name)
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for quantity, price and line amount."""
    return profile.describe_numeric(inputs.clean(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg({name}) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
        max(x) AS maximum
    FROM (SELECT {name}, {name}::DOUBLE AS x FROM clean)
    """ for name in ("quantity", "unit_price", "total")
)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of quantity, price and line amount per country in bounded memory."""
    return profile.approx_quartiles(inputs.clean(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and invoice counts per country and month in bounded memory."""
    return profile.approx_distinct_counts(inputs.clean(spark, data_dir))
