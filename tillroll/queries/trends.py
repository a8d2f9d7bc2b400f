"""Queries on correlations, revenue trends and their backtests."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import segments, trends
from tillroll.analyses.trading_days import revenue_series
from tillroll.operators import regression
from tillroll.plans.analysis import run_stage
from tillroll.queries import inputs
from tillroll.queries.calendar import DAILY_REVENUE_SQL
from tillroll.queries.cleaning import SALES_LINES_SQL
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL, customer_features


def trend_sql(series_sql: str, select_prefix: str = "") -> str:
    """Build SQL that fits a linear trend to each daily series, integrating the t density for the p-value.

    ``select_prefix`` holds extra SELECT expressions, each followed by a comma; the first is the grouping key.
    """
    return f"""
    WITH fits AS (
        SELECT {select_prefix} count(*) AS n_days, CASE WHEN n_days > 1 THEN regr_slope(revenue, day_index) END AS slope,
            avg(revenue) - slope * avg(day_index) AS intercept,
            CASE WHEN min(revenue) < max(revenue) THEN regr_r2(revenue, day_index) END AS r_squared,
            CASE WHEN r_squared < 1 - 1e-14 THEN (n_days - 2) * r_squared / (1 - r_squared) END AS f_statistic
        FROM ({series_sql}) GROUP BY {1 if select_prefix else "()"}
    ), tails AS (
        SELECT *, CASE WHEN f_statistic IS NOT NULL THEN 2 * list_sum([
            t * exp(lgamma((n_days - 1) / 2) - lgamma(n_days / 2 - 1) - ln((n_days - 2) * pi()) / 2
                - (n_days - 1) / 2 * ln(1 + (sqrt(f_statistic) + t) ** 2 / (n_days - 2)))
            FOR t IN [exp(step / 8) FOR step IN range(-320, 400)]
        ]) / 8 END AS tail
        FROM fits
    )
    SELECT * EXCLUDE tail, CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, intercept AS first_fit,
        intercept + slope * (n_days - 1) AS last_fit
    FROM tails
    """


def _holdout_sql(series_sql: str, key: str = "NULL") -> str:
    return f"""
    WITH marked AS (
        SELECT *, day_index < 4 * count(*) OVER (PARTITION BY {key}) // 5 AS is_train FROM ({series_sql})
    )
    SELECT *, CASE WHEN count(*) FILTER (is_train) OVER own > 1
            THEN regr_slope(revenue, day_index) FILTER (is_train) OVER own END AS slope,
        avg(revenue) FILTER (is_train) OVER own - slope * avg(day_index) FILTER (is_train) OVER own AS intercept,
        intercept + slope * day_index AS predicted, CASE WHEN NOT is_train THEN revenue - predicted END AS miss
    FROM marked WINDOW own AS (PARTITION BY {key})
    """


def _filled_series_sql(key: str) -> str:
    return f"""
    WITH days AS ({DAILY_REVENUE_SQL}), active AS (
        SELECT {key}, day_index, sum(total) AS sold
        FROM ({SALES_LINES_SQL}) JOIN days ON invoice_day = invoice_ts::DATE
        WHERE {key} IS NOT NULL GROUP BY ALL
    ), grid AS (
        SELECT {key}, unnest(range((SELECT count(*) FROM days))) AS day_index
        FROM (SELECT DISTINCT {key} FROM active)
    )
    SELECT *, coalesce(sold, 0) AS revenue FROM grid LEFT JOIN active USING ({key}, day_index)
    """


def _correlations_sql(source_sql: str, variables: dict[str, str]) -> str:
    pair_queries = [
        f"""
        SELECT '{row_name}' AS row_name, '{column_name}' AS column_name, count(*) AS n,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
        FROM (SELECT {x} AS x, {y} AS y FROM observed) WHERE x IS NOT NULL AND y IS NOT NULL
        """ for row_name, x in variables.items() for column_name, y in variables.items()
    ]
    return f"WITH observed AS MATERIALIZED ({source_sql})" + "UNION ALL".join(
        pair_queries
    )


def _snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def line_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of quantity, price, amount and date parts over sales lines."""
    return trends.line_correlations(inputs.sales(spark, data_dir))


LINE_CORRELATIONS_SQL = _correlations_sql(
    SALES_LINES_SQL,
    {name: name for name in ("quantity", "unit_price", "total", "year")}
    | {"day_of_month": "day(invoice_ts)", "month_number": "month(invoice_ts)"},
)


def customer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of customer spend, mean line amount and invoice count."""
    return segments.customer_correlations(customer_features(spark, data_dir))


CUSTOMER_CORRELATIONS_SQL = _correlations_sql(
    CUSTOMER_FEATURES_SQL,
    {name: name for name in ("total_spend", "mean_line", "n_invoices")},
)


def linear_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to daily revenue and persist it with the daily series and the line correlations."""
    clean_df = inputs.materialize_clean_lines(
        spark, data_dir, "invoice_no", "invoice_ts", "quantity", "unit_price", "total"
    )
    return run_stage("trend", clean_df, inputs.new_store(spark))["linear_model_report"]


LINEAR_MODEL_REPORT_SQL = trend_sql(DAILY_REVENUE_SQL)


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted revenue per trading day, fitting the trend on the earlier (training) days only."""
    return regression.forecast_holdout(revenue_series(inputs.sales(spark, data_dir)))


FORECAST_HOLDOUT_SQL = f"""
SELECT invoice_day, day_index, revenue, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split, predicted
FROM ({_holdout_sql(DAILY_REVENUE_SQL)})
"""


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the revenue trend on the last 20% of trading days and persist the error metrics and forecast."""
    return run_stage(
        "forecast", inputs.clean(spark, data_dir), inputs.new_store(spark)
    )["forecast_report"]


FORECAST_REPORT_SQL = f"""
SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test, max(slope) AS slope,
    max(intercept) AS intercept, avg(abs(miss)) AS mae, mae / nullif(avg(revenue), 0) AS relative_mae,
    avg(miss * miss) AS mse, sqrt(mse) AS rmse
FROM ({_holdout_sql(DAILY_REVENUE_SQL)})
"""


def trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily revenue trend per country to identify growing markets."""
    return trends.fit_trend_by_key(inputs.sales(spark, data_dir), "country")


TREND_BY_COUNTRY_SQL = f"""
SELECT country, n_active_days, {_snap_to_zero_sql("slope")} AS slope, {_snap_to_zero_sql("intercept")} AS intercept,
    {_snap_to_zero_sql("r_squared")} AS r_squared, p_value
FROM ({trend_sql(_filled_series_sql("country"), "country, count(sold) AS n_active_days,")})
"""


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and backtest a revenue trend per product."""
    return trends.forecast_by_key(inputs.sales(spark, data_dir), "stock_code")


FORECAST_BY_PRODUCT_SQL = f"""
SELECT stock_code, count(sold) AS n_active_days, {_snap_to_zero_sql("max(slope)")} AS slope,
    {_snap_to_zero_sql("max(intercept)")} AS intercept, {_snap_to_zero_sql("avg(abs(miss))")} AS mae,
    {_snap_to_zero_sql("avg(abs(miss)) / nullif(avg(revenue), 0)")} AS relative_mae,
    {_snap_to_zero_sql("sqrt(avg(miss * miss))")} AS rmse
FROM ({_holdout_sql(_filled_series_sql("stock_code"), "stock_code")}) GROUP BY stock_code
"""
