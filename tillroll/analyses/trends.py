"""Revenue trends and backtests: overall, per country and per product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analyses.trading_days import with_day_index, with_invoice_day
from tillroll.functions.amounts import sum_amounts, zero_if_negligible
from tillroll.functions.dates import calendar_parts
from tillroll.operators.correlation import correlation_matrix
from tillroll.operators.joins import lookup_join
from tillroll.operators.regression import backtest_sparse, forecast_errors, linear_trend
from tillroll.operators.rows import drop_missing
from tillroll.operators.splits import train_and_test
from tillroll.session import materialize

LINE_VARIABLES = (
    "quantity",
    "unit_price",
    "total",
    "year",
    "day_of_month",
    "month_number",
)


def line_correlations(sales: DataFrame) -> DataFrame:
    """Compute the correlation matrix of quantity, unit price, line total and numeric date parts."""
    return correlation_matrix(
        sales.withColumns(calendar_parts(F.col("invoice_ts"))), LINE_VARIABLES
    )


def linear_model_report(daily_revenue: DataFrame) -> DataFrame:
    """Regress revenue on trading day and return one row with the coefficients, goodness of fit and significance."""
    return linear_trend(daily_revenue).drop("n_rows").withColumnRenamed("n", "n_days")


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Summarize a holdout forecast in one row: training set coefficients and test set error metrics."""
    train_df, _ = train_and_test(forecast)
    coefficients = (
        linear_trend(train_df).select(F.struct("slope", "intercept")).scalar()
    )
    errors = forecast_errors(forecast).withColumn("line", coefficients)
    return errors.select(
        "n_train", "n_test", "line.*", "mae", "relative_mae", "mse", "rmse"
    )


def fit_trend_by_key(sales: DataFrame, key: str) -> DataFrame:
    """Fit a linear revenue trend for each value of ``key`` over all trading days in the dataset."""
    trends = linear_trend(_revenue_by_day(sales, key), by=[key], span="n_days")
    metrics = [
        zero_if_negligible(F.col(name)).alias(name)
        for name in ("slope", "intercept", "r_squared")
    ]
    return trends.select(
        key, F.col("n_rows").alias("n_active_days"), *metrics, "p_value"
    )


def forecast_by_key(
    sales: DataFrame, key: str, test_fraction: float = 0.2
) -> DataFrame:
    """Backtest a revenue trend for each value of ``key``, using a shared train/test split of the trading days."""
    backtests = backtest_sparse(
        _revenue_by_day(sales, key),
        "day_index",
        "revenue",
        [key],
        "n_days",
        test_fraction,
    )
    metric_names = ("slope", "intercept", "mae", "relative_mae", "rmse")
    metrics = [zero_if_negligible(F.col(name)).alias(name) for name in metric_names]
    return backtests.select(key, F.col("n_rows").alias("n_active_days"), *metrics)


def _revenue_by_day(sales: DataFrame, key: str) -> DataFrame:
    """Aggregate revenue by key and active day. Dates of rows with a missing key still count as trading days."""
    daily = materialize(
        with_invoice_day(sales)
        .groupBy(key, "invoice_day")
        .agg(sum_amounts("total").alias("revenue"))
    )
    trading_days = with_day_index(daily.select("invoice_day").distinct())
    calendar = trading_days.withColumn(
        "n_days", F.count("*").over(Window.partitionBy())
    )
    return lookup_join(drop_missing(daily, [key]), calendar, ["invoice_day"])
