"""Least-squares trend fitting and backtesting, for a single time series or millions at once.

A series has one row per time step, such as a day, so its length is bounded by the date range regardless of
how many line items were aggregated. Series are keyed by ``by`` and distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.p_values import trend_p_value
from tillroll.operators.joins import join_on
from tillroll.operators.splits import TRAIN, split_label, training_size
from tillroll.session import materialize

# A fit is treated as perfect, up to rounding error, if its fraction of unexplained variance is below this.
PERFECT_FIT = 1e-14


def linear_trend(
    df: DataFrame,
    x: str = "day_index",
    y: str = "revenue",
    by: Sequence[str] = (),
    span: str | None = None,
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` to each series.

    ``span`` optionally names a column holding the series length. Any x in ``[0, span)`` without a row
    is then treated as y = 0, so sparse series do not need to be zero-filled.

    Returns ``n`` (number of points), ``n_rows``, ``slope``, ``intercept``, ``r_squared``, ``f_statistic``,
    ``p_value`` and the fitted endpoints ``first_fit`` and ``last_fit``. Undefined statistics are null:
    the fit with fewer than two points, R-squared for a constant series, and the F-test for a perfect fit.
    """
    n, r_squared = F.col("n"), F.col("r_squared")
    explained_ratio = F.try_divide(F.col("slope") * F.col("xy"), F.col("yy"))
    testable_r_squared = F.when((n > 2) & (1 - r_squared > PERFECT_FIT), r_squared)
    return (
        _centred_sums_of_squares(df, x, y, by, span)
        .withColumn("slope", F.try_divide("xy", "xx"))
        .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
        .withColumn(
            "r_squared",
            F.when(
                F.col("varies") & (F.col("xx") > 0),
                F.least(explained_ratio, F.lit(1.0)),
            ),
        )
        .select(
            *by,
            "n",
            "n_rows",
            "slope",
            "intercept",
            "r_squared",
            ((n - 2) * testable_r_squared / (1 - testable_r_squared)).alias(
                "f_statistic"
            ),
            trend_p_value(testable_r_squared, n - 2).alias("p_value"),
            _predict_at(F.col("first_x")).alias("first_fit"),
            _predict_at(F.col("last_x")).alias("last_fit"),
        )
    )


def predict_trend(
    model: DataFrame, df: DataFrame, x: str = "day_index", by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``predicted`` column by evaluating a :func:`linear_trend` model at ``x``."""
    coefficients = model.select(*by, F.struct("intercept", "slope").alias("_line"))
    joined_df = (
        join_on(df, coefficients, by, "left")
        if by
        else df.withColumn("_line", coefficients.scalar())
    )
    predicted = F.col("_line.intercept") + F.col("_line.slope") * F.col(x)
    return joined_df.withColumn("predicted", predicted).drop("_line")


def forecast_holdout(
    series: DataFrame,
    x: str = "day_index",
    y: str = "revenue",
    test_fraction: float = 0.2,
) -> DataFrame:
    """Add ``split`` and ``predicted`` to a single zero-indexed series, fitting on the training set only."""
    n = F.count("*").over(Window.partitionBy())
    split_df = materialize(
        series.withColumn("split", split_label(F.col(x), n, test_fraction))
    )
    return predict_trend(
        linear_trend(split_df.filter(F.col("split") == TRAIN), x, y), split_df, x
    )


def forecast_errors(forecast: DataFrame, y: str = "revenue") -> DataFrame:
    """Return one row with the split sizes and test error metrics of a :func:`forecast_holdout` result.

    ``relative_mae`` is ``mae`` divided by the mean of the whole series, including the training set.
    """
    is_train = F.col("split") == TRAIN
    actual = F.col(y).cast("double")
    return forecast.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        *_error_metrics(F.when(~is_train, actual - F.col("predicted")), F.avg(actual)),
    )


def backtest_sparse(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    span: str,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Backtest many sparse series, treating any missing x below ``span`` as y = 0.

    Returns ``n_rows``, ``slope``, ``intercept`` and the error metrics of :func:`forecast_errors` per series.
    Only the test set is zero-filled, and all steps share one shuffle on the series key.
    """
    n_train = F.col("_n_train")
    last_x = F.col(span) - 1
    train_y = F.when(F.col(x) < n_train, F.col(y)).otherwise(0)
    test_entry = F.when(F.col(x) >= n_train, F.struct(x, F.col(y).cast("double")))
    series = df.repartition(*by).withColumn(
        "_n_train", training_size(F.col(span), test_fraction)
    )
    series_stats = series.groupBy(*by, span, "_n_train").agg(
        F.count("*").alias("n_rows"),
        (F.sum(y).cast("double") / F.col(span)).alias("_level"),
        F.try_divide(F.sum(train_y).cast("double"), n_train).alias("_mean_y"),
        (F.sum((2 * F.col(x) - (n_train - 1)) * train_y).cast("double") / 2).alias(
            "_xy"
        ),
        F.map_from_entries(F.collect_list(test_entry)).alias("_held_out"),
    )
    test_points = (
        series_stats.withColumn(
            "slope", F.try_divide("_xy", _range_sum_of_squares(n_train))
        )
        .withColumn("intercept", F.col("_mean_y") - F.col("slope") * (n_train - 1) / 2)
        .withColumn(
            x, F.explode_outer(F.when(n_train <= last_x, F.sequence(n_train, last_x)))
        )
    )
    error = F.coalesce(
        F.try_element_at("_held_out", F.col(x)), F.lit(0.0)
    ) - _predict_at(F.col(x))
    return test_points.groupBy(*by, "n_rows", "slope", "intercept").agg(
        *_error_metrics(error, F.max("_level"))
    )


def _centred_sums_of_squares(
    df: DataFrame, x: str, y: str, by: Sequence[str], span: str | None
) -> DataFrame:
    """Compute the centred sums of squares and cross-products ``xx``, ``xy`` and ``yy`` for each series.

    Deviations are scaled by n to keep them exact for integers and decimals.
    """
    series_window = Window.partitionBy(*by)
    length = F.col(span) if span else F.count("*").over(series_window)
    sum_x = (
        (length * (length - 1) / 2).cast("bigint")
        if span
        else F.sum(x).over(series_window)
    )
    totals = {"_n": length, "_sum_x": sum_x, "_sum_y": F.sum(y).over(series_window)}
    points = df.dropna(subset=[x, y]).withColumns(totals)

    dx = F.col("_n") * F.col(x) - F.col("_sum_x")
    dy = F.col("_n") * F.col(y) - F.col("_sum_y")
    n = F.max("_n")
    n_zeros = n - F.count("*")
    mean_y = F.sum(y).cast("double") / n
    return points.groupBy(*by).agg(
        F.coalesce(n, F.lit(0)).alias("n"),
        F.count("*").alias("n_rows"),
        (F.lit(0) if span else F.min(x)).alias("first_x"),
        (n - 1 if span else F.max(x)).alias("last_x"),
        (F.max("_sum_x").cast("double") / n).alias("mean_x"),
        mean_y.alias("mean_y"),
        (_range_sum_of_squares(n) if span else F.sum(F.pow(dx, 2)) / n / n).alias("xx"),
        (F.sum(dx * F.col(y)).cast("double") / n).alias("xy"),
        (F.sum(F.pow(dy, 2)) / n / n + n_zeros * mean_y * mean_y).alias("yy"),
        ((F.min(y) < F.max(y)) | ((n_zeros > 0) & (F.max(y) != 0))).alias("varies"),
    )


def _range_sum_of_squares(n: Column) -> Column:
    """Return the sum of squared deviations of 0, 1, ..., n - 1 from their mean."""
    return (F.pow(n, 3) - n) / 12


def _predict_at(x: Column) -> Column:
    return F.col("intercept") + F.col("slope") * x


def _error_metrics(error: Column, series_mean: Column) -> list[Column]:
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    return [
        mae.alias("mae"),
        F.try_divide(mae, series_mean).alias("relative_mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]
