"""Analysis stages. Each takes one DataFrame and returns named results that share intermediate computations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analyses import (
    classifiers,
    countries,
    customers,
    invoices,
    profile,
    rank_tests,
    returns,
    sale_periods,
    segments,
    trading_days,
    trends,
    vocabulary,
)
from tillroll.analyses.cleaning import filter_sales_lines
from tillroll.functions.amounts import sum_amounts
from tillroll.operators.classification import (
    classification_report,
    confusion_matrix,
    knn_classify,
)
from tillroll.operators.regression import forecast_holdout
from tillroll.plans.long_form import figures, plotted_points
from tillroll.session import materialize, materialize_concurrently, run_concurrently

Results = dict[str, DataFrame]


@dataclass(frozen=True)
class Options:
    """Model parameters. If ``silhouette_sample`` is None, the exact silhouette is computed over all customers."""

    neighbours: int = 14
    segments: int = 3
    test_fraction: float = 0.2
    max_words: int = 200
    silhouette_sample: int | None = None


def report(clean: DataFrame, options: Options) -> Results:
    """Build the thirteen descriptive report tables and a long-format table of all their metrics."""
    line_sections, invoice_sections = run_concurrently(
        clean.sparkSession,
        lambda: _line_sections(clean),
        lambda: _invoice_sections(clean),
    )
    sections = line_sections | invoice_sections
    return {"descriptive_report": figures(sections), **sections}


def _line_sections(clean: DataFrame) -> Results:
    return materialize_concurrently(
        clean.sparkSession,
        dataset_info=lambda: profile.dataset_info(clean),
        describe_numeric=lambda: profile.describe_numeric(clean),
        return_summary=lambda: returns.return_summary(clean),
    )


def _invoice_sections(clean: DataFrame) -> Results:
    """Build ten tables from one scan that sums each invoice's sales and keeps its distinct return amounts separate."""
    spark, total = clean.sparkSession, F.col("total")
    day = F.col("invoice_ts").cast("date").alias("invoice_ts")
    grain = [
        "customer_id",
        "invoice_no",
        "country",
        day,
        "weekday",
        "year",
        "special_period",
    ]
    amount = (
        F.when(F.max(total) >= 0, sum_amounts(total))
        .otherwise(F.max(total))
        .alias("total")
    )
    return_key = F.when(total >= 0, 0).otherwise(total).alias("kind")
    aggregated = materialize(
        clean.groupBy(*grain, return_key).agg(amount, F.count("*").alias("n_lines"))
    )

    sales = filter_sales_lines(aggregated)
    return_groups = returns.aggregate_returns(aggregated).select(*returns.GROUP_KEY)
    spend = customers.compute_customer_spend(sales).withColumnRenamed(
        "total_spend", "total"
    )
    shared = materialize_concurrently(
        spark, daily=lambda: trading_days.daily_revenue(sales), spend=lambda: spend
    )
    return materialize_concurrently(
        spark,
        customer_spend_summary=lambda: customers.customer_spend_summary(
            shared["spend"]
        ),
        country_share=lambda: countries.country_share(aggregated),
        top_countries=lambda: countries.top_countries(sales, n_lines="n_lines"),
        top_return_customers=lambda: returns.top_returners(
            return_groups, "customer_id"
        ),
        top_return_countries=lambda: returns.top_returners(return_groups, "country"),
        mean_line_by_weekday=lambda: trading_days.mean_line_by_weekday(
            sales, "n_lines"
        ),
        special_period_invoices=lambda: sale_periods.special_period_invoices(sales),
        top_customers=lambda: customers.top_customers(shared["spend"]),
        daily_invoice_summary=lambda: trading_days.daily_invoice_summary(
            shared["daily"]
        ),
        mean_daily_invoices=lambda: trading_days.mean_daily_invoices(shared["daily"]),
    )


def charts(clean: DataFrame, options: Options) -> Results:
    """Build the datasets for the five overview charts, with bootstrap confidence intervals for error bands."""
    # No chart needs a finer grain than invoice and country, so pre-aggregate to scan the lines only once.
    grain = [*invoices.INVOICE_KEY, *invoices.CALENDAR_LABELS, "country"]
    aggregated = materialize(
        clean.groupBy(grain).agg(sum_amounts("total").alias("total"))
    )
    totals = materialize(invoices.invoice_totals(aggregated).drop("n_lines"))
    datasets = materialize_concurrently(
        clean.sparkSession,
        country_pie=lambda: countries.country_share(aggregated),
        timeline=lambda: invoices.mean_total_with_interval(totals, "invoice_ts"),
        histogram=lambda: invoices.invoice_histogram(totals),
        heatmap=lambda: invoices.weekday_daypart_pivot(totals),
        period_bars=lambda: invoices.special_period_yearly_interval(totals),
    )
    return {
        "chart_datasets": plotted_points(datasets),
        **{f"charts/{name}": df for name, df in datasets.items()},
    }


def tests(clean: DataFrame, options: Options) -> Results:
    """Run Kruskal-Wallis tests on invoice totals by weekday, sale period and export country."""
    return {"kruskal_report": rank_tests.kruskal_report(clean)}


def trend(clean: DataFrame, options: Options) -> Results:
    """Compute daily revenue, its linear trend and line-level correlations."""
    sales = filter_sales_lines(clean)
    results = materialize_concurrently(
        clean.sparkSession,
        daily_revenue=lambda: trading_days.daily_revenue(sales),
        line_correlations=lambda: trends.line_correlations(sales),
    )
    return {
        **results,
        "linear_model_report": trends.linear_model_report(results["daily_revenue"]),
    }


def knn(clean: DataFrame, options: Options) -> Results:
    """Evaluate a k-nearest neighbours classifier that predicts a sales line's time of day."""
    problem = classifiers.build_holdout_problem(
        filter_sales_lines(clean),
        options.neighbours,
        test_fraction=options.test_fraction,
    )
    matrix = materialize(confusion_matrix(knn_classify(*problem)))
    return {"knn_confusion_matrix": matrix, "knn_report": classification_report(matrix)}


def segmentation(clean: DataFrame, options: Options) -> Results:
    """Segment customers with k-means and report feature correlations, the elbow curve and cluster quality."""
    features = materialize(customers.customer_features(filter_sales_lines(clean)))
    points = segments.build_customer_points(features)
    results = materialize_concurrently(
        clean.sparkSession,
        customer_correlations=lambda: segments.customer_correlations(features),
        kmeans_elbow=lambda: segments.elbow_curve(points),
        kmeans_segments=lambda: segments.build_customer_kmeans(points).segments(
            options.segments
        ),
    )
    summary = segments.segmentation_report(
        results["kmeans_segments"], options.silhouette_sample
    )
    return {**results, "segmentation_report": summary}


def forecast(clean: DataFrame, options: Options) -> Results:
    """Fit the revenue trend on earlier trading days and evaluate it on a holdout of later days."""
    daily = trading_days.revenue_series(filter_sales_lines(clean))
    holdout = materialize(forecast_holdout(daily, test_fraction=options.test_fraction))
    return {
        "forecast_holdout": holdout,
        "forecast_report": trends.forecast_report(holdout),
    }


def words(raw: DataFrame, options: Options) -> Results:
    """Compute word cloud weights from the raw descriptions."""
    return {"word_cloud_weights": vocabulary.word_cloud_weights(raw, options.max_words)}


@dataclass(frozen=True)
class Stage:
    """A stage's compute function, the results listed in the run summary, and whether it reads raw lines."""

    compute: Callable[[DataFrame, Options], Results]
    reported: Sequence[str]
    reads_raw: bool = False


ANALYSIS_STAGES = {
    "report": Stage(report, ["descriptive_report"]),
    "charts": Stage(charts, ["chart_datasets"]),
    "tests": Stage(tests, ["kruskal_report"]),
    "trend": Stage(
        trend, ["daily_revenue", "linear_model_report", "line_correlations"]
    ),
    "knn": Stage(knn, ["knn_confusion_matrix", "knn_report"]),
    "segments": Stage(
        segmentation,
        [
            "customer_correlations",
            "kmeans_elbow",
            "kmeans_segments",
            "segmentation_report",
        ],
    ),
    "forecast": Stage(forecast, ["forecast_holdout", "forecast_report"]),
    "words": Stage(words, ["word_cloud_weights"], reads_raw=True),
}
