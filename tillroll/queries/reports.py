"""Queries that run complete analysis stages and persist their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import analysis
from tillroll.plans.ingest import CLEAN_TABLE
from tillroll.plans.long_form import figures
from tillroll.queries import (
    calendar,
    customers,
    inputs,
    invoices,
    profile,
    rank_tests,
    returns,
    trends,
)


def _unpivot_metrics_sql(
    result_name: str, result_sql: str, key_columns: str, metrics: str
) -> str:
    metric_names = metrics.split()
    values_sql = ", ".join(f'"{metric}"::DOUBLE' for metric in metric_names)
    return f"""
    SELECT '{result_name}' AS result_name, concat_ws('|', {key_columns or "''"}) AS item, unnest({metric_names}) AS measure,
        unnest([{values_sql}]) AS value
    FROM ({result_sql})
    """


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics of the seven-section descriptive report and persist its thirteen tables."""
    store = inputs.new_store(spark)
    clean_df = store.write(CLEAN_TABLE, inputs.clean(spark, data_dir))
    return analysis.run_stage("report", clean_df, store)["descriptive_report"]


DESCRIPTIVE_REPORT_SQL = "UNION ALL".join(
    _unpivot_metrics_sql(*section)
    for section in [
        (
            "dataset_info",
            profile.DATASET_INFO_SQL,
            "column_name",
            "place n_rows n_columns n_nulls",
        ),
        (
            "describe_numeric",
            profile.DESCRIBE_NUMERIC_SQL,
            "column_name",
            "n mean std minimum p25 p50 p75 maximum",
        ),
        (
            "country_share",
            customers.COUNTRY_SHARE_SQL,
            "place, country",
            "n_customers percent",
        ),
        (
            "top_customers",
            customers.TOP_CUSTOMERS_SQL,
            "customer_id",
            "place total_spend",
        ),
        (
            "customer_spend_summary",
            customers.CUSTOMER_SPEND_SUMMARY_SQL,
            "",
            "n_customers mean_spend p25 p75",
        ),
        (
            "top_countries",
            customers.TOP_COUNTRIES_SQL,
            "ranking, country",
            "place metric",
        ),
        (
            "mean_line_by_weekday",
            calendar.MEAN_LINE_BY_WEEKDAY_SQL,
            "weekday",
            "n_lines mean_line mean_rounded",
        ),
        (
            "daily_invoice_summary",
            calendar.DAILY_INVOICE_SUMMARY_SQL,
            "",
            "n_days mean_invoices min_invoices max_invoices",
        ),
        (
            "mean_daily_invoices",
            calendar.MEAN_DAILY_INVOICES_SQL,
            "grouped_by, label",
            "n_days mean_invoices mean_rounded",
        ),
        (
            "special_period_invoices",
            calendar.SPECIAL_PERIOD_INVOICES_SQL,
            "special_period, year",
            "n_invoices",
        ),
        (
            "return_summary",
            returns.RETURN_SUMMARY_SQL,
            "grain",
            "n amount mean minimum maximum p25 p75 return_ratio",
        ),
        (
            "top_return_customers",
            returns.TOP_RETURN_CUSTOMERS_SQL,
            "ranking, customer_id",
            "place amount n_groups",
        ),
        (
            "top_return_countries",
            returns.TOP_RETURN_COUNTRIES_SQL,
            "ranking, country",
            "place amount n_groups",
        ),
    ]
)


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of the five overview charts and persist one dataset per chart."""
    return analysis.run_stage(
        "charts", inputs.clean(spark, data_dir), inputs.new_store(spark)
    )["chart_datasets"]


CHART_DATASETS_SQL = f"""
SELECT 'country_pie' AS chart, country AS x, place::VARCHAR AS series, "percent" AS value
FROM ({customers.COUNTRY_SHARE_SQL})
UNION ALL SELECT 'timeline', invoice_ts::VARCHAR, '', mean_total FROM ({invoices.INVOICE_TIMELINE_SQL})
UNION ALL SELECT 'histogram', bin::VARCHAR, '', n_invoices FROM ({invoices.INVOICE_HISTOGRAM_SQL})
UNION ALL SELECT 'heatmap', weekday, time_of_day, count(DISTINCT invoice_no)
FROM ({invoices.INVOICE_TOTALS_SQL}) GROUP BY weekday, time_of_day
UNION ALL SELECT 'period_bars', special_period, '', mean_invoices
FROM ({invoices.SPECIAL_PERIOD_YEARLY_MEAN_SQL})
"""


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine stages from raw lines, persist the results and return each result's row count."""
    return analysis.full_analysis(
        spark, inputs.read_raw_lines(spark, data_dir), inputs.new_store(spark).folder
    )


def rerun_selected_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back three reports after a partial run, a resumed run and an append-mode run.

    Returns each stored metric with its row count in ``copies``.
    """
    store = inputs.new_store(spark)
    analysis.full_analysis(
        spark, inputs.read_raw_lines(spark, data_dir), store.folder, ["clean", "tests"]
    )
    analysis.full_analysis(spark, None, store.folder, ["tests", "trend", "forecast"])
    analysis.full_analysis(spark, None, store.folder, ["forecast"], mode="append")
    metrics = figures(
        {
            name: store.read(name)
            for name in ("kruskal_report", "linear_model_report", "forecast_report")
        }
    )
    by_metric = metrics.groupBy("result_name", "item", "measure")
    return by_metric.agg(F.max("value").alias("value"), F.count("*").alias("copies"))


_REPORT_FIGURES_SQL = "UNION ALL".join(
    _unpivot_metrics_sql(*report)
    for report in [
        (
            "kruskal_report",
            rank_tests.KRUSKAL_REPORT_SQL,
            "factor",
            "n_groups n_invoices h dof p_value",
        ),
        (
            "linear_model_report",
            trends.LINEAR_MODEL_REPORT_SQL,
            "",
            "n_days slope intercept r_squared f_statistic p_value first_fit last_fit",
        ),
        (
            "forecast_report",
            trends.FORECAST_REPORT_SQL,
            "",
            "n_train n_test slope intercept mae relative_mae mse rmse",
        ),
    ]
)

RERUN_SELECTED_STAGES_SQL = f"""
SELECT *, CASE result_name WHEN 'forecast_report' THEN 2 ELSE 1 END::BIGINT AS copies
FROM ({_REPORT_FIGURES_SQL})
"""
