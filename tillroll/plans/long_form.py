"""Unpivot results with different schemas into one long-format table for spreadsheets and run comparisons."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.analyses.invoices import DAYPART_COLUMNS

# Key columns of each result. Results that are not listed have a single row.
RESULT_KEYS = {
    "dataset_info": ["column_name"],
    "describe_numeric": ["column_name"],
    "country_share": ["place", "country"],
    "top_customers": ["customer_id"],
    "top_countries": ["ranking", "country"],
    "mean_line_by_weekday": ["weekday"],
    "mean_daily_invoices": ["grouped_by", "label"],
    "special_period_invoices": ["special_period", "year"],
    "return_summary": ["grain"],
    "top_return_customers": ["ranking", "customer_id"],
    "top_return_countries": ["ranking", "country"],
    "kruskal_report": ["factor"],
}


def figures(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric metrics into ``result_name``, ``item`` (the row key), ``measure`` and ``value``."""
    return _union_all(_unpivot_metrics(name, df) for name, df in results.items())


def plotted_points(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data points of the five overview charts as ``chart``, ``x``, ``series`` and ``value``."""
    cells = (
        charts["heatmap"]
        .toDF("weekday", *DAYPART_COLUMNS)
        .unpivot("weekday", None, "daypart", "n")
    )

    def select_points(
        chart: str,
        df: DataFrame,
        x_col: str,
        value_col: str,
        series: Column | None = None,
    ) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            F.col(x_col).cast("string").alias("x"),
            (F.lit("") if series is None else series.cast("string")).alias("series"),
            F.col(value_col).cast("double").alias("value"),
        )

    return _union_all(
        [
            select_points(
                "country_pie",
                charts["country_pie"],
                "country",
                "percent",
                F.col("place"),
            ),
            select_points("timeline", charts["timeline"], "invoice_ts", "mean_total"),
            select_points("histogram", charts["histogram"], "bin", "n_invoices"),
            select_points("heatmap", cells.dropna(), "weekday", "n", F.col("daypart")),
            select_points(
                "period_bars", charts["period_bars"], "special_period", "mean_invoices"
            ),
        ]
    )


def _unpivot_metrics(name: str, df: DataFrame) -> DataFrame:
    key_columns = RESULT_KEYS.get(name, [])
    measures = [
        field.name
        for field in df.drop(*key_columns).schema
        if isinstance(field.dataType, NumericType)
    ]
    wide = df.select(
        F.lit(name).alias("result_name"),
        F.concat_ws("|", *key_columns).alias("item"),
        *(F.col(measure).cast("double") for measure in measures),
    )
    return wide.unpivot(["result_name", "item"], measures, "measure", "value")


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
