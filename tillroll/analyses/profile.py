"""Data profiling for the clean table: schema, size, and exact or approximate summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.distribution import QUARTILES, describe
from tillroll.operators.rows import drop_missing, add_missing_labels

NUMERIC_COLUMNS = ("quantity", "unit_price", "total")


def dataset_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, plus the table's dimensions."""
    n_rows = F.count("*")
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("place"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            n_rows.alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            (n_rows - F.count(field.name)).alias("n_nulls"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def describe_numeric(
    clean: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column, including returns."""
    # Quantities and prices repeat, so pre-aggregate identical rows before the unpivot multiplies the row count.
    value_counts = clean.groupBy(*columns).agg(F.count("*").alias("_n_lines"))
    unpivoted = value_counts.unpivot("_n_lines", list(columns), "column_name", "value")
    stats = describe(unpivoted, "value", ["column_name"], n_rows="_n_lines")
    summary = add_missing_labels(stats, "column_name", columns, zeros=["n"])
    min_max_columns = {
        name: F.col(name).cast("double") for name in ("minimum", "maximum")
    }
    return summary.withColumns(min_max_columns).drop("amount")


def approx_quartiles(
    clean: DataFrame,
    group_col: str = "country",
    columns: Sequence[str] = NUMERIC_COLUMNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's quartiles per group, with a relative rank error of at most ``rank_error``."""
    percentiles = list(QUARTILES.values())
    accuracy = round(1 / rank_error)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(
                F.col(name).cast("double"), percentiles, accuracy
            ).alias("quartiles"),
        )
        for name in columns
    ]
    per_group = (
        drop_missing(clean, [group_col])
        .groupBy(group_col)
        .agg(F.array(*sketches).alias("columns"))
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        per_group.select(group_col, F.inline("columns"))
        .filter(F.col("n") > 0)
        .select(group_col, "column_name", "n", *quartiles)
    )


def approx_distinct_counts(clean: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count lines and estimate distinct customers and invoices per country and calendar month.

    The HyperLogLog sketches have ``2 ** sketch_bits`` registers; at 15 the standard error is under 0.6%.
    """

    def estimate_distinct_count(name: str) -> Column:
        # Hash the values first: the sketch skips empty strings, which should count as a distinct value.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits))

    month_start = F.trunc(F.col("invoice_ts").cast("date"), "month").alias(
        "month_start"
    )
    return (
        drop_missing(clean, ["country", "invoice_ts"])
        .groupBy("country", month_start)
        .agg(
            F.count("*").alias("n_lines"),
            estimate_distinct_count("customer_id").alias("customers"),
            estimate_distinct_count("invoice_no").alias("invoices"),
        )
    )
