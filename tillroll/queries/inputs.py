"""Shared helpers for reading query inputs and creating result stores."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses.cleaning import (
    CLEANING_INPUT_COLUMNS,
    clean_transactions,
    filter_sales_lines,
)
from tillroll.session import materialize, new_work_folder
from tillroll.sources.results import ResultStore
from tillroll.sources.tables import read_table


def read_raw_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw invoice lines, optionally selecting only ``columns``."""
    return read_table(spark, data_dir, "invoice_lines", *columns)


def clean(spark: SparkSession, data_dir: str, by_invoice: bool = False) -> DataFrame:
    """Return the clean lines as a lazy plan for single-pass queries; ``by_invoice`` partitions by invoice."""
    return clean_transactions(
        read_raw_lines(spark, data_dir, *CLEANING_INPUT_COLUMNS), by_invoice=by_invoice
    )


def materialize_clean_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the selected columns of the clean lines for queries that read them multiple times."""
    return materialize(clean(spark, data_dir).select(*columns))


def sales(spark: SparkSession, data_dir: str, by_invoice: bool = False) -> DataFrame:
    """Return the clean lines with a non-negative total."""
    return filter_sales_lines(clean(spark, data_dir, by_invoice))


def new_store(spark: SparkSession) -> ResultStore:
    """Create an empty result store in the shared work folder."""
    return ResultStore(spark, new_work_folder(spark, "results"))
