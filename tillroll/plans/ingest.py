"""Ingestion jobs that load exports into the raw and clean tables and quarantine invalid data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_transactions,
    filter_unreadable_lines,
)
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize, run_concurrently
from tillroll.sources.clean_csv import read_clean_csv, write_clean_csv
from tillroll.sources.exports import read_csv_columns, read_exports
from tillroll.sources.results import ResultStore

RAW_TABLE = "raw_lines"
CLEAN_TABLE = "clean_transactions"
CLEAN_CSV = "clean_csv"
DESCRIPTION_COUNTS = "description_counts"
REFUSED_FILES = "quarantine/refused_files"
REJECTED_RECORDS = "quarantine/rejected_records"
UNREADABLE_DATES = "quarantine/unreadable_dates"
FILES_WITHOUT_DESCRIPTION = "quarantine/files_without_description"


def ingest_exports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the raw line table from a folder of CSV exports and return it.

    Rejected files and records are quarantined with their rejection reasons.
    """
    exports = read_exports(spark, input_folder)
    store = ResultStore(spark, output_folder)
    raw, *_ = run_concurrently(
        spark,
        lambda: store.write(RAW_TABLE, exports.transactions()),
        lambda: store.write(REFUSED_FILES, exports.refused_files()),
        lambda: store.write(REJECTED_RECORDS, exports.rejected_records()),
    )
    return raw


def store_clean_table(
    raw: DataFrame, store: ResultStore, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the clean table and the quarantine of unparseable dates; return the stored clean table."""
    clean, _ = run_concurrently(
        store.spark,
        lambda: store.write(
            CLEAN_TABLE, clean_transactions(raw, rules, by_invoice=True)
        ),
        lambda: _quarantine_dates(raw, store),
    )
    return clean


def clean_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean a folder of Latin-1 exports, write them as UTF-8 CSV and return the reloaded lines."""
    raw = ingest_exports(spark, input_folder, output_folder)
    path, _ = run_concurrently(
        spark,
        lambda: write_clean_csv(
            clean_transactions(raw, rules), f"{output_folder}/{CLEAN_CSV}"
        ),
        lambda: _quarantine_dates(raw, ResultStore(spark, output_folder)),
    )
    return read_clean_csv(spark, path)


def count_export_descriptions(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write and return ``n_lines`` per description in the exports, and report files missing that column."""
    records, skipped_files = read_csv_columns(spark, input_folder, ["Description"])
    counts = (
        records.dropna().groupBy("Description").count().toDF("description", "n_lines")
    )
    tables = {DESCRIPTION_COUNTS: counts, FILES_WITHOUT_DESCRIPTION: skipped_files}
    return ResultStore(spark, output_folder).write_all(tables)[DESCRIPTION_COUNTS]


def _quarantine_dates(raw: DataFrame, store: ResultStore) -> None:
    """Quarantine lines with unparseable dates. Unlike cleaning, this parses each distinct string only once."""
    invalid_dates = filter_unreadable_lines(
        materialize(raw.select("invoice_date").distinct())
    )
    store.write(
        UNREADABLE_DATES, lookup_join(raw, invalid_dates, ["invoice_date"], "left_semi")
    )
