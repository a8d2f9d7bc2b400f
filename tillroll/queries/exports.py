"""Queries on CSV exports from other sales desks, archived in the ``export_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import file_audit
from tillroll.plans import ingest
from tillroll.session import new_work_folder
from tillroll.sources.landing import split_into_deliveries, land_export_files
from tillroll.sources.tables import read_table
from tillroll.streaming.exports import ExportLoader

WAVES = 3


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all exports into one typed table, numbered in file order."""
    return ingest.ingest_exports(spark, *_unpack_exports(spark, data_dir))


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports, write them as UTF-8 CSV and return the reloaded lines."""
    return ingest.clean_exports(spark, *_unpack_exports(spark, data_dir))


def read_export_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each description in the exports, reading only that column."""
    return ingest.count_export_descriptions(spark, *_unpack_exports(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's load status, rejected record count and whether it is a duplicate."""
    return file_audit.audit_export_files(read_table(spark, data_dir, "export_files"))


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export records incrementally, restarting the stream for each delivery of files."""
    folder = new_work_folder(spark, "export-stream")
    landing_folder = f"{folder}/landing"
    loader = ExportLoader(spark, f"{folder}/output")
    for delivery in split_into_deliveries(
        read_table(spark, data_dir, "export_files"), "file_id", WAVES
    ):
        land_export_files(delivery, landing_folder)
        loader.catch_up(landing_folder)
    return loader.read()


def _unpack_exports(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Extract the archived files to a new input folder; return its path and a sibling output path."""
    folder = new_work_folder(spark, "exports")
    land_export_files(read_table(spark, data_dir, "export_files"), f"{folder}/input")
    return f"{folder}/input", f"{folder}/output"
