"""Ingest CSV exports as they land, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillroll.schemas import BIGINT, LINE_FIELDS, TEXT, schema_of
from tillroll.session import run_concurrently
from tillroll.sources.batches import BatchTable
from tillroll.sources.exports import (
    TEXT_OPTIONS,
    validate_exports,
    read_headers,
    with_file_metadata,
)
from tillroll.sources.listing import list_files
from tillroll.streaming.job import StreamJob

FILE_SCHEMA = schema_of(file_name=TEXT, file_id=BIGINT)


class ExportLoader(StreamJob):
    """Appends the valid records of each new file, and quarantines the rest with a rejection reason.

    Producers must publish files atomically, for example by renaming them from a dot-prefixed temporary name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        record_schema = schema_of(FILE_SCHEMA, schema_of(record_no=BIGINT), LINE_FIELDS)
        self.records = BatchTable(spark, f"{self.folder}/records", record_schema)
        self.refused_files = BatchTable(
            spark,
            f"{self.folder}/quarantine/refused_files",
            schema_of(FILE_SCHEMA, reason=TEXT),
        )
        self.rejected_records = BatchTable(
            spark,
            f"{self.folder}/quarantine/rejected_records",
            schema_of(FILE_SCHEMA, line=TEXT, reason=TEXT),
        )
        self._landing: str | None = None

    def read(self) -> DataFrame:
        return self.records.read().drop("file_name", "batch")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a micro-batch but contributes no rows to it.
        empty_files = (
            list_files(self.spark, self._landing)
            .filter(F.col("file_size") == 0)
            .select("file_name")
        )
        new_empty_files = empty_files.join(
            self.refused_files.read(before=batch_id), "file_name", "left_anti"
        )
        headers = read_headers(
            batch_df.select("file_name").distinct().union(new_empty_files),
            self._landing,
        )
        exports = validate_exports(batch_df, headers)
        run_concurrently(
            self.spark,
            lambda: self.records.append(batch_id, exports.records_by_file()),
            lambda: self.refused_files.append(batch_id, exports.refused_files()),
            lambda: self.rejected_records.append(batch_id, exports.rejected_records()),
        )

    def _source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        self._landing = landing_dir
        return with_file_metadata(reader.options(**TEXT_OPTIONS).text(landing_dir))
