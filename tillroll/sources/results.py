"""Store named results in a folder, each as a plain Parquet, ORC, JSON or CSV dataset that any tool can read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently
from tillroll.sources.clean_csv import CSV_OPTIONS
from tillroll.sources.folders import APPEND_MARKER, SUCCESS_MARKER, Folder

WRITE_MODES = ("overwrite", "append")


class IncompleteResultError(RuntimeError):
    """Raised when a result is missing or only partially written."""


def validate_write_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is ``overwrite`` or ``append``."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )


class ResultStore:
    """Reads and writes datasets at ``<folder>/<name>``, and never returns a partially written result."""

    def __init__(self, spark: SparkSession, folder: str, format: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.format = format
        self._options = {**CSV_OPTIONS, "inferSchema": True} if format == "csv" else {}
        self._schemas: dict[str, StructType] = {}

    def is_finished(self, name: str) -> bool:
        """Return whether the result exists and all writes to it have completed."""
        result_folder = self._folder_of(name)
        return result_folder.has(SUCCESS_MARKER) and not result_folder.has(
            APPEND_MARKER
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored result."""
        self._require_finished(name)
        return self.spark.read.load(
            f"{self.folder}/{name}",
            self.format,
            self._schemas.get(name),
            **self._options,
        )

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Overwrite or append to a single result, and return it read back from storage.

        The previous version stays readable until its replacement is complete.
        """
        validate_write_mode(mode)
        result_folder = self._folder_of(name)
        if mode == "overwrite":
            result_folder.replace(
                lambda path: df.write.save(path, self.format, **self._options)
            )
        else:
            if result_folder.names():
                self._require_finished(name)
            result_folder.set_marker(APPEND_MARKER)
            df.write.save(result_folder.path, self.format, mode, **self._options)
            result_folder.clear_marker(APPEND_MARKER)
        self._schemas[name] = df.schema
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], mode: str = "overwrite"
    ) -> dict[str, DataFrame]:
        """Write several results concurrently using :meth:`write`."""
        writes = [partial(self.write, name, df, mode) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _folder_of(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}")

    def _require_finished(self, name: str) -> None:
        if not self.is_finished(name):
            raise IncompleteResultError(
                f"{self.folder}/{name} is missing or half-written; write it anew"
            )


def write_result_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    format: str = "parquet",
    mode: str = "overwrite",
) -> dict[str, DataFrame]:
    """Write one dataset per result to ``folder``, and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    return ResultStore(spark, folder, format).write_all(tables, mode)
