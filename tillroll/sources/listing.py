"""List and open a folder's files on the executors. Unlike a scan, the resulting DataFrame includes empty files."""

from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import task_count
from tillroll.sources.folders import Folder

_FILES_PER_BATCH = 10_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``file_size`` for a folder or a single file, excluding files that Spark ignores."""
    file_system, location = Folder(spark, path).for_tasks()

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_info = file_system.get_file_info(location)
        entries = (
            [path_info]
            if path_info.is_file
            else file_system.get_file_info(fs.FileSelector(location))
        )
        for start in range(0, len(entries), _FILES_PER_BATCH):
            if files := [
                entry
                for entry in entries[start : start + _FILES_PER_BATCH]
                if entry.is_file
            ]:
                names, sizes = zip(*((file.base_name, file.size) for file in files))
                yield pa.record_batch({"file_name": names, "file_size": sizes})

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_entries, "file_name string, file_size bigint"
    )
    return files_df.filter(~F.col("file_name").rlike(r"\A[._]|\._COPYING_\z"))


def with_first_line(files: DataFrame, path: str) -> DataFrame:
    """Add each file's first non-empty line as the binary column ``first_line``, without reading the whole file."""
    repartitioned = files.repartition(task_count(files.sparkSession), "file_name")
    return repartitioned.withColumn(
        "first_line", _read_first_line(*Folder(files.sparkSession, path).for_tasks())
    )


def _read_first_line(file_system: fs.FileSystem, location: str) -> Column:
    folder = (
        location.rpartition("/")[0]
        if file_system.get_file_info(location).is_file
        else location
    )

    def read_line(file_name: str) -> bytes | None:
        with BufferedReader(
            file_system.open_input_stream(f"{folder}/{file_name}")
        ) as lines:
            return next(
                filter(
                    None,
                    (line.removesuffix(b"\n").removesuffix(b"\r") for line in lines),
                ),
                None,
            )

    @F.arrow_udf("binary")
    def read_first_lines(file_names: pa.Array) -> pa.Array:
        return pa.array(map(read_line, file_names.to_pylist()), pa.binary())

    return read_first_lines("file_name")
