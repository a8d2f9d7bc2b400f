"""Write archived files and feed rows to the landing folders watched by the ingest and streaming jobs."""

import uuid
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.folders import Folder


def land_export_files(archive: DataFrame, folder: str) -> None:
    """Write each row's ``csv_bytes`` unchanged to ``<folder>/<file_id>.csv``, from the executors.

    The original file name is ignored, as it may not be unique or safe. Each file is written under a hidden
    temporary name and then renamed, so readers never see a partial file and task retries are idempotent.
    """
    file_system, path = Folder(archive.sparkSession, folder).for_tasks()
    file_system.create_dir(path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["csv_bytes"]
            ):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                file_system.move(temp_path, f"{path}/{file_id}.csv")
            yield batch.select(["file_id"])

    written_ids = archive.select("file_id", "csv_bytes").mapInArrow(
        write_files, "file_id bigint"
    )
    written_ids.write.save(format="noop", mode="append")


def land_feed_rows(df: DataFrame, folder: str) -> None:
    """Write feed rows to a landing folder as one Parquet subfolder that becomes visible to streams atomically."""
    Folder(df.sparkSession, f"{folder}/delivery-{uuid.uuid4().hex}").replace(
        df.write.parquet
    )


def split_into_deliveries(
    df: DataFrame, sequence_col: str, num_parts: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_parts`` similarly sized, ascending ranges of a non-null integer column."""
    quantiles = [i / num_parts for i in range(1, num_parts)]
    (boundaries,) = (
        df.agg(F.percentile_approx(sequence_col, quantiles, 100)).first()
        if quantiles
        else ([],)
    )
    parts = []
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        part = df if lower is None else df.filter(F.col(sequence_col) > lower)
        parts.append(
            part if upper is None else part.filter(F.col(sequence_col) <= upper)
        )
    return parts
