"""Parquet tables written in numbered, idempotent batches.

Rows are stored under ``<partition>=<value>/batch=<n>``, so a batch reads only the partitions it affects. Each batch
depends only on earlier batches, is staged and then moved into place, and becomes visible once its commit is logged.
"""

import uuid
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.joins import semi_join_stored, anti_join_stored
from tillroll.schemas import BIGINT, conform_to_schema, schema_of
from tillroll.session import materialize, task_count
from tillroll.sources.folders import UNFINISHED, Folder

# Number of consecutive batch IDs per epoch.
EPOCH_BATCHES = 32

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchLog:
    """A log of increasing batch IDs, stored as marker files grouped by epoch to avoid listing all of them."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def has(self, batch: int) -> bool:
        """Return whether the batch ID is in the log."""
        return self._folder.has(f"{batch // EPOCH_BATCHES}/{batch}")

    def add(self, batch: int) -> None:
        """Add a batch ID to the log."""
        self._folder.set_marker(f"{batch // EPOCH_BATCHES}/{batch}")

    def latest(self) -> int | None:
        """Return the highest batch ID, or None if the log is empty."""
        for epoch in sorted(self._folder.names(), key=int, reverse=True):
            if batch_ids := self._folder.names(epoch):
                return max(map(int, batch_ids))
        return None


class BatchTable:
    """An append-only table, partitioned by a date or integer column, or by epoch by default.

    Files are sorted by ``order``, so scans that filter on those columns can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str = "epoch",
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self.order = order
        self.finished = BatchLog(spark, f"{path}/_finished")
        self._folder = Folder(spark, path)

    def read(
        self, partitions: Collection | None = None, before: int | None = None
    ) -> DataFrame:
        """Read committed rows with their ``batch`` ID, optionally only from ``partitions`` or IDs below ``before``."""
        schema = schema_of(self.schema, batch=BIGINT)
        latest = self.finished.latest()
        if partitions is None:
            paths = [self._folder.path]
        else:
            names = (
                f"{self.partition}={NULL_PARTITION if value is None else value}"
                for value in partitions
            )
            paths = [
                f"{self._folder.path}/{name}"
                for name in names
                if latest is not None and self._folder.has(name)
            ]
        if latest is None or not paths:
            return self.spark.createDataFrame(
                pa.Table.from_pylist([], to_arrow_schema(schema)), schema
            )
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        max_batch = latest if before is None else min(latest, before - 1)
        return rows.filter(F.col("batch") <= max_batch).select(schema.names)

    def read_near(self, rows: DataFrame, batch: int) -> DataFrame:
        """Read the batches before ``batch``, pruned to the partitions present in ``rows``."""
        is_first_batch = self.finished.latest() is None
        partition_values = (
            [] if is_first_batch else rows.select(self.partition).distinct().collect()
        )
        return self.read([value for (value,) in partition_values], batch)

    def append(self, batch: int, rows: DataFrame, laid_out: bool = False) -> None:
        """Append a batch unless it is already committed. A retry resumes from the last completed step.

        Set ``laid_out`` to skip the shuffle when each task already holds only a few of the table's partitions.
        """
        if self.finished.has(batch):
            return
        staging_dir = f"{UNFINISHED}/{batch}"
        if not self._folder.has(staging_dir):
            rows = conform_to_schema(rows, self.schema)
            attempt_dir = f"{staging_dir}-{uuid.uuid4().hex}"
            if self.partition == "epoch":
                rows = rows.withColumn("epoch", F.lit(batch // EPOCH_BATCHES))
            elif not laid_out:
                rows = rows.repartitionByRange(
                    task_count(self.spark), self.partition, *self.order
                )
            rows = rows.sortWithinPartitions(self.partition, *self.order)
            rows.write.parquet(
                f"{self._folder.path}/{attempt_dir}", partitionBy=self.partition
            )
            self._folder.move(attempt_dir, staging_dir)
        for name in self._folder.names(staging_dir):
            if name.startswith(f"{self.partition}="):
                self._folder.move(f"{staging_dir}/{name}", f"{name}/batch={batch}")
        self.finished.add(batch)

    def append_unseen(
        self, batch: int, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose key is not in any earlier batch. ``rows`` must be unique on ``keys``.

        Equal keys must have equal ``partition`` values, as only the partitions of ``rows`` are searched.
        """
        new_rows = rows = materialize(rows)
        if self.finished.latest() is not None:
            new_rows = materialize(
                anti_join_stored(rows, self.read_near(rows, batch), keys)
            )
        self.append(batch, new_rows)
        return new_rows


class TotalsTable:
    """Running totals per key. A batch upserts only the keys it changes, and the latest row per key is current.

    If key cardinality grows with the data, pass a key column as ``partition`` so a batch reads only the partitions
    it changes. Otherwise the first batch of each epoch writes a full snapshot, and only the latest epoch is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: StructType,
        measures: StructType,
        partition: str = "epoch",
    ):
        self.keys = keys.names
        self.measures = measures.names
        sort_columns = [name for name in self.keys if name != partition]
        self.versions = BatchTable(
            spark, path, schema_of(keys, measures), partition, sort_columns
        )

    def read(self) -> DataFrame:
        """Return the current totals for each key."""
        return self._latest(
            self._last_epoch()
            if self.versions.partition == "epoch"
            else self.versions.read()
        )

    def add(self, batch: int, deltas: DataFrame) -> None:
        """Add the measures in ``deltas`` to each key's totals, unless the batch is already committed."""
        if self.versions.finished.has(batch):
            return
        totals = self._summed(deltas)
        latest_batch = self.versions.finished.latest()
        if latest_batch is not None:
            totals = materialize(totals)
            by_epoch = self.versions.partition == "epoch"
            stored = (
                self._last_epoch()
                if by_epoch
                else self.versions.read_near(totals, batch)
            )
            if not by_epoch or batch // EPOCH_BATCHES == latest_batch // EPOCH_BATCHES:
                stored = semi_join_stored(stored, totals, self.keys)
            totals = self._summed(self._latest(stored).unionByName(totals))
        self.versions.append(batch, totals)

    def _last_epoch(self) -> DataFrame:
        return self.versions.read(
            [(self.versions.finished.latest() or 0) // EPOCH_BATCHES]
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(self.keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in self.measures)
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.keys).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.measures)
        )
