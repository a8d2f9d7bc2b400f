"""Base class for streaming jobs, providing ordered batch processing and recovery after a restart."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.schemas import FEED_LINES
from tillroll.session import task_count, temporary_setting
from tillroll.sources.batches import BatchLog
from tillroll.sources.folders import Folder

# By default Spark ignores files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

# By default Spark lists a backlog with one task per file, which takes longer than reading the files.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class BatchOrderError(RuntimeError):
    """Raised when out-of-order batches or rows would cause data loss or duplicates."""


class StreamJob(ABC):
    """A streaming job that owns ``folder``, which holds its tables and checkpoint so they are backed up together.

    Spark replays a batch with the same ID if the query stopped before committing it.
    Every write is keyed by batch ID, so each input row takes effect exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._started = BatchLog(spark, f"{self.folder}/batches/started")
        self._finished = BatchLog(spark, f"{self.folder}/batches/finished")
        self._checkpoint = Folder(spark, f"{self.folder}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. IDs increase from 0; a replay completes an interrupted batch and is otherwise a no-op."""
        if self._finished.has(batch_id):
            return
        if not self._started.has(batch_id):
            self._require_turn(batch_id)
            self._started.add(batch_id)
        self._process(batch_df, batch_id)
        self._finished.add(batch_id)

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream new files with trigger interval ``every`` (e.g. ``1 hour``), or with ``availableNow`` if omitted."""
        latest_id = self._started.latest()
        if (
            not self._checkpoint.has("offsets")
            and latest_id is not None
            and latest_id >= 0
        ):
            raise BatchOrderError(
                f"{self.folder} holds batches whose numbers a new stream would use again"
            )
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self._source(reader, landing_dir)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self._checkpoint.path).start()

    def catch_up(self, landing_dir: str) -> None:
        """Process everything that has landed since the last run, then stop."""
        with temporary_setting(
            self.spark, LISTING_TASKS_SETTING, str(task_count(self.spark))
        ):
            self.start(landing_dir).awaitTermination()

    @abstractmethod
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to the job's tables. Must be idempotent, even after a failure at any point."""

    def _source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return reader.schema(FEED_LINES).parquet(landing_dir, recursiveFileLookup=True)

    def _require_turn(self, batch_id: int) -> None:
        latest_id = self._started.latest()
        if latest_id is None:
            return
        if batch_id < latest_id:
            raise BatchOrderError(
                f"batch {batch_id} comes too late: {self.folder} already holds batch {latest_id}"
            )
        if not self._finished.has(latest_id):
            raise BatchOrderError(
                f"batch {latest_id} was stopped midway; apply it again before batch {batch_id}"
            )
