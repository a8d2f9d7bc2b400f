"""Spark session utilities: shared scratch space, parallelism and concurrency."""

import atexit
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def local_session(
    cores: int | str = "*",
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session. None of these settings is required for correctness."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillroll")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the column expressions that a function returns, per SparkContext.

    Building a large expression takes hundreds of JVM calls, which a stream would repeat for every micro-batch.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args: Hashable) -> Result:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no configured output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, unless it is already materialized.

    Later reads see the same rows in the same partitions, even after the loss of an executor.
    """
    if df not in _materialized:
        shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so repeated reads of a large table can prune columns.

    Later reads see the same rows but, unlike with :func:`materialize`, partitioning is not preserved.
    """
    path = new_work_folder(df.sparkSession, "columns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that is compute-intensive relative to its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that small stages do not leave executors idle.

    Returns their results in order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, **steps: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and :func:`materialize` independent DataFrames concurrently and return them keyed by name."""
    dfs = run_concurrently(
        spark, *(lambda step=step: materialize(step()) for step in steps.values())
    )
    return dict(zip(steps, dfs))
