"""Sample-based partitioning that co-locates the rows of each key in partitions of bounded size.

The sample only affects load balancing: every row is shuffled, and no result depends on the sample.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on
from tillroll.session import task_count

SAMPLE_SHARE = 1 / 1024
TASK_ROWS = 1 << 19

# Sample counts up to this value may be noise, so they never mark a key as hot.
_FEW_DRAWS = 8


@dataclass(frozen=True)
class Spread:
    """A partitioning plan: the task count, the hashes of hot keys, and the sampled row count per ``group``.

    A key is hot if it has over a quarter of the average rows per task, so there are at most four per task.
    """

    keys: Sequence[str]
    group: Column
    n_tasks: int
    hot_keys: Sequence[int]
    draws: pa.Table

    @classmethod
    def estimate(
        cls,
        source: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        group: str | None = None,
    ) -> "Spread":
        """Estimate a partitioning plan for ``prepare(source)``, applying ``prepare`` to a sample only.

        ``group`` names a low-cardinality column, such as a date, that is functionally dependent on the keys.
        """
        group_col = F.lit("all") if group is None else F.col(group)
        sample = prepare(source.sample(SAMPLE_SHARE, seed=0))
        key_counts = sample.groupBy(
            group_col.alias("_group"), F.xxhash64(*keys).alias("_key")
        ).count()
        stats = (
            key_counts.groupBy("_group")
            .agg(F.sum("count").alias("_size"), F.max("count").alias("_most"))
            .toArrow()
        )
        n_sampled = int(stats["_size"].to_numpy().sum())
        n_tasks = max(
            task_count(source.sparkSession),
            math.ceil(n_sampled / SAMPLE_SHARE / TASK_ROWS),
        )
        hot_threshold = max(n_sampled // (4 * n_tasks), _FEW_DRAWS)
        hot_keys = []
        if (stats["_most"].to_numpy() > hot_threshold).any():
            hot_keys = [
                key
                for (key,) in key_counts.filter(F.col("count") > hot_threshold)
                .select("_key")
                .collect()
            ]
        return cls(
            keys,
            group_col,
            n_tasks,
            hot_keys,
            stats.select(["_group", "_size"]).sort_by("_group"),
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is too frequent for :meth:`deal`."""
        return F.xxhash64(*self.keys).isin(list(self.hot_keys))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Shuffle all rows of a key to one ``_task``. Each group gets consecutive tasks in proportion to its size."""
        sizes = self.draws["_size"].to_numpy()
        offsets = rows.sparkSession.createDataFrame(
            self.draws.append_column("_before", [np.cumsum(sizes) - sizes])
        )
        position = F.col("_before") * self.n_tasks + F.pmod(
            F.xxhash64(*self.keys), F.col("_size") * self.n_tasks
        )
        task = F.coalesce(
            F.floor(position / max(int(sizes.sum()), 1)),
            F.pmod(F.hash("_group"), F.lit(self.n_tasks)),
        )
        joined_df = join_on(
            rows.withColumn("_group", self.group),
            F.broadcast(offsets),
            ["_group"],
            "left",
        )
        return joined_df.select(
            *rows.columns, task.cast("int").alias("_task")
        ).repartitionById(self.n_tasks, "_task")
