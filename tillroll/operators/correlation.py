"""Pearson correlation matrices in long format."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_COLUMN_STATS = ("mean", "variance", "low", "high")
_COLUMN_STATS_TYPE = pa.struct(dict.fromkeys(_COLUMN_STATS, pa.float64()))
_SUMMARY_SCHEMA = pa.schema(
    {
        "pair": pa.int64(),
        "n": pa.int64(),
        "x": _COLUMN_STATS_TYPE,
        "y": _COLUMN_STATS_TYPE,
        "covariance": pa.float64(),
    }
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``correlation`` for every (``row_name``, ``column_name``) in a single pass over ``df``.

    Nulls are dropped pairwise. The correlation is null if either column is constant on the remaining rows,
    where Spark's ``corr`` would raise an error or return floating-point noise.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))

    # Compute partial aggregates per partition, then merge the few resulting rows for each column pair.
    partials = numeric_df.mapInArrow(
        _summarise_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )

    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    means = {"dx": F.col("x.mean"), "dy": F.col("y.mean")}
    mean_deltas = {
        name: mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for name, mean in means.items()
    }

    def pool_moment(moment_col: str, left_delta_col: str, other: str) -> Column:
        return F.sum(n * (F.col(moment_col) + F.col(left_delta_col) * F.col(other)))

    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    denominator = F.sqrt(
        pool_moment("x.variance", "dx", "dx") * pool_moment("y.variance", "dy", "dy")
    )
    pearson = F.try_divide(pool_moment("covariance", "dx", "dy"), denominator)
    clamped = F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson)))
    finite_partials = partials.withColumns(
        {**mean_deltas, "in_all_tasks": F.sum("covariance").over(pair_window)}
    ).dropna()
    correlations = finite_partials.groupBy("pair").agg(
        F.sum(n).alias("n"), clamped.alias("correlation")
    )

    entries = [
        {"pair": pair_id, "row_name": row_name, "column_name": column_name}
        for pair_id, (x, y) in enumerate(pairs)
        for row_name, column_name in sorted({(x, y), (y, x)})
    ]
    matrix = df.sparkSession.createDataFrame(pa.Table.from_pylist(entries))
    return matrix.join(correlations, "pair", "left").fillna({"n": 0}).drop("pair")


@dataclass(frozen=True)
class _Moments:
    """Mergeable statistics for a column pair: row count, means, summed ``products`` of deviations, min and max."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Moments":
        mean = values.mean(axis=1)
        deviations = values - mean[:, None]
        products = np.einsum("ik,jk->ij", deviations, deviations)
        return cls(
            values.shape[1], mean, products, values.min(axis=1), values.max(axis=1)
        )

    def __add__(self, other: "_Moments") -> "_Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _Moments(n, self.mean + delta * (other.n / n), products, low, high)

    def as_row(self, pair_id: int) -> dict:
        column_stats = zip(
            self.mean, self.products.diagonal() / self.n, self.low, self.high
        )
        x, y = (dict(zip(_COLUMN_STATS, stats)) for stats in column_stats)
        return {
            "pair": pair_id,
            "n": self.n,
            "x": x,
            "y": y,
            "covariance": self.products[0, 1] / self.n,
        }


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition to one summary row per column pair with non-null observations.

    The equivalent SQL aggregation has over a hundred fields and runs slowly.
    """
    totals: dict[int, _Moments] = {}
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        valid_masks = [
            column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        for pair_id, (x, y) in enumerate(
            combinations_with_replacement(range(len(values)), 2)
        ):
            both_valid = valid_masks[x] & valid_masks[y]
            if both_valid.any():
                moments = _Moments.of(values[[x, y]].compress(both_valid, axis=1))
                totals[pair_id] = (
                    totals[pair_id] + moments if pair_id in totals else moments
                )
    if totals:
        yield pa.RecordBatch.from_pylist(
            [total.as_row(pair_id) for pair_id, total in totals.items()],
            _SUMMARY_SCHEMA,
        )
