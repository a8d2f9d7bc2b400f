"""Percentile bootstrap confidence intervals for group means (Efron, 1979), for groups of any size.

Each group is aggregated to value counts and split into chunks with a bounded number of distinct values. Each
chunk independently computes its share of a resample's draws and samples them. This avoids replicating rows
per resample while keeping every resample exactly the size of its group.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.operators.distribution import value_counts
from tillroll.operators.ordering import with_running_totals
from tillroll.session import materialize, task_count

CHUNK_VALUES = 2048
DRAWS_PER_BATCH = 1 << 17

# Up to this many rows per distinct value, sampling rows directly is cheaper than drawing multinomial counts.
MAX_COPIES_FOR_DIRECT_SAMPLING = 12


def mean_bootstrap_ci(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_boot: int = 1000,
    level: float = 0.95,
    seed: int = 42,
    chunk_values: int = CHUNK_VALUES,
) -> DataFrame:
    """Return ``n``, the ``mean`` of ``value_col`` and its confidence interval (``ci_low``, ``ci_high``) per group.

    Sampling depends only on the seed and the group's key and values, not on row order or partitioning.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    chunks = materialize(_build_chunks(df, keys, value_col, seed, chunk_values))
    group_cols = [*keys, "n", "mean"]

    n_values = F.col("n_values")
    constant_ci = chunks.filter(n_values == 1).select(
        *group_cols, F.array("mean", "mean").alias("bounds")
    )
    single_chunk_ci = chunks.filter(n_values.between(2, chunk_values)).select(
        *group_cols, _resample_chunk(n_boot, quantiles)
    )
    multi_chunk_ci = (
        chunks.filter(n_values > chunk_values)
        .select(
            *group_cols, F.posexplode(_resample_chunk(n_boot)).alias("resample", "part")
        )
        .groupBy(*group_cols, "resample")
        .agg(F.sum("part").alias("resample_mean"))
        .groupBy(*group_cols)
        .agg(F.percentile("resample_mean", quantiles))
    )
    bounds = F.col("bounds")
    return (
        constant_ci.union(single_chunk_ci)
        .union(multi_chunk_ci)
        .select(*group_cols, bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
    )


def _build_chunks(
    df: DataFrame, keys: Sequence[str], value_col: str, seed: int, chunk_values: int
) -> DataFrame:
    """Split each group's sorted value counts into chunks, each with its ``start`` row offset in the group."""
    counts = value_counts(df, value_col, keys).withColumns(
        {"amount": F.col(value_col) * F.col("n"), "values": F.lit(1)}
    )
    cumulative = with_running_totals(
        counts, [value_col], ["n", "amount", "values"], keys
    )
    sorted_counts = F.sort_array(
        F.collect_list(F.struct(F.col(value_col).cast("double").alias("value"), "n"))
    )
    return (
        cumulative.withColumn("run", F.floor(F.col("values_before") / chunk_values))
        .repartition(task_count(df.sparkSession), *keys, "run")
        .groupBy(*keys, "run", "n_all", "amount_all", "values_all")
        .agg(F.min("n_before").alias("start"), sorted_counts.alias("tallies"))
        .select(
            *keys,
            F.col("n_all").alias("n"),
            (F.col("amount_all").cast("double") / F.col("n_all")).alias("mean"),
            F.col("values_all").alias("n_values"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1).alias("seed"),
            "start",
            F.col("tallies.value").alias("values"),
            F.col("tallies.n").alias("copies"),
        )
    )


def _resample_chunk(n_boot: int, quantiles: Sequence[float] | None = None) -> Column:
    """Return a chunk's contribution to each resample mean, or only the ``quantiles`` of those if given."""
    positions = np.arange(n_boot)

    @F.arrow_udf(ArrayType(DoubleType()))
    def resample(
        seeds: pa.Array,
        sizes: pa.Array,
        starts: pa.Array,
        values: pa.Array,
        frequencies: pa.Array,
    ) -> pa.Array:
        results = []
        for row, (seed, n, start) in enumerate(
            zip(seeds.to_pylist(), sizes.to_pylist(), starts.to_pylist())
        ):
            counts = frequencies[row].values.to_numpy()
            draw_counts = _count_draws_below(
                start + counts.sum(), n, n_boot, seed
            ) - _count_draws_below(start, n, n_boot, seed)
            rng = np.random.default_rng([seed, start])
            contributions = (
                _resample_sums(values[row].values.to_numpy(), counts, draw_counts, rng)
                / n
            )
            if quantiles:
                contributions = np.interp(
                    np.multiply(quantiles, n_boot - 1),
                    positions,
                    np.sort(contributions),
                )
            results.append(contributions)
        return pa.array(results, pa.list_(pa.float64()))

    return resample("seed", "n", "start", "values", "copies")


def _count_draws_below(position: int, n: int, n_boot: int, seed: int) -> np.ndarray:
    """Count how many of each resample's ``n`` draws fall in the first ``position`` rows of the sorted group.

    The row range is repeatedly bisected and its draws are split binomially, seeded by the bounds of the
    range. All chunks therefore compute consistent counts without coordination.
    """
    low, high = 0, n
    n_below = np.zeros(n_boot, np.int64)
    n_in_range = np.full(n_boot, n)
    while low < position < high:
        middle = (low + high) // 2
        n_left = np.random.default_rng([seed, low, high]).binomial(
            n_in_range, (middle - low) / (high - low)
        )
        if position <= middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_in_range = n_in_range - n_left
    return n_below + n_in_range if position >= high else n_below


def _resample_sums(
    values: np.ndarray,
    counts: np.ndarray,
    draw_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """For each entry of ``draw_counts``, sample that many rows with replacement and return their sum."""
    n_rows = counts.sum()
    rows = (
        np.repeat(values, counts)
        if n_rows <= MAX_COPIES_FOR_DIRECT_SAMPLING * len(values)
        else None
    )
    batch_size = max(1, DRAWS_PER_BATCH // len(values if rows is None else rows))
    sums = np.zeros(len(draw_counts))
    nonempty_resamples = np.flatnonzero(draw_counts)
    for start in range(0, len(nonempty_resamples), batch_size):
        resamples = nonempty_resamples[start : start + batch_size]
        sizes = draw_counts[resamples]
        if rows is None:
            sums[resamples] = rng.multinomial(sizes, counts / n_rows) @ values
        else:
            sampled = rows.take(rng.integers(n_rows, size=sizes.sum()))
            sums[resamples] = np.add.reduceat(sampled, sizes.cumsum() - sizes)
    return sums
