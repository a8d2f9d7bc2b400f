"""Partition similar vectors into small cells with hierarchical spherical k-means.

Each vector is assigned to the cell of its nearest centroid (its primary cell) and replicated to neighbouring
cells that are close enough to contain a match. Each oversized cell is fitted on its own bounded sample on the
executors, so the number of cells scales with the data and centroids are never collected or broadcast.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.session import materialize

ROWS_PER_CHUNK = 8192
KMEANS_ROUNDS = 12

# A cell retaining this fraction of its parent is one dense cluster. It is left unsplit and compared in tiles.
_UNSPLITTABLE_SHARE = 0.9


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into cells.

    A cell with more than ``cell_size`` primary rows is split into at most ``max_branches`` children, fitted
    on a sample of about ``sample_size`` rows.

    ``border_reach`` is the replication margin around a cell boundary, in standard deviations of the offset
    across that boundary between two vectors at the similarity threshold. At 1, a single split has about 99%
    recall for such pairs, and higher recall for more similar ones. An infinite margin gives full recall.
    """

    cell_size: int = 512
    max_branches: int = 256
    sample_size: int = 8192
    border_reach: float = 1.0


def to_unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the ``vector`` column as a float64 matrix with L2-normalised rows."""
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def place_in_cells(points: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Return one row for each point's primary cell and one for each cell it is replicated to.

    ``points`` must have ``digest``, ``vector`` and an initial ``cell``. In the output, ``is_resident`` flags
    the primary row. ``is_core`` flags primary rows so close to their centroid that any two of them meet
    ``threshold``. ``n_residents`` and ``n_outer`` count the cell's primary and non-core rows respectively.
    """
    defaults = {
        "is_resident": F.lit(True),
        "is_core": F.lit(False),
        "parent_size": F.lit(float("inf")),
    }
    assigned = points.withColumns(defaults)
    leaf_dfs = []
    n_non_core_primary = F.col("n_loose")
    is_oversized = (n_non_core_primary > index.cell_size) & (
        n_non_core_primary < _UNSPLITTABLE_SHARE * F.col("parent_size")
    )
    while True:
        sizes = materialize(_cell_sizes(assigned))
        with_sizes = lookup_join(assigned.drop("parent_size"), sizes, ["cell"])
        leaf_dfs.append(
            with_sizes.filter(~is_oversized & (F.col("n_residents") > 0)).drop(
                "n_loose", "parent_size"
            )
        )
        if sizes.filter(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        oversized = with_sizes.filter(is_oversized).withColumn(
            "parent_size", n_non_core_primary.cast("double")
        )
        assigned = materialize(
            _split_oversized_cells(oversized, assigned.columns, threshold, index)
        )


def hash_bucket(n_buckets: Column) -> Column:
    """Return a deterministic bucket in ``[0, n_buckets)`` from the hash of ``digest`` and ``cell``."""
    return F.pmod(F.xxhash64("digest", "cell"), n_buckets)


def _cell_sizes(assigned: DataFrame) -> DataFrame:
    is_primary = F.col("is_resident")
    is_core = F.col("is_core")
    return assigned.groupBy("cell").agg(
        F.count_if(is_primary).alias("n_residents"),
        F.count_if(is_primary & ~is_core).alias("n_loose"),
        F.count_if(~is_core).alias("n_outer"),
        F.max("parent_size").alias("parent_size"),
    )


def _split_oversized_cells(
    oversized: DataFrame, columns: list[str], threshold: float, index: CellIndex
) -> DataFrame:
    """Split each cell by fitting centroids and replicating them to every chunk of its rows.

    A single-chunk cell is fitted in the task that assigns its rows, which avoids shuffling its sample again.
    """
    n_rows = F.col("n_residents") + F.col("n_outer") - F.col("n_loose")
    is_sampled = F.col("is_resident") & (
        hash_bucket(F.col("n_residents")) < index.sample_size
    )
    oversized = oversized.withColumns(
        {"n_chunks": F.ceil(n_rows / ROWS_PER_CHUNK), "is_sampled": is_sampled}
    )
    samples = oversized.filter(F.col("is_sampled") & (F.col("n_chunks") > 1))
    models = (
        samples.select("cell", "n_chunks", "parent_size", "digest", "vector")
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_model_table(sample, threshold, index),
            "cell string, n_chunks bigint, centroids binary, slack double",
        )
    )
    replicated_models = models.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )
    chunks = oversized.select(
        *columns, "is_sampled", hash_bucket(F.col("n_chunks")).alias("chunk")
    )
    cogrouped = chunks.groupBy("cell", "chunk").cogroup(
        replicated_models.groupBy("cell", "chunk")
    )
    schema = chunks.select(columns).schema
    return cogrouped.applyInArrow(
        lambda rows, model: _split_chunk(rows, model, threshold, index), schema
    )


def _fit_model_table(sample: pa.Table, threshold: float, index: CellIndex) -> pa.Table:
    centroids, margin = _fit_centroids(sample, threshold, index)
    model = sample.select(["cell", "n_chunks"])[:1]
    return model.append_column(
        "centroids", pa.array([centroids.tobytes()])
    ).append_column("slack", pa.array([margin]))


def _split_chunk(
    chunk: pa.Table, model: pa.Table, threshold: float, index: CellIndex
) -> pa.Table:
    rows = chunk.drop_columns(["is_sampled", "chunk"])
    if len(rows) and len(model):
        return _assign_to_cells(
            rows,
            np.frombuffer(model["centroids"][0].as_py()),
            model["slack"][0].as_py(),
            threshold,
        )
    sample = chunk.filter(chunk["is_sampled"])
    return (
        _assign_to_cells(rows, *_fit_centroids(sample, threshold, index), threshold)
        if len(sample)
        else rows
    )


def _fit_centroids(
    sample: pa.Table, threshold: float, index: CellIndex
) -> tuple[np.ndarray, float]:
    """Return the centroids of a cell's children and the replication margin around their boundaries."""
    vectors = to_unit_vectors(sample.sort_by("digest"))
    n_clusters = 1 + int(2 * sample["parent_size"][0].as_py() / index.cell_size)
    centroids = _deduplicate_centroids(
        vectors[: min(n_clusters, index.max_branches)], threshold
    )
    for _ in range(KMEANS_ROUNDS):
        sums = (
            np.eye(len(centroids))[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = _deduplicate_centroids(
            np.divide(sums, norms, out=centroids, where=norms > 0), threshold
        )

    # Scale the margin by effective dimensionality: the offset to a match spans all directions a cell varies in.
    residuals = vectors - centroids[(vectors @ centroids.T).argmax(axis=1)]
    scatter = residuals.T @ residuals
    effective_dims = max(
        np.trace(scatter) ** 2 / max(np.square(scatter).sum(), np.finfo(float).tiny), 1
    )
    return centroids, index.border_reach * np.sqrt(
        max(2 - 2 * threshold, 1e-12) / effective_dims
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that duplicate an earlier one, so a large group of near-duplicates stays in one cell."""
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _assign_to_cells(
    rows: pa.Table, centroids: np.ndarray, margin: float, threshold: float
) -> pa.Table:
    vectors = to_unit_vectors(rows)
    centroids = centroids.reshape(-1, vectors.shape[1])
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1)
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-12))
    row_idx, child_idx = np.nonzero(
        (max_cosine[:, None] - cosines) / centroid_distances[nearest] <= margin
    )

    is_primary = rows["is_resident"].to_numpy()[row_idx] & (
        child_idx == nearest[row_idx]
    )
    is_core = is_primary & (max_cosine[row_idx] > np.sqrt((1 + threshold) / 2) + 1e-9)
    cells = pa.array(
        [f"{rows['cell'][0].as_py()}/{i}" for i in range(len(centroids))]
    ).take(child_idx)
    replicated = dict(zip(rows.column_names, rows.take(row_idx).columns))
    return pa.table(
        {**replicated, "cell": cells, "is_resident": is_primary, "is_core": is_core},
        rows.schema,
    )
