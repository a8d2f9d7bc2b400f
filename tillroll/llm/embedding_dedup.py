"""Embedding deduplication by blocked cosine similarity within k-means cells, keeping one representative per group.

Identical vectors are deduplicated before comparison, and a cell's core points are linked without computing dot
products, so large duplicate clusters take linear time. Each block emits link counts and a spanning forest
instead of every matching pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.llm.components import (
    connected_components,
    local_connected_components,
    with_component_representatives,
)
from tillroll.llm.documents import size_aware_join
from tillroll.llm.vector_cells import (
    CellIndex,
    place_in_cells,
    hash_bucket,
    to_unit_vectors,
)
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize

TILE_ROWS = 1024

_BLOCK = ("cell", "down", "across")
_FINDINGS = ("node", "parent", "n_links")


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    index: CellIndex = CellIndex(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows with the same ``within`` value whose ``embedding`` cosine similarity is at least ``threshold``.

    There are no false positives; recall depends on ``index``. Returns one row per input row: ``vec_id``,
    ``n_links`` (the number of other directly linked rows, including duplicates), ``component_id`` (the minimum
    ``vec_id`` in the connected component, or null if all are null) and ``kept`` (true when the two ids match).

    Null, empty and zero vectors are never linked, nor are vectors with a null or non-finite element or a null
    ``within`` value. Vectors of different dimensions are never linked to each other. Other columns are ignored.
    """
    keyed = _with_cell_and_digest(vectors, within)
    by_vector = keyed.filter(F.isnotnull("digest")).groupBy("digest", "cell", "vector")
    points = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
    )
    points = materialize(points.withColumn("node", F.monotonically_increasing_id()))

    assignments = place_in_cells(points.drop("first_id"), threshold, index)
    links = materialize(
        _find_block_links(assignments, threshold, tile_rows).unionByName(
            _find_core_links(assignments)
        )
    )
    components = connected_components(links.filter(F.col("node") != F.col("parent")))

    clustered = with_component_representatives(
        points.select("node", "first_id", "digest", "weight"), components
    )
    with_counts = clustered.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0))
    digest_results = with_counts.select(
        "digest", "component_id", (n_links + F.col("weight") - 1).alias("n_links")
    )
    rows = size_aware_join(
        keyed.select("vec_id", "digest"),
        digest_results.filter(n_links > 0),
        ["digest"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    is_representative = F.col("vec_id").eqNullSafe(component_id)
    return rows.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def _with_cell_and_digest(vectors: DataFrame, within: str | None) -> DataFrame:
    """Assign each row an initial ``cell`` and, if it is linkable, a 128-bit ``digest`` of its cell and vector."""
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_linkable = (
        F.isnotnull(group) & is_finite & F.exists(vector, lambda value: value != 0)
    )
    cell = F.concat_ws(":", F.hex(group.cast("string")), F.size(vector))
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), cell, vector)) for seed in (1, 2))
    )
    return vectors.select("vec_id", cell, vector, F.when(is_linkable, digest)).toDF(
        "vec_id", "cell", "vector", "digest"
    )


def _find_core_links(assignments: DataFrame) -> DataFrame:
    core = assignments.filter("is_core").select("cell", "node", "weight")
    totals = core.groupBy("cell").agg(
        F.min("node").alias("parent"), F.sum("weight").alias("total")
    )
    n_links = F.col("total") - F.col("weight")
    return lookup_join(core, totals, ["cell"]).select(
        "node", "parent", n_links.alias("n_links")
    )


def _find_block_links(
    assignments: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare every tile of resident points with every tile of non-core points in the same cell.

    Routing metadata (a point's home cell and the cells where it is non-core) is computed without the vector
    column, then cogrouped with the vectors by block.
    """
    n_row_tiles, n_col_tiles = (
        F.ceil(F.col(size_col) / tile_rows) for size_col in ("n_residents", "n_outer")
    )
    row_tile = F.when(F.col("is_resident"), hash_bucket(n_row_tiles))
    col_tile = F.when(~F.col("is_core"), hash_bucket(n_col_tiles))
    tile_columns = {
        "own_down": row_tile,
        "own_across": col_tile,
        "n_down": n_row_tiles,
        "n_across": n_col_tiles,
    }
    tiled = assignments.withColumns(tile_columns)

    node_window = Window.partitionBy("node")
    home_cell = F.max(F.when(F.isnotnull("own_down"), F.col("cell"))).over(node_window)
    probed_cells = F.collect_list(
        F.when(F.isnotnull("own_across"), F.col("cell"))
    ).over(node_window)
    routes = _group_by_block(
        tiled.withColumns({"home": home_cell, "visited": probed_cells}),
        "node",
        "home",
        "visited",
    )
    axis_flags = (
        F.col(f"own_{axis}").eqNullSafe(F.col(axis)).alias(f"is_{axis}")
        for axis in ("down", "across")
    )
    blocks = _group_by_block(tiled, "node", "weight", "vector", *axis_flags).cogroup(
        routes
    )
    schema = ", ".join(f"{name} bigint" for name in _FINDINGS)
    return blocks.applyInArrow(
        lambda points, routes: _compare_block_vectors(
            *_split_block_rows(points, routes), threshold
        ),
        schema,
    )


def _group_by_block(tiled: DataFrame, *columns: Column | str) -> GroupedData:
    """Replicate each row to its tiles' blocks (only once where the two tiles intersect) and group by block."""
    row_tile = F.col("own_down")
    col_tile = F.col("own_across")
    all_row_tiles, all_col_tiles = (
        F.sequence(F.lit(0), F.col(count_col) - 1)
        for count_col in ("n_down", "n_across")
    )
    resident_blocks = F.transform(
        all_col_tiles,
        lambda tile: F.struct(row_tile.alias("down"), tile.alias("across")),
    )
    non_core_blocks = F.transform(
        all_row_tiles,
        lambda tile: F.struct(tile.alias("down"), col_tile.alias("across")),
    )
    replicated = tiled.filter(F.col("n_across") > 0).select(
        "*", F.inline(F.array_union(resident_blocks, non_core_blocks))
    )
    replicated = replicated.dropna(subset=["down", "across"]).select(*_BLOCK, *columns)
    return replicated.toDF(*replicated.columns).groupBy(*_BLOCK)


def _split_block_rows(points: pa.Table, routes: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a block's resident and non-core rows. Both inputs must have one row per point in the block."""
    points = points.sort_by("node")
    routes = routes.sort_by("node")
    residents = points.append_column("visited", routes["visited"]).filter(
        points["is_down"]
    )
    return residents, points.append_column("home", routes["home"]).filter(
        points["is_across"]
    )


def _compare_block_vectors(
    residents: pa.Table, non_core: pa.Table, threshold: float
) -> pa.Table:
    if not len(residents) or not len(non_core):
        return pa.table({name: np.empty(0, np.int64) for name in _FINDINGS})
    left, right = np.nonzero(
        to_unit_vectors(residents) @ to_unit_vectors(non_core).T >= threshold
    )
    is_canonical = _canonical_link_mask(residents, non_core, left, right)
    left = left[is_canonical]
    right = right[is_canonical]

    nodes, node_indices = np.unique(
        np.concatenate([residents["node"], non_core["node"]]), return_inverse=True
    )
    src = node_indices[left]
    dst = node_indices[len(residents) + right]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, non_core["weight"].to_numpy()[right])
    np.add.at(n_links, dst, residents["weight"].to_numpy()[left])
    return pa.table(
        [nodes, nodes[local_connected_components(src, dst, len(nodes))], n_links],
        _FINDINGS,
    ).filter(n_links > 0)


def _canonical_link_mask(
    residents: pa.Table, non_core: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Mask out duplicate links. A pair occurs twice if each point is a non-core row in the other's home cell."""
    home_cells = non_core["home"].combine_chunks().dictionary_encode()
    probed_cells = residents["visited"].combine_chunks()
    is_probed = np.zeros((len(residents), len(home_cells.dictionary) + 1), bool)
    is_probed[
        probed_cells.value_parent_indices(),
        pc.index_in(probed_cells.flatten(), home_cells.dictionary).fill_null(-1),
    ] = True

    is_duplicated = is_probed[left, home_cells.indices.to_numpy()[right]]
    return ~is_duplicated | (
        residents["node"].to_numpy()[left] < non_core["node"].to_numpy()[right]
    )
