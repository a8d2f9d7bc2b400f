"""Connected components of an edge list, and selection of a representative row for each component."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import size_aware_join
from tillroll.session import materialize

LINKS_PER_CONTRACTION = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(node, parent)`` edges, returning one row per non-root node.

    The output ``parent`` is the root: the smallest node in the component. Each task first contracts about a million
    edges locally; small-star and large-star steps (Kiveris et al., 2014) then alternate until only stars remain.
    """
    input_edges = materialize(input_edges.select("node", "parent"))
    coalesced = input_edges.coalesce(input_edges.count() // LINKS_PER_CONTRACTION + 1)
    edges = coalesced.mapInArrow(_contract_partition, "node bigint, parent bigint")
    for step in cycle([_small_star, _large_star]):
        edges = materialize(edges)
        hubs = materialize(_find_unconverged_nodes(edges))
        if hubs.isEmpty():
            return edges
        edges = step(edges, hubs).distinct()


def with_component_representatives(
    nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``, to rows of ``(node, first_id, digest)``.

    ``leads`` flags each component's single representative; null ids sort last and ``digest`` breaks ties.
    """
    with_root = size_aware_join(nodes, components, ["node"], "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    leaders = with_root.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.count("parent").alias("n_linked")
    )
    joined = size_aware_join(
        with_root, leaders.filter(F.col("n_linked") > 0), ["root"], "left"
    )
    is_representative = F.isnull("leader") | (F.col("leader.digest") == F.col("digest"))
    component_id = F.coalesce("leader.first_id", "first_id")
    return joined.select(
        *nodes.columns,
        component_id.alias("component_id"),
        is_representative.alias("leads"),
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)``, given an in-memory edge list."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_CONTRACTION:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    parents = nodes[
        local_connected_components(*endpoint_indices.reshape(2, -1), len(nodes))
    ]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the hubs (nodes with a parent and at least one other edge), each with its smallest parent."""
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("hub"), "parent"
    )
    node_stats = endpoints.groupBy("hub").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.filter(
        (F.col("lowest") < F.col("hub")) & (F.col("degree") > 1)
    ).drop("degree")


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Reattach each hub's children to its smallest parent."""
    joined = size_aware_join(
        edges.withColumn("hub", F.col("parent")), hubs, ["hub"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Reattach each hub's other parents to its smallest parent."""
    joined = size_aware_join(
        edges.withColumn("hub", F.col("node")), hubs, ["hub"], "left"
    )
    node = F.when(F.col("lowest") < F.col("parent"), F.col("parent")).otherwise(
        F.col("node")
    )
    return joined.select(
        node.alias("node"), F.coalesce("lowest", "parent").alias("parent")
    )
