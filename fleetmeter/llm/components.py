"""Connected components from per-tile link summaries, without materializing the full edge list.

A *node* represents a group of exact duplicates and is identified by a 64-bit hash. Each tile's
task emits one row per linked node, with the smallest node reachable within the tile and the number
of rows it links to in that tile. These summaries are then merged across tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    least,
    lit,
    posexplode,
)

from fleetmeter.operators.skew import measured
from fleetmeter.sources.workspace import materialize, materialize_and_release

TILE_LINKS_SCHEMA = "node bigint, reaches bigint, n_links bigint"

_EDGES_PER_TASK = 1_000_000


def summarize_tile_links(
    link_matrix: np.ndarray, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Compute each linked node's local root and link count within a tile.

    ``link_matrix`` must mark each link between the two ``(node, copies)`` tables exactly once.
    """
    node_ids = np.concatenate([left["node"], right["node"]])
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    n_links = np.zeros(len(nodes), np.int64)
    counts = [
        link_matrix @ right["copies"].to_numpy(),
        left["copies"].to_numpy() @ link_matrix,
    ]
    np.add.at(n_links, node_indices, np.concatenate(counts))

    rows, columns = np.nonzero(link_matrix)
    edges = np.stack([node_indices[rows], node_indices[len(left) + columns]])
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    summary = pa.table({"node": nodes, "reaches": nodes[parents], "n_links": n_links})
    return summary.filter(n_links > 0)


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to a DataFrame with a ``node`` column.

    ``links`` is the output of ``summarize_tile_links`` for all tiles. Rows with the same node link
    to each other, and rows with a null node have no links. ``component_id`` is the smallest id in
    the component, and is null only if all of its ids are null. ``node`` is replaced with the
    component's root node.
    """
    links = materialize_and_release(links)
    roots = find_component_roots(links.select("node", "reaches"))
    self_links = df.filter("node IS NOT NULL").selectExpr(
        "node", f"{id_column} AS first", "1L AS n_links"
    )
    combined = self_links.unionByName(links.drop("reaches"), True).unionByName(
        roots, True
    )
    nodes = combined.groupBy("node").agg(
        F.min("first").alias("first"),
        (F.sum("n_links") - 1).alias("n_links"),
        coalesce(F.min("root"), "node").alias("root"),
    )
    linked_nodes = materialize(nodes.filter("n_links > 0"))
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    labels = linked_nodes.drop("first").join(measured(component_ids), "root")
    return df.join(measured(labels), "node", "left").select(
        *(name for name in df.columns if name != "node"),
        coalesce("root", "node").alias("node"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", id_column).alias("component_id"),
    )


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. The number of iterations is logarithmic in the longest path. Only minima are aggregated,
    so a high-degree node's neighbors are never collected in one place. Every iteration is
    checkpointed.
    """
    edges = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "high", "low"
    )
    edges = edges.filter("high != low")
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)

    def get_min_neighbors(graph: DataFrame, key_column: str) -> DataFrame:
        return measured(
            graph.groupBy("high")
            .min("low")
            .toDF(key_column, "smallest")
            .coalesce(num_partitions)
        )

    while not _is_star_forest(
        edges := materialize_and_release(edges.distinct().coalesce(num_partitions)),
        num_partitions,
    ):
        large_star = edges.join(get_min_neighbors(edges, "low"), "low", "left")
        large_star = large_star.selectExpr("high", "coalesce(smallest, low) AS low")
        edges = large_star.join(get_min_neighbors(large_star, "high"), "high")
        edges = edges.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node with a smaller neighbor has no other neighbors."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return (
        nodes.filter("is_high = 1 AND edges > 1").coalesce(num_partitions).count() == 0
    )
