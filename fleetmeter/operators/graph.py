"""Reachability in directed graphs given as ``(source, target)`` edges. Cycles are allowed.

Each iteration is checkpointed, so query plans stay short and losing an executor costs at most one
iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from fleetmeter.operators.skew import fan_out_join, is_broadcastable, repartition_by_key
from fleetmeter.sources.tables import load_records
from fleetmeter.sources.workspace import materialize

_PAIR_KEY = ["source", "target"]
_MAX_LOOKUP_PATHS = 2000

# Path doubling is used while the frontier size is at most this multiple of the edge count.
_SPARSE_FRONTIER_FACTOR = 4

# Maximum number of paths for the driver-side BFS, which uses filters and needs no shuffle.
_MAX_LOOKED_UP_PATHS = 10_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(source, target, hops)`` for every reachable pair of distinct nodes.

    Nodes with no incoming edges, such as users in a membership graph, usually make up most of the
    graph. They are excluded from the transitive closure and joined to it once at the end.
    """
    edges = materialize(_one_hop_paths(edges).distinct())
    target_nodes = edges.selectExpr("target AS source")
    closure = _transitive_closure(
        materialize(edges.join(target_nodes.distinct(), "source", "left_semi"))
    )
    paths = edges.unionByName(_extend_paths(edges, edges.count(), closure))
    return paths.groupBy(*_PAIR_KEY).agg(F.min("hops").alias("hops"))


def shortest_paths_from(edges: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return the ``shortest_paths`` from a few source nodes without computing all pairs."""
    edges = materialize(_one_hop_paths(edges))
    if (collected_paths := _collect_paths_bfs(edges, sources)) is not None:
        return load_records(edges.sparkSession, collected_paths, dict(edges.dtypes))
    paths = frontier = materialize(
        edges.filter(col("source").isin(list(sources))).distinct()
    )
    depth = 1
    while frontier_count := frontier.count():
        frontier = _find_new_paths(
            paths, depth, _extend_paths(frontier, frontier_count, edges)
        )
        paths = paths.unionByName(frontier)
        depth = depth + 1
    return paths


def _collect_paths_bfs(edges: DataFrame, sources: Sequence[str]) -> list[tuple] | None:
    """Run BFS on the driver with one filter per level; return None if it exceeds the path limit."""
    distances = {(source, source): 0 for source in sources}
    frontier, depth = set(distances), 0
    while frontier:
        in_frontier = col("source").isin(list({node for _, node in frontier}))
        out_edges, depth = (
            edges.filter(in_frontier).limit(_MAX_LOOKED_UP_PATHS + 1).collect(),
            depth + 1,
        )
        if len(distances) + len(out_edges) > _MAX_LOOKED_UP_PATHS:
            return None
        candidates = {
            (s, edge.target)
            for edge in out_edges
            for s in sources
            if (s, edge.source) in frontier
        }
        frontier = candidates - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return [(*pair, hops) for pair, hops in distances.items() if hops]


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over distinct edges.

    Each iteration extends only the frontier (the longest paths so far). A small frontier, as in
    chains and trees, is joined with all known paths, which doubles the depth covered. In a dense
    graph that would generate many duplicate pairs, so a large frontier is extended by one edge.
    """
    paths = frontier = edges
    frontier_count = edge_count = edges.count()
    depth = 1
    while frontier_count:
        use_doubling = frontier_count <= _SPARSE_FRONTIER_FACTOR * edge_count
        new_paths = _find_new_paths(
            paths,
            depth,
            _extend_paths(frontier, frontier_count, paths if use_doubling else edges),
        )
        depth += depth if use_doubling else 1
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(col("hops") == depth)
        frontier_count = frontier.count()
    return paths


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.filter("source != target").select(*_PAIR_KEY, lit(1).alias("hops"))


def _find_new_paths(paths: DataFrame, depth: int, candidates: DataFrame) -> DataFrame:
    """Return the shortest candidate for each new pair, given ``paths`` complete up to ``depth``."""
    shortest = (
        paths.unionByName(candidates)
        .groupBy(*_PAIR_KEY)
        .agg(F.min("hops").alias("hops"))
    )
    return materialize(shortest.filter(col("hops") > depth))


def _extend_paths(
    paths: DataFrame, path_count: int, extensions: DataFrame
) -> DataFrame:
    prefixes = paths.selectExpr("source", "target AS via", "hops AS hops_before")
    suffixes = extensions.selectExpr("source AS via", "target", "hops AS hops_after")
    if is_broadcastable(path_count):
        # A hub node yields incoming x outgoing paths, so spread its outgoing paths across tasks.
        suffixes = (
            repartition_by_key(suffixes, "via", "target")
            if path_count > _MAX_LOOKUP_PATHS
            else suffixes
        )
        joined = broadcast(prefixes).join(suffixes, "via")
    else:
        joined = fan_out_join(prefixes, suffixes, "via", ("source", "target"))
    return joined.filter("source != target").selectExpr(
        *_PAIR_KEY, "hops_before + hops_after AS hops"
    )
