"""Tests for the skew-handling, graph and ranking operators against brute-force baselines."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, expr

from fleetmeter.operators import graph, skew
from fleetmeter.operators.graph import shortest_paths, shortest_paths_from
from fleetmeter.operators.ranking import latest_per_key, top_k_distinct, top_k_per_key
from fleetmeter.session import session_setting
from fleetmeter.sources.tables import load_records
from tests.support import assert_same_rows, get_physical_plan, collect_rows

EDGE_SCHEMA = {"source": "string", "target": "string"}


def compute_bfs_distances(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        if source is not None and target is not None:
            adjacency[source].add(target)
    for source in list(adjacency):
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            frontier = {
                target for node in frontier for target in adjacency[node]
            } - visited
            visited |= frontier
            hops += 1
            yield from ((source, target, hops) for target in frontier)


def generate_random_edges(num_nodes, num_edges):
    rng = random.Random(num_edges)
    node_ids = [None, *map(str, range(num_nodes))]
    return [(rng.choice(node_ids), rng.choice(node_ids)) for _ in range(num_edges)]


GRAPHS = {
    "long chain": [(str(n), str(n + 1)) for n in range(150)],
    "ring": [(str(n), str((n + 1) % 16)) for n in range(16)],
    "sparse": generate_random_edges(60, 70),
    "bushy": generate_random_edges(80, 240),
    "hub": [(str(n), "hub") for n in range(200)]
    + [("hub", f"top{n}") for n in range(20)],
    "loops only": [("1", "1")],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_paths_match_bfs(spark, shape):
    paths_df = shortest_paths(load_records(spark, GRAPHS[shape], EDGE_SCHEMA))
    assert_same_rows(collect_rows(paths_df), compute_bfs_distances(GRAPHS[shape]))


def test_shortest_paths_match_bfs_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = collect_rows(
            shortest_paths(load_records(spark, GRAPHS["bushy"], EDGE_SCHEMA))
        )
    assert_same_rows(actual, compute_bfs_distances(GRAPHS["bushy"]))


@pytest.mark.parametrize(
    "shape, bound", [("bushy", 10_000), ("bushy", 20), ("long chain", 10_000)]
)
def test_shortest_paths_from_given_sources_match_bfs(spark, monkeypatch, shape, bound):
    monkeypatch.setattr(graph, "_MAX_LOOKED_UP_PATHS", bound)
    sources = ["1", "2", "nobody"]
    edges = GRAPHS[shape]
    actual = collect_rows(
        shortest_paths_from(load_records(spark, edges, EDGE_SCHEMA), sources)
    )
    assert_same_rows(
        actual, (path for path in compute_bfs_distances(edges) if path[0] in sources)
    )


def test_row_numbers_are_correct_for_hot_keys_split_across_tasks(spark):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["warm"] * 3 + [None] * 3
    records = [
        (rng.choice([*keys, str(n % 97)]), rng.randrange(5), n) for n in range(6000)
    ]
    df = load_records(spark, records, {"key": "string", "time": "int", "id": "int"})

    hot_keys_df = skew.find_hot_keys(df, ["key"], max_rows=500)
    assert collect_rows(hot_keys_df) == [("hot",), ("warm",)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = collect_rows(
            skew.add_row_number(df, ["key"], ["time", "id"], "place", hot_keys_df)
        )

    key_counts, expected = Counter(), []
    for key, time, row_id in sorted(records, key=lambda record: record[1:]):
        key_counts[key] += 1
        expected.append((key, time, row_id, key and key_counts[key]))
    assert_same_rows(actual, expected)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert skew.find_hot_keys(spark.range(5000), ["id"], max_rows=1000) is None


def test_fan_out_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr("nullif(least(id, 20), 3) AS key", "id AS a")
    right_df = spark.range(5, 120).selectExpr(
        "nullif(least(id, 20), 7) AS key", "id DIV 2 AS b"
    )
    joined_df = skew.fan_out_join(left_df, right_df, "key", ("a", "b"), block_rows=8)
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))


def test_tile_size_is_bounded_when_all_rows_share_one_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "sign(id + 1) AS key")
    for tiled_df in skew.tile(
        skewed_df, skewed_df, "key", ("id", "id"), block_rows=300
    ):
        sizes = [size for _, size in tiled_df.groupBy("_tile").count().collect()]
        assert len(sizes) == 100 and max(sizes) < 400


def test_top_k_distinct_deduplicates_across_partitions(spark):
    df = spark.range(0, 3000, numPartitions=7).select(expr("least(id, 40) AS n"))
    assert collect_rows(top_k_distinct(df, 3, [desc("n")])) == [
        (1, 40),
        (2, 39),
        (3, 38),
    ]


def test_top_k_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id > 10 AS key", "id")
    top_df = top_k_per_key(df, ["key"], 1, [desc("id")])
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)
    assert collect_rows(top_df) == [(False, 10, 1), (True, 99, 1)]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    records = [("a", 1, "old"), ("a", 2, None), (None, 1, "x"), (None, 3, "y")]
    df = load_records(
        spark, records, {"key": "string", "time": "int", "value": "string"}
    )
    assert collect_rows(latest_per_key(df, ["key"], ["time"])) == [
        (None, 3, "y"),
        ("a", 2, None),
    ]
