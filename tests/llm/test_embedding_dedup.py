"""Tests for embedding near-duplicate detection and the multi-index, against brute force."""

import numpy as np

from fleetmeter.llm.embedding_dedup import IndexSettings, find_embedding_duplicates
from fleetmeter.llm.multi_index import MultiIndex
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import brute_force_components, with_colliding_columns
from tests.support import collect_rows

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors, labels):
    return load_records(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), COLUMNS
    )


def exact_adjacency_matrix(vectors, labels):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & np.equal.outer(
        labels, labels
    )


def test_nearest_cells_are_ordered_by_distance():
    points = np.random.default_rng(0).normal(size=(300, 9))
    index = MultiIndex.fit(points, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_cells in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(points, num_cells), cells_by_distance[:, :num_cells]
        )


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.concatenate(
        [originals, 3 * (originals + rng.normal(0, 0.025, originals.shape))]
    )
    labels = np.arange(6000) % 3
    actual = find_embedding_duplicates(
        table(spark, vectors, labels), settings=IndexSettings(cell_rows=8)
    )
    actual = np.array(collect_rows(actual, "vec_id", "n_links"))[:, 1]
    expected = exact_adjacency_matrix(vectors, labels).sum(axis=1) - 1
    assert 1000 < expected.sum() < 5000 and (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_dense_cluster_is_tiled_and_counted_exactly(spark):
    rng = np.random.default_rng(1)
    cluster = l2_normalize(rng.normal(size=(1, 16))) + rng.normal(0, 0.04, (200, 16))
    vectors = np.concatenate(
        [rng.normal(size=(100, 16)), cluster, cluster[:5].repeat(20, axis=0)]
    )
    labels = np.arange(400) % 2
    settings = IndexSettings(target_recall=1.0, cell_rows=50, tile_rows=30)
    result_df = find_embedding_duplicates(
        table(spark, vectors, labels), settings=settings
    )
    adjacency = exact_adjacency_matrix(vectors, labels)
    components = brute_force_components(range(400), lambda i, j: adjacency[i, j])
    assert collect_rows(result_df) == [
        (n, degree, min_id, n == min_id)
        for n, (degree, min_id) in enumerate(components)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    records += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    records += [(23, [1.0, 2.0, 0.0], 1), (24, [5.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [2.0, 4.1], 1),
    ]
    result_df = find_embedding_duplicates(
        with_colliding_columns(load_records(spark, records + duplicates, COLUMNS))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    assert collect_rows(result_df) == [
        (None, 3, 30, False),
        *singletons,
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
    ]
    assert find_embedding_duplicates(load_records(spark, [], COLUMNS)).count() == 0
