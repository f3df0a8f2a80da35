"""Tests for vector search against a brute-force baseline, and document Q&A on synthetic documents."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmeter.functions.text import char_ngrams
from fleetmeter.plans.search import vectors
from fleetmeter.sources.tables import load_records
from tests.support import collect_rows, table


def create_vector_df(spark, matrix, id_prefix):
    schema = {f"{id_prefix}_id": "bigint", "vector": "array<float>"}
    return load_records(spark, enumerate(np.asarray(matrix).tolist()), schema)


def compute_cosine_similarities(queries, items):
    def normalize(matrix):
        matrix = np.asarray(matrix, dtype=np.float32).astype(float)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    items = normalize(items)
    return np.stack([(items * query).sum(axis=1) for query in normalize(queries)])


def assert_approximate_nearest_neighbours(actual, matrix, k=5):
    """Assert each vector has ``k`` ranked neighbours with correct, near-optimal cosine scores."""
    similarities = compute_cosine_similarities(matrix, matrix)
    np.fill_diagonal(similarities, -np.inf)
    k = min(k, len(matrix) - 1)
    assert [row[:2] for row in actual] == [
        (i, rank + 1) for i in range(len(matrix)) for rank in range(k)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query_id, item_id) for query_id, _, item_id, _ in actual}) == len(
        actual
    )
    assert all(
        math.isclose(similarities[query_id, item_id], cos, abs_tol=1e-9)
        for query_id, _, item_id, cos in actual
    )
    assert (
        np.sort(similarities)[:, -k:].mean() - np.mean([row[3] for row in actual])
        < 0.025
    )


def test_invalid_embeddings_are_filtered_out(spark):
    invalid_vectors = [[1.0, value] for value in (None, math.nan, math.inf, -math.inf)]
    invalid_vectors += [None, [], [1.0], [1.0] * 3, [0.0, -0.0]]
    embeddings = [
        {"embedding": vector}
        for vector in ([0.0, -1e-40], [3e38, 3e38], *invalid_vectors)
    ]
    valid_df = vectors.filter_valid_embeddings(
        table(spark, "embeddings", embeddings), dimensions=2
    )
    assert collect_rows(valid_df, "item_id") == [(1,), (2,)]


def test_approximate_neighbours_are_near_optimal_on_sample_embeddings(
    spark, medium_dir
):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    actual = collect_rows(vectors.vector_neighbors_approx(spark, medium_dir))
    assert_approximate_nearest_neighbours(actual, embeddings["embedding"].to_pylist())
