"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Each distinct vector is assigned to its nearest cell and also probes the next nearest cells. The
probe count is tuned to reach the target recall on both the brute-force neighbors of a sample and
the worst case: synthetic neighbors exactly at the similarity threshold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, size, when, xxhash64

from fleetmeter.llm.batches import flatten_list_array
from fleetmeter.llm.components import (
    TILE_LINKS_SCHEMA,
    summarize_tile_links,
    with_components,
)
from fleetmeter.llm.multi_index import MultiIndex
from fleetmeter.operators.skew import repartition_by_key, tile
from fleetmeter.sources.workspace import materialize, materialize_and_release

_BATCH_ROWS = 2048
_NUM_BOUNDARY_SAMPLES = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. Every row is indexed regardless of these settings."""

    target_recall: float = 0.99
    # Target number of distinct vectors per cell.
    cell_rows: int = 128
    # Maximum number of vectors sampled to fit the codebooks.
    sample_rows: int = 32_768
    # Number of sampled vectors compared against all rows to measure recall.
    recall_queries: int = 1024
    # Skewed cells are split into tiles with about this many rows per side.
    tile_rows: int = 1000


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with equal labels and cosine >= ``threshold``.

    Returns ``vec_id, n_links, component_id, kept`` for each row: the number of other rows it links
    to, the smallest id in its connected component, and whether that id is its own. Similarities are
    verified in double precision, so there are no false positives. Exact duplicates always link.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different lengths never link. Repeated rows link like any
    other duplicates, and all rows sharing the smallest id are kept. ``component_id`` is null only
    if every id in the component is null. An empty table gives an empty result.
    """
    is_valid = expr("""label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))""")
    node = when(is_valid, xxhash64("label", "embedding")).alias("node")
    scope = xxhash64("label", size("embedding")).alias("scope")
    distinct_df = vectors.filter(is_valid).groupBy(node, scope, "embedding")
    distinct_df = materialize_and_release(
        repartition_by_key(distinct_df.agg(count("*").alias("copies")), "node")
    )

    links = distinct_df.selectExpr("node", "node AS reaches", "0L AS n_links")
    if num_vectors := distinct_df.count():
        index, num_probes = fit_index(distinct_df, num_vectors, threshold, settings)
        links = _find_links(
            distinct_df, index, num_probes, threshold, settings.tile_rows
        )
    components = with_components(
        materialize(vectors.select("vec_id", node)), "vec_id", links
    )
    return components.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def fit_index(
    distinct_df: DataFrame, num_vectors: int, threshold: float, settings: IndexSettings
) -> tuple[MultiIndex, int]:
    """Fit an index on the distinct vectors and return it with the number of cells to probe."""
    # Node ids are hashes, so the smallest ones form a random sample.
    sample_filter = (
        col("node") / 2.0**64 + 0.5 <= (1.2 * settings.sample_rows + 50) / num_vectors
    )
    sample = (
        distinct_df.filter(sample_filter)
        .orderBy("node")
        .limit(settings.sample_rows)
        .toArrow()
    )
    points = _to_unit_matrix(sample["embedding"])
    index = MultiIndex.fit(
        points, math.ceil(math.sqrt(num_vectors / settings.cell_rows))
    )

    anchors = points[:_NUM_BOUNDARY_SAMPLES]
    boundary_cells = index.nearest_cells(_sample_at_cosine(anchors, threshold), 1)
    queries = sample.slice(0, settings.recall_queries).to_pydict()
    max_probes = min(64, index.n_cells)
    while True:
        boundary_recall = (
            (index.nearest_cells(anchors, max_probes) == boundary_cells)
            .mean(axis=0)
            .cumsum()
        )
        recall = np.minimum(
            boundary_recall,
            _measure_recall(distinct_df, queries, index, max_probes, threshold),
        )
        if recall[-1] >= settings.target_recall or max_probes == index.n_cells:
            num_probes = min(
                max_probes, 1 + int(np.searchsorted(recall, settings.target_recall))
            )
            logging.getLogger(__name__).info(
                "visiting %d of %d cells gives recall %.3f",
                num_probes,
                index.n_cells,
                recall[num_probes - 1],
            )
            return index, num_probes
        max_probes = min(4 * max_probes, index.n_cells)


def _to_unit_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return a matrix of L2-normalized vectors, zero-padded or truncated to ``width`` if given."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _compute_link_matrix(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    left_matrix = _to_unit_matrix(left["embedding"])
    is_similar = (
        left_matrix @ _to_unit_matrix(right["embedding"], left_matrix.shape[1]).T
        >= threshold
    )
    return is_similar & np.equal.outer(
        left["scope"].to_numpy(), right["scope"].to_numpy()
    )


def _sample_at_cosine(points: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, sample a random unit vector at exactly the given cosine similarity."""
    orthogonal = np.random.default_rng(0).normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _measure_recall(
    distinct_df: DataFrame,
    queries: dict,
    index: MultiIndex,
    max_probes: int,
    threshold: float,
) -> np.ndarray:
    """Return recall at 1 to ``max_probes`` probes, against a brute-force search of all rows."""

    def count_by_rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table = pa.table(queries)
        probed_cells = index.nearest_cells(
            _to_unit_matrix(query_table["embedding"], index.width), max_probes
        )
        pair_counts = np.zeros(max_probes + 1, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                assigned_cells = index.nearest_cells(
                    _to_unit_matrix(rows["embedding"], index.width), 1
                )
                not_self = np.not_equal.outer(
                    query_table["node"].to_numpy(), rows["node"].to_numpy()
                )
                link_matrix = (
                    _compute_link_matrix(query_table, rows, threshold) & not_self
                )
                for query_idx in np.flatnonzero(link_matrix.any(axis=1)):
                    pair_counts[:-1] += (
                        assigned_cells[link_matrix[query_idx]]
                        == probed_cells[query_idx]
                    ).sum(axis=0)
                pair_counts[-1] += link_matrix.sum()
        yield pa.record_batch({"rank": np.arange(max_probes + 1), "pairs": pair_counts})

    counts = distinct_df.mapInArrow(count_by_rank, "rank bigint, pairs bigint")
    *hits_by_rank, total_pairs = (
        pairs for _, pairs in sorted(counts.groupBy("rank").sum("pairs").collect())
    )
    return np.cumsum(hits_by_rank) / total_pairs if total_pairs else np.ones(max_probes)


def _find_links(
    distinct_df: DataFrame,
    index: MultiIndex,
    num_probes: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Compare the vectors assigned to each cell with the vectors that probe it.

    A pair is compared only in the higher-numbered of its two assigned cells, which halves the
    probes and avoids double counting.
    """

    @arrow_udf("array<bigint>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(index.nearest_cells(_to_unit_matrix(vectors, index.width), num_probes))
        )

    def compare_tile(indexed: pa.Table, probes: pa.Table) -> pa.Table:
        is_ordered = np.less.outer(
            indexed["node"].to_numpy(), probes["node"].to_numpy()
        )
        dedup_mask = is_ordered | (probes["rank"].to_numpy() > 0)
        return summarize_tile_links(
            _compute_link_matrix(indexed, probes, threshold) & dedup_mask,
            indexed,
            probes,
        )

    with_cells = materialize(
        distinct_df.withColumn("cells", nearest_cells("embedding"))
    )
    indexed = with_cells.selectExpr(*distinct_df.columns, "cells[0] AS cell")
    probes = with_cells.selectExpr(
        *distinct_df.columns,
        "posexplode(filter(cells, cell -> cell >= cells[0])) AS (rank, cell)",
    )
    tiled_sides = tile(indexed, probes, "cell", ("node", "node"), tile_rows)
    indexed, probes = (side.groupBy("cell", "_tile") for side in tiled_sides)
    return indexed.cogroup(probes).applyInArrow(compare_tile, TILE_LINKS_SCHEMA)
