"""Similarity search over document embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.operators.search import approximate, exact
from fleetmeter.operators.search.approximate import IndexSettings
from fleetmeter.sources.tables import read_table

DIMENSIONS = 64


def filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the valid, non-zero embeddings as ``item_id``, ``vector`` and ``label``."""
    items_df = embeddings.selectExpr(
        "vec_id AS item_id", "embedding AS vector", "label"
    )
    return items_df.filter(exact.is_usable(col("vector"), dimensions))


def vector_neighbors_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    max_shortfall: float = approximate.MAX_SHORTFALL,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate nearest neighbors of each document embedding by cosine similarity."""
    items_df = filter_valid_embeddings(read_table(spark, data_dir, "embeddings"))
    neighbors_df = approximate.neighbors(items_df, k, max_shortfall, settings)
    return neighbors_df.selectExpr(
        "query_id AS vec_id", "position", "item_id AS neighbor_id", "cosine"
    )
