"""Top-k and latest-record selection. Rows are pruned within each partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``position`` as the first column."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_distinct(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Like ``top_k``, but duplicate rows count once.

    Duplicates share a dense rank, so each partition keeps its first ``k`` ranks and only those rows
    are deduplicated. This avoids shuffling the whole table.
    """
    rank = dense_rank().over(Window.partitionBy("_task").orderBy(*order))
    ranked_df = df.withColumn("_task", spark_partition_id()).withColumn("_rank", rank)
    return top_k(
        ranked_df.filter(col("_rank") <= k).select(*df.columns).distinct(), k, order
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[Column | str], k: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``position`` as the last column.

    Spark rewrites the filter as a window group limit in each task, so a hot key shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. This is idempotent."""
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    # Spark uses a sort-based aggregate here, and a hash sorts faster than IDs with a long common prefix.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    latest_df = grouped.agg(F.max(struct(*order, *value_columns)).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def last_non_null(value: Column, order: Column) -> Column:
    """Return an aggregate expression for the non-null value with the greatest ``order``."""
    return max_by(value, when(value.isNotNull(), order))
