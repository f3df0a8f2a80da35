"""Size-checked broadcasts, and skew-resistant windows and joins that give exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetmeter.sources.workspace import materialize

# Keys with more rows than this are split across tasks.
MAX_GROUP_ROWS = 50_000

# Broadcast threshold for narrow rows, such as keys and counts.
MAX_BROADCAST_ROWS = 200_000
MAX_LOOKUP_ROWS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_GROUP = 100


def is_broadcastable(row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def measured(narrow_df: DataFrame) -> DataFrame:
    """Materialize and count one side of a join, then hint broadcast if small or sort-merge if not.

    Without the hint, Spark would shuffle the large side before it knows the size of this one.
    """
    materialized_df = materialize(narrow_df)
    return materialized_df.hint(
        "broadcast" if is_broadcastable(materialized_df.count()) else "merge"
    )


def prepare_lookup(settings: DataFrame) -> DataFrame:
    """Prepare a lookup table, such as prices, for a join on a low-cardinality key.

    A table of up to ``MAX_LOOKUP_ROWS`` rows is collected once and broadcast, which avoids
    shuffling the large side by that key. A larger table is returned unchanged.
    """
    arrow_table = settings.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_LOOKUP_ROWS:
        return settings
    return broadcast(
        settings.sparkSession.createDataFrame(arrow_table, settings.schema)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with roughly ``max_rows`` rows or more, or None if there are none.

    Counts are estimated from a sample, which is enough to choose between two exact plans.
    """
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_rows)
    sample_counts = (
        rows.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys = measured(
        sample_counts.filter(col("count") >= max_rows * fraction).select(*keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``; it is null if any key column is null.

    The ``hot`` keys are numbered in parallel by range partitioning, the rest by a window function.
    """
    if hot is None:
        return _add_row_number_by_window(rows, keys, order, name)
    regular_df = _add_row_number_by_window(
        rows.join(hot, list(keys), "left_anti"), keys, order, name
    )
    skewed_df = add_row_number_by_range(
        rows.join(hot, list(keys), "left_semi"), keys, order, name
    )
    return regular_df.unionByName(skewed_df)


def _add_row_number_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    has_null_key = greatest(lit(False), *(isnull(key) for key in keys))
    null_key_salt = when(has_null_key, xxhash64(*order))
    row_number = F.row_number().over(
        Window.partitionBy(*keys, null_key_salt).orderBy(*order)
    )
    return rows.withColumn(name, when(~has_null_key, row_number.cast("long")))


def add_row_number_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``. Keys must not be null.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the key's
    row count in the preceding partitions.
    """
    partitioned_df = rows.repartitionByRange(get_parallelism(rows), *keys, *order)
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *order)
    index_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    indexed_df = materialize(sorted_df.withColumns(index_columns))

    partition_stats = indexed_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offset = cumulative_count - col("_rows") - col("_first") + 1
    offsets_df = partition_stats.select(*keys, "_slice", offset.alias("_shift"))
    joined_df = indexed_df.join(measured(offsets_df), [*keys, "_slice"])
    return joined_df.select(*rows.columns, (col("_serial") + col("_shift")).alias(name))


def tile(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str], block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join so that each key can be split across tasks.

    Spark detects skew by input size, so it misses keys whose join output explodes. For each key,
    each side is hashed on its ``ids`` column into blocks of about ``block_rows`` rows, and each pair
    of blocks gets its own ``_tile``. Every matching left and right row share exactly one tile.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(
            ceil(count("*") / block_rows).alias(f"_{side}_blocks")
        )

    block_counts = measured(
        count_blocks(left, "left").join(count_blocks(right, "right"), key)
    )

    def assign_tiles(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        replicated_df = df.join(block_counts, key).selectExpr(
            "*",
            f"pmod(xxhash64(`{id_col}`), _{side}_blocks) AS _{side}",
            f"explode(sequence(0, _{other_side}_blocks - 1)) AS _{other_side}",
        )
        # toDF assigns new expression IDs, which avoids ambiguous columns in a self-join.
        tiled_df = replicated_df.select(
            *df.columns, expr("_left * _right_blocks + _right")
        )
        return repartition_by_key(tiled_df.toDF(*df.columns, "_tile"), key, "_tile")

    return assign_tiles(left, ids[0], "left", "right"), assign_tiles(
        right, ids[1], "right", "left"
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    block_rows: int = 2000,
) -> DataFrame:
    """Inner join on ``key``, splitting each key's output across tasks; see ``tile``."""
    left, right = tile(left, right, key, ids, block_rows)
    return left.join(right, [key, "_tile"]).drop("_tile")


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key at full cluster parallelism, regardless of data size.

    AQE would otherwise coalesce small partitions, which slows down expensive per-row work.
    """
    return rows.repartition(get_parallelism(rows), *keys)


def get_parallelism(rows: DataFrame) -> int:
    """Return the number of partitions needed to keep the whole cluster busy."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
