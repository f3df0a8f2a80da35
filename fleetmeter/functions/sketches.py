"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 registers take 16 kB and give a standard error of about 0.8%.
_LOG2_REGISTERS = 14

_NUM_MERGE_GROUPS = 1000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` supports few types and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order and duplicates.

    A sketch that has never been merged uses an order-dependent estimator. Unioning the sketch with
    itself forces the order-independent one.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def sketch_merge_key() -> Column:
    """Return a key for two-stage merging, so no task receives a sketch from every file split."""
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("task_group")
