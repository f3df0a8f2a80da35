"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from fleetmeter.operators.skew import measured, get_parallelism
from fleetmeter.sources.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    group_col: str | None,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before``, the exclusive prefix sum of each value column within its group.

    Rows are range-partitioned, so a large group spans many partitions, one per task. Each partition
    is summed independently and then offset by the totals of the preceding partitions.
    Null is treated as a regular group, and the order of tied rows is unspecified.
    """
    # Break ties by input partition id so that many identical rows can still be split up.
    helper_cols = {
        "_group": array(col(group_col) if group_col else lit(0)),
        "_tie": spark_partition_id(),
    }
    partitioned_df = df.withColumns(helper_cols).repartitionByRange(
        get_parallelism(df), "_group", *order_cols, "_tie"
    )
    # Range bounds are resampled on every evaluation, so materialize to keep partitions stable.
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )

    def exclusive_sum(
        value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - col(value_col)

    partition_keys = ["_group", "_slice"]
    totals_df = materialized_df.groupBy(*partition_keys).agg(
        *(F.sum(v).alias(v) for v in value_cols)
    )
    offsets_df = totals_df.select(
        *partition_keys,
        *(exclusive_sum(v, ["_group"], ["_slice"]).alias(f"_{v}") for v in value_cols),
    )
    return materialized_df.join(measured(offsets_df), partition_keys).select(
        *df.columns,
        *(
            (col(f"_{v}") + exclusive_sum(v, partition_keys, order_cols)).alias(
                f"{v}_before"
            )
            for v in value_cols
        ),
    )
