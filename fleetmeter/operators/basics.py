"""General-purpose DataFrame helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    explode,
    lit,
    pmod,
    struct,
    to_json,
    when,
)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    A plain filter is pushed below the projection, so the columns are evaluated twice.
    Exploding an array that is null for non-matching rows drops the same rows without pushdown.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``cnt``."""
    return df.agg(count("*").alias("cnt"))


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` if ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_text(df: DataFrame, n: int) -> str:
    """Format ``n`` arbitrary rows as JSON lines for logging."""
    json_df = preview(df, n).select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    return "\n".join(line for (line,) in json_df.collect())


def count_by_remainder(
    df: DataFrame, column: str = "id", divisor: int = 7
) -> DataFrame:
    """Count rows by ``column`` modulo ``divisor``. Known results on a range suit a smoke test."""
    remainder = pmod(column, lit(divisor)).alias("remainder")
    return df.groupBy(remainder).count().orderBy("remainder")
