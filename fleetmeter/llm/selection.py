"""Helpers for joining decisions computed on narrow projections back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from fleetmeter.operators.skew import measured


def row_key() -> Column:
    """Return a key of id and text hash that distinguishes documents with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Null-safe join on ``join_key`` and the first column of ``decisions``, which is then dropped.

    A small ``decisions`` table is broadcast to avoid shuffling the document text. Its remaining
    column names must not collide with those of ``docs``.
    """
    key_col = unique_column_name(docs, "key")
    keyed_df = measured(decisions.toDF(key_col, *decisions.columns[1:]))
    return docs.join(keyed_df, join_key.eqNullSafe(col(key_col)), how).drop(key_col)
