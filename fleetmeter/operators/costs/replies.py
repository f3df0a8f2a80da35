"""Reassembly of streamed replies from duplicated and out-of-order chunks.

Token counts in a chunk are cumulative, and missing values arrive as null, an empty string or zero.
Usage is therefore the latest non-missing value, not a sum or a maximum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    nullifzero,
    sort_array,
    struct,
    when,
)

from fleetmeter.functions.text import non_empty

# The usage state holds a call's latest reported values, each with the ``seq`` that reported it.
USAGE_STATE_COLUMNS = {
    "last_model": "struct<seq:bigint,value:string>",
    "last_in_tok": "struct<seq:bigint,value:bigint>",
    "last_out_tok": "struct<seq:bigint,value:bigint>",
}

CHUNKS_PER_SEGMENT = 4096


def with_usage_state(chunks: DataFrame) -> DataFrame:
    """Add the ``USAGE_STATE_COLUMNS``, initialized from each individual chunk."""

    def tag_with_seq(value: Column) -> Column:
        return when(value.isNotNull(), struct("seq", value.alias("value")))

    return chunks.withColumns(
        {
            "last_model": tag_with_seq(non_empty(col("model"))),
            "last_in_tok": tag_with_seq(nullifzero("input_tokens")),
            "last_out_tok": tag_with_seq(nullifzero("output_tokens")),
        }
    )


def merge_usage_states(states: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge usage states into one per call. The merge is associative, commutative and idempotent."""
    return states.groupBy("call_id").agg(*_usage_state_aggregates(), *extra_aggregates)


def finalize_usage(states: DataFrame) -> DataFrame:
    """Extract ``model``, ``in_tok`` and ``out_tok`` from the usage state columns."""
    return states.withColumns(
        {
            "model": col("last_model.value"),
            "in_tok": coalesce("last_in_tok.value", lit(0)),
            "out_tok": coalesce("last_out_tok.value", lit(0)),
        }
    )


def with_usage(calls: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each call's ``model``, ``in_tok`` and ``out_tok`` (null, 0 and 0 if it has no chunks)."""
    calls_with_state = calls.join(
        merge_usage_states(with_usage_state(chunks)), "call_id", "left"
    )
    return finalize_usage(calls_with_state).drop(*USAGE_STATE_COLUMNS)


def assemble(chunks: DataFrame, segment_chunks: int = CHUNKS_PER_SEGMENT) -> DataFrame:
    """Return one row per call with its full ``reply_text``, ``model`` and token counts.

    Segments of ``segment_chunks`` consecutive chunks are concatenated first, in parallel, so the
    task that assembles a very long reply receives a few segments instead of every chunk.
    """
    segment = expr(f"seq DIV {segment_chunks}").alias("segment")
    segments = (
        with_usage_state(chunks)
        .groupBy("call_id", segment)
        .agg(_concat_content("seq"), *_usage_state_aggregates())
    )
    replies = segments.groupBy("call_id").agg(
        _concat_content("segment"), *_usage_state_aggregates()
    )
    return finalize_usage(replies).select(
        "call_id", col("content").alias("reply_text"), "model", "in_tok", "out_tok"
    )


def _usage_state_aggregates() -> list[Column]:
    return [F.max(column).alias(column) for column in USAGE_STATE_COLUMNS]


def _concat_content(order_column: str) -> Column:
    sorted_parts = sort_array(collect_set(struct(order_column, "content")))
    return array_join(sorted_parts["content"], "").alias("content")
