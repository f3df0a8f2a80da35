"""Reconstruction of each trace's call tree from parent span ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from fleetmeter.operators.skew import find_hot_keys
from fleetmeter.sources.workspace import materialize

# Traces under this size are resolved with array functions in one row; larger ones with self-joins.
SMALL_TRACE_SPANS = 64

_PATH_COLUMNS = ["root_span_id", "depth", "path"]


def resolve_span_paths(
    spans: DataFrame, small_trace_spans: int = SMALL_TRACE_SPANS
) -> DataFrame:
    """Return each distinct span's ``root_span_id``, ``depth`` and ``path`` of names from the root.

    All three are null if the span's ancestor chain has a missing parent or a cycle.
    """
    edges = spans.select("span_id", "trace_id", "parent_span_id", "span_name")
    large_trace_ids = find_hot_keys(edges, ["trace_id"], small_trace_spans)
    if large_trace_ids is None:
        return _resolve_paths_with_arrays(edges)
    small_paths_df = _resolve_paths_with_arrays(
        edges.join(large_trace_ids, "trace_id", "left_anti")
    )
    return small_paths_df.unionByName(
        _resolve_paths_with_joins(edges.join(large_trace_ids, "trace_id", "left_semi"))
    )


def _start() -> Column:
    """Build a span's initial path struct, where ``next`` is the next ancestor to visit."""
    return struct(
        col("span_id").alias("root_span_id"),
        lit(0).alias("depth"),
        col("span_name").alias("path"),
        col("parent_span_id").alias("next"),
    )


def _extend_path(path: Column, ancestor_path: Column) -> Column:
    """Extend a partial path towards the root by prepending the path of its next ancestor."""
    return struct(
        ancestor_path["root_span_id"].alias("root_span_id"),
        (path["depth"] + ancestor_path["depth"] + 1).alias("depth"),
        concat(ancestor_path["path"], lit("/"), path["path"]).alias("path"),
        ancestor_path["next"].alias("next"),
    )


def _resolve_paths_with_arrays(edges: DataFrame) -> DataFrame:
    traces_df = edges.groupBy("trace_id").agg(collect_set(_start()).alias("starts"))
    initial_paths = col("starts")

    def visit_parent(path: Column, _: Column) -> Column:
        position = array_position(initial_paths["root_span_id"], path["next"]).cast(
            "int"
        )
        extended = when(
            position > 0, _extend_path(path, get(initial_paths, position - 1))
        )
        return when(path["next"].isNull(), path).otherwise(extended)

    def resolve_path(initial: Column) -> Column:
        # An acyclic path cannot have more steps than the trace has spans.
        path = aggregate(
            initial_paths,
            initial,
            visit_parent,
            lambda acc: when(acc["next"].isNull(), acc),
        )
        return struct(initial["root_span_id"].alias("span_id"), path.alias("climb"))

    return _select_path_columns(
        traces_df.select("trace_id", inline(transform(initial_paths, resolve_path)))
    )


def _resolve_paths_with_joins(edges: DataFrame) -> DataFrame:
    """Resolve paths by pointer jumping: each iteration doubles the length of unresolved paths."""
    paths_df = materialize(
        edges.distinct().select("span_id", "trace_id", _start().alias("climb"))
    )
    reached_root = col("climb.next").isNull()
    resolved_df = paths_df.filter(reached_root)
    pending_df = paths_df.filter(~reached_root)
    while True:
        ancestors_df = resolved_df.unionByName(pending_df).toDF(
            "next", "trace_id", "above"
        )
        extended_df = materialize(
            pending_df.withColumn("next", col("climb.next"))
            .join(ancestors_df, ["trace_id", "next"])
            .select(
                "span_id",
                "trace_id",
                _extend_path(col("climb"), col("above")).alias("climb"),
            )
        )
        # Depths are contiguous, so if this iteration resolves no path, no later one will.
        if extended_df.filter(reached_root).isEmpty():
            return _select_path_columns(
                paths_df.drop("climb").join(
                    resolved_df, ["span_id", "trace_id"], "left"
                )
            )
        resolved_df = resolved_df.unionByName(extended_df.filter(reached_root))
        pending_df = extended_df.filter(~reached_root)


def _select_path_columns(paths_df: DataFrame) -> DataFrame:
    return paths_df.select(
        "span_id", "trace_id", *(f"climb.{column}" for column in _PATH_COLUMNS)
    )
