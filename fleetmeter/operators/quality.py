"""Data quality rules and column profiling. Rules support both batch and streaming DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from fleetmeter.functions.numbers import finite_or_null
from fleetmeter.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_key,
)

# Rule name -> SQL predicate that valid rows satisfy. A null result counts as a failure.
Rules = Mapping[str, str]


def not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that requires all ``columns`` to be non-null."""
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)


def filter_valid_rows(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Return the rows that pass every rule, reporting failures per rule to ``observation``."""
    if observation is not None:
        failure_counts = (
            count_if(~_is_true(rule)).alias(name) for name, rule in rules.items()
        )
        df = df.observe(observation, *failure_counts)
    return df.filter(_combine_rules(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, listing the failed rules in ``reason``."""
    failed_rules = (when(~_is_true(rule), name) for name, rule in rules.items())
    return df.filter(~_is_true(_combine_rules(rules))).withColumn(
        "reason", concat_ws(", ", *failed_rules)
    )


def count_rule_results(df: DataFrame, rules: Rules, group_col: str) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per group and ``rule``; rules are independent."""
    rule_results = (
        struct(lit(name).alias("rule"), _is_true(rule).alias("holds"))
        for name, rule in rules.items()
    )
    return (
        df.select(group_col, inline(array(*rule_results)))
        .groupBy(group_col, "rule")
        .agg(count_if("holds").alias("passed"), count_if(~col("holds")).alias("failed"))
    )


def _is_true(condition: str) -> Column:
    return expr(f"({condition}) IS TRUE")


def _combine_rules(rules: Rules) -> str:
    return " AND ".join(f"({rule})" for rule in rules.values()) or "TRUE"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and approximate distinct counts and min/max in one scan.

    Min and max cover finite numbers and timestamps (as epoch seconds), and are null for other types.
    """
    grouped = df.select(struct("*").alias("row"), sketch_merge_key()).groupBy(
        "task_group"
    )
    partials_df = grouped.agg(array(*map(_partial_profile, df.schema)).alias("parts"))
    profiles = (
        _merge_partial_profiles(name, col("parts")[i])
        for i, name in enumerate(df.columns)
    )
    return partials_df.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def _merge_partial_profiles(column_name: str, profile: Column) -> Column:
    counts = (
        zeroifnull(F.sum(profile[metric])).alias(metric)
        for metric in ("row_count", "null_count")
    )
    return struct(
        lit(column_name).alias("column_name"),
        *counts,
        distinct_estimate(hll_union_agg(profile["sketch"])).alias("distinct_count"),
        F.min(profile["min_value"]).alias("min_value"),
        F.max(profile["max_value"]).alias("max_value"),
    )


def _partial_profile(field: StructField) -> Column:
    value = col("row")[field.name]
    if isinstance(field.dataType, NumericType):
        numeric_value = finite_or_null(value.cast("double"))
    elif isinstance(field.dataType, TimestampType | TimestampNTZType):
        numeric_value = value.cast("timestamp").cast("double")
    else:
        numeric_value = lit(None).cast("double")
    return struct(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        distinct_sketch(value).alias("sketch"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
