"""Serialize query results as JSON text for LLM prompts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    element_at,
    lit,
    map_from_arrays,
    reverse,
    struct,
    to_json,
    transform,
    zip_with,
)

# Maximum number of result rows included in a summarization prompt.
CONTEXT_ROWS = 10


def to_json_lines(names: Column, rows: Column, limit: int = CONTEXT_ROWS) -> Column:
    """Serialize the first ``limit`` result rows as compact JSON objects, one per line."""
    lines = transform(
        F.slice(rows, 1, limit), lambda values: to_json_record(names, values)
    )
    return array_join(lines, "\n")


def to_json_record(names: Column, values: Column) -> Column:
    """Zip names and values into a JSON object, truncating to the shorter array.

    Null names are skipped. A duplicate name keeps its first position and its last value. Returns
    ``{}`` if either array is null.
    """
    names, values = F.slice(names, 1, array_size(values)), F.slice(
        values, 1, array_size(names)
    )
    keys = array_distinct(array_compact(names))
    reversed_pairs = struct(
        reverse(names).alias("names"), reverse(values).alias("values")
    )

    # Pass the pairs as an argument: when a nested lambda captures an outer lambda's variable,
    # Spark cannot use the expression as input to a Python UDF, such as a live model call.
    def get_last_value(key: Column, pairs: Column) -> Column:
        return element_at(
            pairs["values"], array_position(pairs["names"], key).cast("int")
        )

    last_values = zip_with(
        keys, array_repeat(reversed_pairs, array_size(keys)), get_last_value
    )
    return coalesce(to_json(map_from_arrays(keys, last_values)), lit("{}"))
