"""Derive the current tags, comments and policies from the catalog statement log.

Conflicts are resolved by last-write-wins, ordered by event time and then event ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmeter.operators.graph import shortest_paths
from fleetmeter.operators.ranking import latest_per_key

# This tag marks PII, regardless of its value.
PII_TAG = "pii"

TAG_KEY = ["table_name", "column_name", "tag_name"]

_ORDER_COLUMNS = ["set_at", "event_id"]
_COLUMN_KEY = ["table_name", "column_name"]


def filter_statements(log_df: DataFrame, *verbs: str) -> DataFrame:
    """Return the statements whose verb is one of ``verbs``."""
    return log_df.filter(col("verb").isin(*verbs))


def get_tag_statements(log_df: DataFrame) -> DataFrame:
    """Return all SET_TAG statements. A null ``column_name`` denotes a table-level tag."""
    tags = _parse_table_statements(
        log_df, ["SET_TAG"], "setting AS tag_name", "setting_value AS tag_value"
    )
    return tags.filter("tag_name IS NOT NULL")


def current_tags(tags: DataFrame) -> DataFrame:
    """Return the latest statement for each tag, given the output of ``get_tag_statements``."""
    return latest_per_key(tags, TAG_KEY, _ORDER_COLUMNS)


def get_pii_tags(log_df: DataFrame) -> DataFrame:
    """Return the tag statements that mark PII."""
    return get_tag_statements(log_df).filter(col("tag_name") == PII_TAG)


def get_current_comments(log_df: DataFrame) -> DataFrame:
    """Return the latest ``comment`` for each table and column."""
    return latest_per_key(
        _parse_table_statements(log_df, ["COMMENT"], "setting_value AS comment"),
        _COLUMN_KEY,
        _ORDER_COLUMNS,
    )


def get_mask_states(log_df: DataFrame) -> DataFrame:
    """Return the current ``masked`` flag for each column with a mask statement."""
    changes = _parse_table_statements(
        log_df, ["SET_MASK", "DROP_MASK"], "verb = 'SET_MASK' AS masked"
    )
    return latest_per_key(changes, _COLUMN_KEY, _ORDER_COLUMNS).drop(*_ORDER_COLUMNS)


def get_row_filter_states(log_df: DataFrame) -> DataFrame:
    """Return the current ``row_filtered`` flag for each table with a row filter statement."""
    verbs = ["SET_ROW_FILTER", "DROP_ROW_FILTER"]
    changes = _parse_table_statements(
        log_df, verbs, "verb = 'SET_ROW_FILTER' AS row_filtered"
    ).drop("column_name")
    return latest_per_key(changes, ["table_name"], _ORDER_COLUMNS).drop(*_ORDER_COLUMNS)


def get_pii_protection_status(log_df: DataFrame) -> DataFrame:
    """Return whether a mask and a row filter are active for each PII-tagged column."""
    pii_columns = current_tags(get_pii_tags(log_df).filter("column_name IS NOT NULL"))
    return (
        pii_columns.select(*_COLUMN_KEY, col("tag_value").alias("pii_kind"))
        .join(get_mask_states(log_df), _COLUMN_KEY, "left")
        .join(get_row_filter_states(log_df), "table_name", "left")
        .fillna(False, subset=["masked", "row_filtered"])
    )


def build_lineage(log_df: DataFrame) -> DataFrame:
    """Return each table's direct and transitive upstream tables, flagging those with PII."""
    edges = filter_statements(log_df, "READS_FROM").selectExpr(
        "object_name AS source", "setting AS target"
    )
    pii_tables = (
        get_pii_tags(log_df)
        .selectExpr("table_name AS target", "TRUE AS has_pii")
        .distinct()
    )
    return (
        shortest_paths(edges)
        .join(pii_tables, "target", "left")
        .selectExpr(
            "source AS table_name",
            "target AS upstream_table",
            "hops",
            "has_pii IS TRUE AS upstream_has_pii",
        )
    )


def _parse_table_statements(
    log_df: DataFrame, verbs: list[str], *extra_exprs: str
) -> DataFrame:
    statements = filter_statements(log_df, *verbs).filter("object_name IS NOT NULL")
    key_exprs = ("object_name AS table_name", "object_column AS column_name")
    return statements.selectExpr(
        *key_exprs, *extra_exprs, "event_time AS set_at", "event_id"
    )
