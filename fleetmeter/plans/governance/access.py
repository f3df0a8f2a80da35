"""Reports on effective permissions, and per-caller views of the telemetry table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetmeter.operators.basics import union_with_label
from fleetmeter.operators.fleet.telemetry import count_by_location
from fleetmeter.operators.governance import access, policies, statements
from fleetmeter.operators.governance.access import Caller
from fleetmeter.operators.governance.policies import GovernedTable, Policy
from fleetmeter.sources.tables import read_table, read_tables

TELEMETRY_TABLE = "prod.fleet.vehicle_logs"

# Default caller accounts for the jobs below.
ADMIN = "admin@fleet.example"
READER = "reader@fleet.example"
ANALYST = "analyst@fleet.example"
PRIVACY_OFFICER = "privacy@fleet.example"

_OUTPUT_COLUMNS = ["log_id", "vehicle_id", "location", "battery_pct"]
_CALLER_ROLES = (Caller("admins", frozenset({policies.ADMINS_GROUP})), Caller("others"))


def group_membership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested groups into the transitive closure of their memberships."""
    return access.resolve_memberships(read_table(spark, data_dir, "governance_log"))


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tables each user can read, including inherited and nested-group grants."""
    return access.resolve_readable_tables(read_table(spark, data_dir, "governance_log"))


def row_filter_counts(
    spark: SparkSession, data_dir: str, row_filter: Policy = policies.TOKYO_ROW_FILTER
) -> DataFrame:
    """Count readings per location with the row filter applied, for admins and non-admins."""
    table = GovernedTable(read_table(spark, data_dir, "vehicle_logs"))
    table.set_row_filter("location", row_filter)
    reports = {
        caller.name: count_by_location(table.read(caller)) for caller in _CALLER_ROLES
    }
    return union_with_label(reports, "audience")


def column_mask_counts(
    spark: SparkSession, data_dir: str, mask: Policy = policies.VEHICLE_ID_MASK
) -> DataFrame:
    """Count readings per vehicle id with the column mask applied, for admins and non-admins."""
    table = GovernedTable(read_table(spark, data_dir, "vehicle_logs"))
    table.set_mask("vehicle_id", mask)
    visible_rows = union_with_label(
        {caller.name: table.read(caller) for caller in _CALLER_ROLES}, "audience"
    )
    return visible_rows.groupBy("audience", "vehicle_id").agg(count("*").alias("cnt"))


def governed_telemetry_read(
    spark: SparkSession,
    data_dir: str,
    callers: Sequence[str] = (ADMIN, READER, ANALYST),
    row_filter: Policy = policies.TOKYO_ROW_FILTER,
    mask: Policy = policies.VEHICLE_ID_MASK,
) -> DataFrame:
    """Return the telemetry visible to each caller under their grants and the active policies.

    Also registers a temporary view for each caller, named by ``policies.build_view_name``.
    """
    readings, governance_log = read_tables(
        spark, data_dir, "vehicle_logs", "governance_log"
    )
    table_statements = governance_log.filter(col("object_name") == TELEMETRY_TABLE)

    table = GovernedTable(readings)
    if (
        not statements.get_row_filter_states(table_statements)
        .filter("row_filtered")
        .isEmpty()
    ):
        table.set_row_filter("location", row_filter)
    vehicle_id_statements = table_statements.filter("object_column = 'vehicle_id'")
    if not statements.get_mask_states(vehicle_id_statements).filter("masked").isEmpty():
        table.set_mask("vehicle_id", mask)

    exempt_groups = {row_filter.exempt_group, mask.exempt_group}
    views = {
        caller.name: table.serve(
            caller, policies.build_view_name("vehicle_logs", caller.name)
        )
        for caller in access.resolve_callers(
            governance_log, callers, exempt_groups, TELEMETRY_TABLE
        )
    }
    return union_with_label(views, "caller").select("caller", *_OUTPUT_COLUMNS)


def mask_by_tag(
    spark: SparkSession,
    data_dir: str,
    callers: Sequence[str] = (PRIVACY_OFFICER, READER),
) -> DataFrame:
    """Return the telemetry with PII-tagged columns redacted for unauthorized callers."""
    readings, governance_log = read_tables(
        spark, data_dir, "vehicle_logs", "governance_log"
    )
    tags = statements.get_pii_tags(governance_log).filter(
        (col("table_name") == TELEMETRY_TABLE)
        & col("column_name").isin(readings.columns)
    )
    pii_columns = [
        column for (column,) in tags.select("column_name").distinct().collect()
    ]
    views = {
        caller.name: policies.redact_columns(readings, pii_columns, caller)
        for caller in access.resolve_callers(
            governance_log, callers, [policies.PII_READERS_GROUP]
        )
    }
    return union_with_label(views, "caller").select(
        "caller", *_OUTPUT_COLUMNS, "speed_kmh"
    )
