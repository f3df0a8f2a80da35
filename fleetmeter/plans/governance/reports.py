"""Run reports under each caller's access policies. The reports themselves are policy-agnostic."""

import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from fleetmeter.functions.numbers import decimal_mean
from fleetmeter.operators.basics import union_with_label
from fleetmeter.operators.fleet import telemetry
from fleetmeter.operators.governance import access, policies, statements
from fleetmeter.plans.governance.access import ADMIN, ANALYST, READER
from fleetmeter.sources.tables import read_table

log = logging.getLogger(__name__)

FLEET_SCHEMA = "prod.fleet"

# A report's parameter names must match the raw tables it reads.
Report = Callable[..., DataFrame]


def _battery_by_location(vehicle_logs: DataFrame) -> DataFrame:
    return telemetry.battery_by_location(vehicle_logs).select(
        "location", "log_count", "avg_battery"
    )


def _speed_by_vehicle(vehicle_logs: DataFrame) -> DataFrame:
    return vehicle_logs.groupBy("vehicle_id").agg(count("*"), avg("speed_kmh"))


def _distance_by_model(trip_logs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the trip count and mean distance per model.

    Masked IDs all share one join key, so both sides are pre-aggregated to avoid a join explosion.
    """
    trip_totals_df = trip_logs.groupBy("vehicle_id").agg(
        count("*").alias("trips"),
        count("distance_km").alias("known"),
        F.sum("distance_km").alias("km"),
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col(col_name) * col("count"))

    joined_df = trip_totals_df.join(
        vehicles.groupBy("vehicle_id", "model").count(), "vehicle_id"
    )
    mean_distance = decimal_mean(weighted_sum("km"), weighted_sum("known"))
    return joined_df.groupBy("model").agg(weighted_sum("trips"), mean_distance)


FLEET_REPORTS: Mapping[str, Report] = {
    "battery_by_location": _battery_by_location,
    "speed_by_vehicle": _speed_by_vehicle,
    "distance_by_model": _distance_by_model,
}


def run_reports_as(
    spark: SparkSession,
    data_dir: str,
    callers: Sequence[str],
    reports: Mapping[str, Report],
) -> dict[str, dict[str, DataFrame]]:
    """Run each report for each caller, applying grants, row filters and column masks.

    If a caller is denied access to any input table, the report is empty and a warning is logged.
    """
    governance_df = read_table(spark, data_dir, "governance_log")
    report_inputs = {
        name: list(inspect.signature(report).parameters)
        for name, report in reports.items()
    }
    full_names = {
        table: f"{FLEET_SCHEMA}.{table}"
        for tables in report_inputs.values()
        for table in tables
    }
    table_events_df = governance_df.filter(
        col("object_name").isin(*full_names.values())
    )
    row_filtered_tables = {
        row.table_name
        for row in statements.get_row_filter_states(table_events_df).collect()
        if row.row_filtered
    }
    masks = statements.get_mask_states(table_events_df).filter("masked").collect()
    governed_tables = {
        table: policies.with_fleet_policies(
            read_table(spark, data_dir, table),
            full_name in row_filtered_tables,
            [mask.column_name for mask in masks if mask.table_name == full_name],
        )
        for table, full_name in full_names.items()
    }

    def run_report(name: str, caller: str, permissions: dict) -> DataFrame:
        table_access = {
            table: permissions[full_names[table]] for table in report_inputs[name]
        }
        if denied_tables := [
            table for table in table_access if not table_access[table].may_read
        ]:
            log.warning(
                "%s is denied %s: no right to read %s",
                caller,
                name,
                ", ".join(denied_tables),
            )
        report_df = reports[name](
            *(
                governed_tables[table].read(table_access[table])
                for table in table_access
            )
        )
        return report_df.filter(lit(not denied_tables))

    caller_permissions = access.resolve_access(
        governance_df, callers, [policies.ADMINS_GROUP], list(full_names.values())
    )
    return {
        caller: {name: run_report(name, caller, permissions) for name in reports}
        for caller, permissions in zip(callers, caller_permissions)
    }


def governed_fleet_reports(
    spark: SparkSession,
    data_dir: str,
    callers: Sequence[str] = (ADMIN, READER, ANALYST),
    reports: Sequence[str] = tuple(FLEET_REPORTS),
) -> DataFrame:
    """Run the fleet reports for each caller with table policies applied, and union the results."""
    results = run_reports_as(
        spark, data_dir, callers, {name: FLEET_REPORTS[name] for name in reports}
    )
    columns = ("group_key", "row_count", "mean_value")
    dfs_by_caller = {
        caller: union_with_label(
            {name: df.toDF(*columns) for name, df in report_dfs.items()}, "report"
        )
        for caller, report_dfs in results.items()
    }
    return union_with_label(dfs_by_caller, "caller")
