"""Jobs that validate the raw fleet tables and load them into the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr

from fleetmeter.operators import quality
from fleetmeter.operators.basics import preview_text, union_with_label
from fleetmeter.sources.catalog import CatalogSchema
from fleetmeter.sources.schemas import TABLES, diff_schemas
from fleetmeter.sources.tables import read_with_merged_schema, read_validated
from fleetmeter.sources.workspace import resolve_work_dir

log = logging.getLogger(__name__)

TELEMETRY_COLUMNS = [
    column for column in TABLES["vehicle_logs"] if column != "received_at"
]

TELEMETRY_COMMENTS = {
    None: "Complete telemetry readings, one row for each time a reading was delivered.",
    "battery_pct": "State of charge in percent, as the sensor reported it.",
    "speed_kmh": "Speed at the time of the reading, in km/h.",
    "temperature_c": "Air temperature outside the vehicle, in degrees Celsius.",
}


def telemetry_table_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite the telemetry table with the readings that have no nulls, and set its comments.

    Readings with nulls are written to ``vehicle_logs_rejected`` with the rejection reason.
    """
    readings = read_validated(spark, data_dir, "vehicle_logs", TELEMETRY_COLUMNS)
    rules = {
        f"{column}_required": quality.not_null([column]) for column in TELEMETRY_COLUMNS
    }

    target = CatalogSchema.open(spark, resolve_work_dir(spark, work_dir), schema)
    target.replace_table(
        "vehicle_logs_rejected", quality.filter_invalid_rows(readings, rules)
    )
    loaded = target.replace_table(
        "vehicle_logs", quality.filter_valid_rows(readings, rules)
    )
    target.set_comments("vehicle_logs", TELEMETRY_COMMENTS)

    log.info("%s.vehicle_logs holds %d rows", target.name, loaded.count())
    log.info("Some of them:\n%s", preview_text(loaded, 10))
    return target.table("vehicle_logs")


def fleet_tables_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite the catalog's vehicle and trip tables with the raw data and return load counts."""
    inputs = {
        name: read_validated(spark, data_dir, name)
        for name in ("vehicles", "trip_logs")
    }
    target = CatalogSchema.open(spark, resolve_work_dir(spark, work_dir), schema)
    loaded = {name: target.replace_table(name, df) for name, df in inputs.items()}
    log.info(
        "Some rows of %s.trip_logs:\n%s",
        target.name,
        preview_text(loaded["trip_logs"], 5),
    )

    def compute_counts(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            count_if(~expr(quality.not_null(df.columns))).alias("incomplete_rows"),
        )

    return union_with_label(
        {name: compute_counts(df) for name, df in loaded.items()}, "table_name"
    )


def telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each telemetry column's nulls, distinct values and range, and log schema drift."""
    readings = read_with_merged_schema(spark, data_dir, "vehicle_logs")
    for difference in diff_schemas(readings.schema, TABLES["vehicle_logs"]):
        log.warning("vehicle_logs: %s", difference)
    return quality.profile_columns(readings)
