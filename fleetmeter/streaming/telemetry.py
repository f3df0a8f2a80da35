"""Streaming jobs for vehicle telemetry."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import to_date

from fleetmeter.operators import quality
from fleetmeter.operators.fleet import telemetry
from fleetmeter.operators.quality import Rules
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import load_records, stream_table
from fleetmeter.sources.workspace import resolve_work_dir
from fleetmeter.streaming.runner import StreamRunner
from fleetmeter.streaming.running import IncrementalAggregateTable

_READING_COLUMNS = TABLES["vehicle_logs"]

SILVER_RULES = {"valid_battery": telemetry.VALID_BATTERY_CONDITION}
MONITORED_RULES = SILVER_RULES | {"complete": quality.not_null(_READING_COLUMNS)}

_DROP_COUNT_COLUMNS = {"rule": "string", "dropped": "bigint"}


def telemetry_bronze_silver_gold(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = SILVER_RULES,
    every: str | None = None,
) -> DataFrame:
    """Stream raw readings into ``bronze``, valid ones into ``silver`` and aggregates into ``gold``.

    ``silver_drops`` records how many rows each rule dropped. Each micro-batch writes one partition
    of ``silver`` and ``silver_drops``, which a replay overwrites. Gold is rebuilt from the running
    totals of silver once the backlog is processed, or after each micro-batch if ``every`` is set.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    source_df = stream_table(spark, data_dir, "vehicle_logs")
    totals_schema = dict(telemetry.to_battery_totals(source_df).dtypes)
    totals_table = StoredTable(spark, output_dir, "silver_totals", totals_schema)
    totals = IncrementalAggregateTable(totals_table, telemetry.add_charge_totals)

    def rebuild_gold() -> DataFrame:
        return overwrite_table(
            telemetry.battery_from_totals(totals.read()), output_dir, "gold"
        )

    def write_silver_batch(batch_df: DataFrame, batch_id: int) -> None:
        failure_metrics = Observation()
        valid_df = quality.filter_valid_rows(batch_df, rules, failure_metrics)
        silver_df = overwrite_table(
            valid_df, f"{output_dir}/silver", f"batch={batch_id}"
        )
        totals.add(telemetry.to_battery_totals(silver_df), batch_id)
        drop_counts = load_records(
            spark, failure_metrics.get.items(), _DROP_COUNT_COLUMNS
        )
        overwrite_table(drop_counts, f"{output_dir}/silver_drops", f"batch={batch_id}")
        if every:
            rebuild_gold()

    with StreamRunner(output_dir, every) as runner:
        runner.each_batch(
            "silver", runner.append("bronze", source_df), write_silver_batch
        )
    return rebuild_gold()


def telemetry_expectation_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Rules = MONITORED_RULES,
    every: str | None = None,
) -> DataFrame:
    """Maintain pass and fail counts for each data quality rule, by arrival date."""
    readings = stream_table(spark, data_dir, "vehicle_logs")
    dated_readings = readings.withColumn("arrival_date", to_date("received_at"))
    counts = quality.count_rule_results(dated_readings, rules, "arrival_date")
    with StreamRunner(resolve_work_dir(spark, work_dir), every) as runner:
        counts_table = runner.keep_totals("rule_counts", counts)
    return counts_table.read()


def vehicle_latest_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's latest valid reading; late-arriving older ones don't overwrite it."""
    metric_columns = ["battery_pct", "speed_kmh", "temperature_c"]
    readings = stream_table(spark, data_dir, "vehicle_logs")
    readings = readings.select(
        "vehicle_id", "log_id", "logged_at", "location", *metric_columns
    )

    output_dir = resolve_work_dir(spark, work_dir)
    latest_table = StoredTable(
        spark, output_dir, "vehicle_latest", dict(readings.dtypes)
    )
    latest = IncrementalAggregateTable(latest_table, telemetry.latest_readings)
    with StreamRunner(output_dir, every) as runner:
        runner.each_batch(latest_table.name, readings, latest.add)
    return latest.read()
