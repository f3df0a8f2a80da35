"""Reports on charge, speed, distance, efficiency and temperature."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from fleetmeter.operators.basics import preview, union_with_label
from fleetmeter.operators.fleet import energy_model, telemetry, trips
from fleetmeter.sources.tables import read_table, read_tables


def battery_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean battery charge and reading count per location, lowest mean first."""
    return telemetry.battery_by_location(read_table(spark, data_dir, "vehicle_logs"))


def low_battery_readings(
    spark: SparkSession, data_dir: str, threshold: float = 30
) -> DataFrame:
    """Return readings with charge at or below ``threshold``, flagging those strictly below it."""
    readings = read_table(spark, data_dir, "vehicle_logs")
    readings = readings.select(
        "log_id", "vehicle_id", "location", "battery_pct", "logged_at"
    )
    return telemetry.filter_low_battery(readings, threshold, inclusive=True)


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed for each hour of the day."""
    return telemetry.speed_by_hour(read_table(spark, data_dir, "vehicle_logs"))


def logs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per calendar month."""
    return telemetry.readings_by_month(read_table(spark, data_dir, "vehicle_logs"))


def telemetry_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently received readings, for spot-checking incoming telemetry."""
    readings = read_table(spark, data_dir, "vehicle_logs")
    return preview(readings, n, [desc("received_at"), desc("log_id")])


def vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id, model and year of every registered vehicle, for selecting one to inspect."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return vehicles.select("vehicle_id", "model", col("model_year").alias("year"))


def trip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of registered vehicles, with vehicle attributes and energy per kilometre."""
    trip_logs, vehicles = read_tables(spark, data_dir, "trip_logs", "vehicles")
    enriched_trips = trips.join_vehicles(trips.with_efficiency(trip_logs), vehicles)
    vehicle_columns = ["model", "model_year", "battery_kwh", "drivetrain"]
    trip_columns = ["trip_id", "vehicle_id", "trip_date"]
    return enriched_trips.select(
        *trip_columns, *vehicle_columns, "kwh_per_km", "wh_per_km"
    )


def fleet_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean trip distance across all vehicles."""
    return trips.summarize_fleet_distance(read_table(spark, data_dir, "trip_logs"))


def distance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trip distance per model, plus a fleet row that includes unregistered vehicles."""
    trip_logs, vehicles = read_tables(spark, data_dir, "trip_logs", "vehicles")
    fleet = trips.summarize_fleet_distance(trip_logs).withColumn("model", lit(None))
    return union_with_label(
        {"model": trips.distance_by_model(trip_logs, vehicles), "fleet": fleet}, "scope"
    )


def efficiency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's energy per kilometre, as both a simple and a distance-weighted mean."""
    return trips.efficiency_by(*read_tables(spark, data_dir, "trip_logs", "vehicles"))


def most_efficient(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` vehicles and ``k`` models that use the least energy per kilometre."""
    tables = read_tables(spark, data_dir, "trip_logs", "vehicles")
    vehicles, models = (
        trips.most_efficient(*tables, group_key, k)
        for group_key in ("vehicle_id", "model")
    )
    return union_with_label({"vehicle": vehicles, "model": models}, "scope")


def battery_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean and maximum battery temperature."""
    return trips.battery_temp_by_day(read_table(spark, data_dir, "trip_logs")).orderBy(
        "trip_date"
    )


def hottest_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` trips by battery temperature."""
    return trips.hottest_trips(read_table(spark, data_dir, "trip_logs"), k)


def hottest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` days by mean battery temperature."""
    return trips.hottest_days(read_table(spark, data_dir, "trip_logs"), k)


def top_distance_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` vehicles by total distance driven."""
    return trips.top_distance_vehicles(read_table(spark, data_dir, "trip_logs"), k)


def vehicle_status(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Return charge, last trip, efficiency and remaining range for each registered vehicle.

    If ``ids`` is given, only those vehicles are included.
    """
    tables = read_tables(spark, data_dir, "vehicles", "vehicle_logs", "trip_logs")
    if ids is not None:
        tables = [table.filter(col("vehicle_id").isin(*ids)) for table in tables]
    return trips.vehicle_status(*tables)


def trip_energy_model(
    spark: SparkSession, data_dir: str, since: date = date(2026, 2, 1)
) -> DataFrame:
    """Train on trips before ``since`` and return actual and predicted energy for the rest."""
    trip_logs, vehicles = read_tables(spark, data_dir, "trip_logs", "vehicles")
    predictions = energy_model.predict_energy(trip_logs, vehicles, since)
    return predictions.select(
        "trip_id", col("energy_kwh").cast("double"), "predicted_kwh"
    )
