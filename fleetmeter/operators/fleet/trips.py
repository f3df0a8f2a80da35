"""Reports on trip distance, efficiency and battery temperature.

Per-model reports pre-aggregate trips to one row per vehicle, so the join with the vehicle master
table is one-to-one regardless of how many trips a vehicle has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from fleetmeter.functions.numbers import decimal_mean, finite_or_null, round_half_up
from fleetmeter.operators.fleet.telemetry import latest_readings
from fleetmeter.operators.ranking import latest_per_key, top_k, top_k_distinct

# Mean efficiencies that are equal to this many decimal places rank as a tie.
_TIE_DECIMALS = 9


def kwh_per_km() -> Column:
    """Return a trip's energy use per km (lower is better), or null unless distance is positive."""
    return expr(
        "CASE WHEN distance_km > 0 THEN double(energy_kwh) / double(distance_km) END"
    )


def join_vehicles(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join trips to vehicle attributes, dropping trips of unregistered vehicles."""
    return trips.join(vehicles, "vehicle_id")


def with_efficiency(trips: DataFrame) -> DataFrame:
    """Add ``kwh_per_km`` and ``wh_per_km``."""
    return trips.withColumns(
        {"kwh_per_km": kwh_per_km(), "wh_per_km": kwh_per_km() * 1000}
    )


def summarize_fleet_distance(trips: DataFrame) -> DataFrame:
    """Return a single row with the trip count and mean distance."""
    avg_distance = decimal_mean(F.sum("distance_km"), count("distance_km"))
    return trips.agg(count("*").alias("trips"), avg_distance.alias("avg_distance_km"))


def distance_by_model(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the trip count and mean distance per model."""
    per_vehicle = trips.groupBy("vehicle_id").agg(
        count("*").alias("trips"),
        count("distance_km").alias("measured"),
        F.sum("distance_km").alias("km"),
    )
    avg_distance = decimal_mean(F.sum("km"), F.sum("measured"))
    by_model = join_vehicles(per_vehicle, vehicles).groupBy("model")
    return by_model.agg(
        F.sum("trips").alias("trips"), avg_distance.alias("avg_distance_km")
    )


def efficiency_by(
    trips: DataFrame, vehicles: DataFrame, by: str = "model"
) -> DataFrame:
    """Return the unweighted and distance-weighted mean kWh per km, grouped by a vehicle column."""
    valid_trips = trips.filter("energy_kwh IS NOT NULL AND distance_km > 0")
    per_vehicle = valid_trips.groupBy("vehicle_id").agg(
        count("*").alias("trips"),
        F.sum(kwh_per_km()).alias("ratios"),
        F.sum("energy_kwh").alias("kwh"),
        F.sum("distance_km").alias("km"),
    )
    return (
        join_vehicles(per_vehicle, vehicles)
        .groupBy(by)
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("ratios") / F.sum("trips")).alias("mean_kwh_per_km"),
            (F.sum("kwh").cast("double") / F.sum("km")).alias("overall_kwh_per_km"),
        )
    )


def most_efficient(
    trips: DataFrame, vehicles: DataFrame, by: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` values of a vehicle column with the lowest mean energy per kilometre."""
    means = efficiency_by(trips, vehicles, by).selectExpr(
        f"`{by}` AS name", "mean_kwh_per_km AS kwh_per_km", "trips"
    )
    non_null_groups = means.filter("name IS NOT NULL")
    return top_k(non_null_groups, k, [F.round("kwh_per_km", _TIE_DECIMALS), "name"])


def battery_temp_by_day(trips: DataFrame) -> DataFrame:
    """Return the trip count and the mean and maximum battery temperature per day."""
    return trips.groupBy("trip_date").agg(
        count("*").alias("trips"),
        decimal_mean(F.sum("battery_temp_c"), count("battery_temp_c")).alias(
            "avg_temp_c"
        ),
        F.max("battery_temp_c").cast("double").alias("max_temp_c"),
    )


def hottest_days(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` days by mean battery temperature, breaking ties by earliest date."""
    daily_temps = battery_temp_by_day(trips.filter("battery_temp_c IS NOT NULL"))
    daily_temps = daily_temps.select("trip_date", "avg_temp_c", "trips")
    return top_k(daily_temps, k, [desc("avg_temp_c"), "trip_date"])


def hottest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distinct trips by battery temperature, breaking ties by lowest ID."""
    trip_temps = trips.filter("battery_temp_c IS NOT NULL")
    trip_temps = trip_temps.select(
        "trip_id", "vehicle_id", "trip_date", "battery_temp_c"
    )
    return top_k_distinct(trip_temps, k, [desc("battery_temp_c"), "trip_id"])


def top_distance_vehicles(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vehicles by total distance."""
    totals = (
        trips.filter("distance_km IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            F.sum("distance_km").cast("double").alias("total_km"),
            count("*").alias("trips"),
        )
    )
    return top_k(totals, k, [desc("total_km"), "vehicle_id"])


def vehicle_status(
    vehicles: DataFrame, readings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Build one status row per vehicle from its latest valid reading and its latest trip.

    Range is the remaining battery energy divided by the latest trip's energy per kilometre.
    """
    latest_battery = latest_readings(
        readings.select("vehicle_id", "logged_at", "log_id", "battery_pct")
    )
    metric_columns = ["distance_km", "energy_kwh", "battery_temp_c"]
    latest_trip = latest_per_key(
        trips.select("vehicle_id", "trip_date", "trip_id", *metric_columns),
        keys=["vehicle_id"],
        order=["trip_date", "trip_id"],
    )
    consumption = when(col("energy_kwh") > 0, kwh_per_km())
    remaining_kwh = col("battery_kwh") * (col("battery_pct") / 100)
    return (
        vehicles.join(latest_battery, "vehicle_id", "left")
        .join(latest_trip, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "model",
            F.round("battery_pct", 1).alias("battery_pct"),
            round_half_up(finite_or_null(remaining_kwh / consumption), 0).alias(
                "range_km"
            ),
            col("battery_temp_c").cast("double"),
            col("distance_km").cast("double").alias("last_trip_km"),
            round_half_up(consumption, 3).alias("efficiency_kwh_per_km"),
        )
    )
