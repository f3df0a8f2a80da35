"""Reports on telemetry readings. Readings are not deduplicated unless noted."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_format,
    expr,
    from_utc_timestamp,
    hour,
    to_date,
    trunc,
    try_divide,
)

from fleetmeter.functions.numbers import finite_or_null, round_half_up
from fleetmeter.operators.ranking import latest_per_key

# Null and NaN fail this condition.
VALID_BATTERY_CONDITION = "battery_pct BETWEEN 0 AND 100"

# The fleet's time zone and the local cutoff hour for the daily aggregation.
FLEET_TIMEZONE = "Asia/Tokyo"
CUTOFF_HOUR = 8


def battery_by_location(readings: DataFrame) -> DataFrame:
    """Return the mean battery level and reading count per location, lowest mean first.

    The mean ignores non-finite values and is rounded to one decimal place.
    """
    avg_battery = round_half_up(avg(finite_or_null(col("battery_pct"))), 1)
    return (
        readings.groupBy("location")
        .agg(avg_battery.alias("avg_battery"), count("*").alias("log_count"))
        .orderBy(asc_nulls_last("avg_battery"), "location")
    )


def to_battery_totals(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate that ``add_charge_totals`` can merge."""
    battery_pct = finite_or_null(col("battery_pct"))
    counts = battery_pct.isNotNull().cast("long").alias("charges"), expr(
        "1L AS log_count"
    )
    return readings.select("location", battery_pct.alias("charge_total"), *counts)


def add_charge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``to_battery_totals`` into one row per location."""
    sums = (
        F.sum(name).alias(name) for name in ("charge_total", "charges", "log_count")
    )
    return totals.groupBy("location").agg(*sums)


def battery_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same rows as ``battery_by_location`` from per-location battery totals."""
    avg_battery = round_half_up(try_divide("charge_total", "charges"), 1)
    return totals.select("location", avg_battery.alias("avg_battery"), "log_count")


def count_by_location(readings: DataFrame) -> DataFrame:
    """Count readings per location."""
    return readings.groupBy("location").agg(count("*").alias("cnt"))


def filter_low_battery(
    readings: DataFrame, threshold: float = 30, inclusive: bool = False
) -> DataFrame:
    """Return readings with a battery level below ``threshold``, or equal to it if ``inclusive``.

    The added ``below_threshold`` column flags those that are strictly below it.
    """
    battery_pct = col("battery_pct")
    low_readings = readings.filter(
        battery_pct <= threshold if inclusive else battery_pct < threshold
    )
    return low_readings.withColumn("below_threshold", battery_pct < threshold)


def speed_by_hour(readings: DataFrame) -> DataFrame:
    """Return the mean speed and reading count per UTC hour of the day."""
    return (
        readings.groupBy(hour("logged_at").alias("hour"))
        .agg(avg("speed_kmh").alias("avg_speed_kmh"), count("*").alias("log_count"))
        .orderBy("hour")
    )


def readings_by_month(readings: DataFrame) -> DataFrame:
    """Count readings per UTC month of ``logged_at``, formatted as ``yyyy-MM``."""
    return (
        readings.groupBy(trunc("logged_at", "month").alias("first_day"))
        .agg(count("*").alias("log_count"))
        .select(date_format("first_day", "yyyy-MM").alias("month"), "log_count")
        .orderBy("month")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest valid battery reading by event time, then by ``log_id``."""
    return latest_per_key(
        readings.filter(VALID_BATTERY_CONDITION),
        ["vehicle_id"],
        ["logged_at", "log_id"],
    )


def get_cutoff_time(run_date: date) -> datetime:
    """Return the arrival-time cutoff for the daily run on ``run_date``."""
    return datetime.combine(run_date, time(CUTOFF_HOUR), ZoneInfo(FLEET_TIMEZONE))


def due_date(received_at: Column) -> Column:
    """Return the date of the first daily run whose cutoff is after ``received_at``."""
    local_time = from_utc_timestamp(received_at, FLEET_TIMEZONE)
    return to_date(local_time + timedelta(hours=24 - CUTOFF_HOUR))


def prepare_daily_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with their local ``log_date`` and their ``due_date``."""
    log_date = to_date(from_utc_timestamp("logged_at", FLEET_TIMEZONE)).alias(
        "log_date"
    )
    run_date = due_date(col("received_at")).alias("due_date")
    return readings.filter(VALID_BATTERY_CONDITION).select(
        "log_id", log_date, "location", "battery_pct", run_date
    )


def compute_daily_totals(daily_readings: DataFrame) -> DataFrame:
    """Aggregate the output of ``prepare_daily_readings`` by log date, location and due date.

    A reading is late if it missed the cutoff on the morning after it was logged.
    """
    return daily_readings.groupBy("log_date", "location", "due_date").agg(
        count("*").alias("readings"),
        F.sum("battery_pct").alias("battery_total"),
        count_if(col("due_date") > date_add("log_date", 1)).alias("late_readings"),
    )


def daily_summary(totals: DataFrame) -> DataFrame:
    """Roll up ``compute_daily_totals`` across due dates and compute the mean battery level."""
    return totals.groupBy("log_date", "location").agg(
        F.sum("readings").alias("readings"),
        (F.sum("battery_total") / F.sum("readings")).alias("avg_battery"),
        F.sum("late_readings").alias("late_readings"),
    )
