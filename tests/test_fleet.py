"""Tests for fleet reports, table loads, the daily refresh and the energy model."""

import logging
import math
import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from fleetmeter.operators.fleet import energy_model, telemetry, trips
from fleetmeter.plans.fleet import daily_refresh, loads, reports
from fleetmeter.plans.fleet.daily_refresh import DailyRefresh, telemetry_daily_refresh
from fleetmeter.sources.schemas import TABLES, SchemaMismatchError
from fleetmeter.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    write_raw_file,
    get_file_mtimes,
    collect_rows,
    collect_sql_rows,
    table,
)

NON_NULL_READING = {
    "location": "",
    "battery_pct": math.nan,
    "speed_kmh": -1,
    "temperature_c": 0.0,
}


def make_trip(km=None, kwh=None, temp=None, **overrides):
    measures = {"distance_km": km, "energy_kwh": kwh, "battery_temp_c": temp}
    return {
        name: value and Decimal(value) for name, value in measures.items()
    } | overrides


def test_battery_averages_ignore_non_finite_values_and_sort_ascending(spark):
    levels = {
        "a": [10.1, 10.2, math.nan, math.inf, None],
        "": [255.0],
        None: [-1.0],
        "z": [None],
    }
    records = [
        {"location": location, "battery_pct": pct}
        for location in levels
        for pct in levels[location]
    ]
    report_df = telemetry.battery_by_location(table(spark, "vehicle_logs", records))
    assert report_df.collect() == [
        (None, -1.0, 1),
        ("a", 10.2, 5),
        ("", 255.0, 1),
        ("z", None, 1),
    ]


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [(False, [(-1.0, True)]), (True, [(-1.0, True), (30.0, False)])],
)
def test_low_battery_threshold(spark, inclusive, expected):
    readings = [{"battery_pct": pct} for pct in (-1.0, 30.0, 30.1, math.nan, None)]
    low_battery_df = telemetry.filter_low_battery(
        table(spark, "vehicle_logs", readings), inclusive=inclusive
    )
    assert collect_rows(low_battery_df, "battery_pct", "below_threshold") == expected


def test_efficiency_requires_positive_distance(spark):
    records = [
        make_trip("0", "1"),
        make_trip("-5", "1"),
        make_trip("5", None),
        make_trip("8", "0"),
        make_trip("8", "2"),
    ]
    result_df = trips.with_efficiency(table(spark, "trip_logs", records))
    assert [wh for _, wh in collect_rows(result_df, "trip_id", "wh_per_km")] == [
        None,
        None,
        None,
        0,
        250,
    ]


def test_hottest_days_breaks_ties_by_earliest_date(spark):
    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    records = [
        make_trip(temp=t, trip_date=first_day) for t in ("0.1", "0.1", "0.1", None)
    ]
    records.append(make_trip(temp="0.1", trip_date=second_day))
    hottest_df = trips.hottest_days(table(spark, "trip_logs", records))
    assert collect_rows(hottest_df) == [(1, first_day, 0.1, 3), (2, second_day, 0.1, 1)]


def test_vehicle_status_report(spark, data):
    write_raw_file(
        data, "vehicles", [{"battery_kwh": kwh} for kwh in (4.1, math.nan, 50.0, 50.0)]
    )
    later = datetime(2026, 2, 1)
    write_raw_file(
        data,
        "vehicle_logs",
        [
            {"battery_pct": 1.0},
            {"battery_pct": 100.0},
            {"battery_pct": 100.1, "logged_at": later},
            {"vehicle_id": "V2", "battery_pct": 70.25},
            {"vehicle_id": "unregistered", "battery_pct": 5.0},
        ],
    )
    write_raw_file(
        data,
        "trip_logs",
        [
            make_trip("5", "1"),
            make_trip("16", "1", "21.5", vehicle_id="V2"),
            make_trip("10", "1", vehicle_id="V3"),
            make_trip("10", "0", vehicle_id="V3"),
        ],
    )
    assert collect_rows(reports.vehicle_status(spark, data).drop("model")) == [
        ("V1", 100.0, 21.0, None, 5.0, 0.2),
        ("V2", 70.3, None, 21.5, 16.0, 0.063),
        ("V3", None, None, None, 10.0, None),
        ("V4", None, None, None, None, None),
    ]
    filtered_df = reports.vehicle_status(spark, data, ["V2", "unregistered"])
    assert collect_rows(filtered_df, "vehicle_id") == [("V2",)]


def test_telemetry_load_is_idempotent_and_quarantines_invalid_rows(
    spark, data, work, caplog
):
    caplog.set_level(logging.INFO, "fleetmeter")
    write_raw_file(
        data,
        "vehicle_logs",
        [NON_NULL_READING, NON_NULL_READING | {"location": None, "speed_kmh": None}],
    )
    for _ in range(2):
        loaded_df = loads.telemetry_table_load(spark, data, work, schema="strict_load")

    assert collect_rows(loaded_df, "log_id") == [("L0001",)]
    rejected_df = spark.table("strict_load.vehicle_logs_rejected")
    assert collect_rows(rejected_df, "log_id", "reason") == [
        ("L0002", "location_required, speed_kmh_required")
    ]
    assert spark.catalog.getTable("strict_load.vehicle_logs").description
    commented_columns = [
        field.name for field in loaded_df.schema if "comment" in field.metadata
    ]
    assert commented_columns == ["battery_pct", "speed_kmh", "temperature_c"]
    assert "holds 1 rows" in caplog.text and '"log_id":"L0001"' in caplog.text


def test_fleet_load_writes_nothing_on_schema_mismatch(spark, data, work):
    write_raw_file(data, "vehicles", [{}])
    write_raw_file(data, "trip_logs", pa.table({"trip_id": [1], "distance_km": [1.5]}))
    with pytest.raises(
        SchemaMismatchError, match=r"distance_km is double, not decimal\(5,1\)"
    ):
        loads.fleet_tables_load(spark, data, work)
    assert not work.exists()


def test_fleet_load_preserves_types_and_is_idempotent(spark, small_dir, work):
    for _ in range(2):
        counts_df = loads.fleet_tables_load(spark, small_dir, work, schema="fleet_load")
    assert_matches_sql(counts_df, loads.fleet_tables_load, small_dir)
    assert dict(spark.table("fleet_load.trip_logs").dtypes) == TABLES["trip_logs"]


def test_profile_is_exact_except_for_distinct_counts(spark, medium_dir):
    profile = {
        row.column_name: row
        for row in loads.telemetry_profile(spark, medium_dir).collect()
    }
    assert list(profile) == list(TABLES["vehicle_logs"])
    for name, dtype in TABLES["vehicle_logs"].items():
        numeric_sql = {"string": "NULL::DOUBLE", "timestamp": f"epoch({name})"}.get(
            dtype, name
        )
        finite_sql = f"({numeric_sql}) FILTER (isfinite({numeric_sql}))"
        counts_sql = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
        [(total, nulls, distinct, *min_max)] = collect_sql_rows(
            f"SELECT {counts_sql}, min{finite_sql}, max{finite_sql} FROM vehicle_logs",
            medium_dir,
        )
        assert profile[name] == (
            name,
            total,
            nulls,
            pytest.approx(distinct, rel=0.03),
            *min_max,
        )


def test_profile_logs_schema_drift(spark, data, caplog):
    write_raw_file(
        data,
        "vehicle_logs",
        pa.table({"log_id": [1, 1, None], "colour": ["", "", "red"]}),
    )
    assert collect_rows(loads.telemetry_profile(spark, data)) == [
        ("colour", 3, 0, 2, None, None),
        ("log_id", 3, 1, 1, 1.0, 1.0),
    ]
    expected_messages = (
        "log_id is bigint, not string",
        "location is missing",
        "colour is not declared",
    )
    assert all(message in caplog.text for message in expected_messages)


def test_daily_refresh_cuts_off_at_8am_tokyo_and_backfills_late_data(spark, data, work):
    def make_reading(pct, logged_at, received_at):
        return {"battery_pct": pct, "logged_at": logged_at, "received_at": received_at}

    december = datetime(2025, 12, 1)
    tokyo_midnight = datetime(2026, 1, 9, 15)
    write_raw_file(
        data,
        "vehicle_logs",
        [
            make_reading(5.0, december, december),
            make_reading(10.0, tokyo_midnight, datetime(2026, 1, 10, 22, 59, 59)),
            make_reading(20.0, tokyo_midnight, datetime(2026, 1, 10, 23)),
        ],
    )

    def run_refresh(day, environment="prod"):
        summary_df = telemetry_daily_refresh(
            spark, data, work, environment, date(2026, 1, day)
        )
        return collect_rows(summary_df.drop("location"))[1:]

    assert run_refresh(11) == [(date(2026, 1, 10), 1, 10.0, 0)]
    december_mtimes = get_file_mtimes(
        work / "prod" / "daily_summary" / "month=2025-12-01"
    )
    assert (
        run_refresh(14)
        == run_refresh(14)
        == run_refresh(12)
        == [(date(2026, 1, 10), 2, 15.0, 1)]
    )
    assert (
        december_mtimes
        and get_file_mtimes(work / "prod" / "daily_summary" / "month=2025-12-01")
        == december_mtimes
    )
    assert run_refresh(10, "dev") == []

    run_history = collect_rows(
        DailyRefresh(spark, work, "prod").runs.read(), "run_date", "readings"
    )
    assert run_history == [(date(2026, 1, 11), 2), (date(2026, 1, 14), 1)]


def test_daily_refresh_recovers_from_interrupted_run(
    spark, small_dir, work, monkeypatch
):
    def failing_append(self, df, original_append=StoredTable.append):
        if self.name == "refresh_runs":
            raise RuntimeError("power cut before the run is recorded")
        original_append(self, df)

    telemetry_daily_refresh(spark, small_dir, work, run_date=date(2025, 12, 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StoredTable, "append", failing_append)
        telemetry_daily_refresh(spark, small_dir, work, run_date=date(2026, 2, 3))
    telemetry_daily_refresh(spark, small_dir, work, run_date=date(2025, 12, 20))

    summary_df = telemetry_daily_refresh(spark, small_dir, work)
    assert_matches_sql(summary_df, telemetry_daily_refresh, small_dir)


def test_daily_refresh_skips_processed_files_but_detects_backdated_file(
    spark, data, work, monkeypatch
):
    def write_reading(day, mtime):
        received_at = datetime(2026, 1, day)
        reading = {"log_id": str(mtime), "battery_pct": 1.0, "received_at": received_at}
        os.utime(write_raw_file(data, "vehicle_logs", [reading]), (mtime, mtime))

    def run_refresh(day):
        summary_df = telemetry_daily_refresh(
            spark, data, work, run_date=date(2026, 1, day)
        )
        file_count, files_read[:] = len(set(files_read)), []
        return summary_df.first().readings, file_count

    def spy_read_files(session, name, paths, original_read=daily_refresh.read_files):
        files_read.extend(paths)
        return original_read(session, name, paths)

    files_read = []
    monkeypatch.setattr(daily_refresh, "read_files", spy_read_files)
    for day in (1, 2, 3, 4):
        write_reading(day, mtime=day * 1000)
    assert run_refresh(3) == (2, 4)
    assert run_refresh(4) == (3, 2)
    write_reading(4, mtime=5)
    assert run_refresh(5) == (5, 2)
    assert run_refresh(6) == (5, 0)


@pytest.mark.parametrize("run_date", [None, date(2026, 1, 13)])
def test_late_arriving_readings_are_counted_once(spark, data, work, run_date):
    def make_reading(day, hour):
        timestamp = datetime(2026, 1, day, hour)
        return {
            "log_id": str(timestamp),
            "battery_pct": hour,
            "logged_at": timestamp,
            "received_at": timestamp,
        }

    for batch in (
        [make_reading(10, 1)],
        [make_reading(10, 5), make_reading(12, 2), make_reading(10, 1)],
    ):
        write_raw_file(data, "vehicle_logs", batch)
        summary_df = telemetry_daily_refresh(spark, data, work, run_date=run_date)
    assert collect_rows(summary_df, "readings", "avg_battery") == [(1, 2.0), (2, 3.0)]
    assert_matches_sql(summary_df, telemetry_daily_refresh, data)


def test_daily_refresh_rejects_unknown_environment(spark, work):
    with pytest.raises(ValueError, match="environment"):
        DailyRefresh(spark, work, "../prod")


def test_energy_model_beats_fleet_average_on_holdout_trips(spark, medium_dir):
    [(trip_count, baseline_error)] = collect_sql_rows(
        """
        WITH trips AS (SELECT DISTINCT * FROM trip_logs WHERE distance_km > 0)
        SELECT count(*), avg(abs(energy_kwh - distance_km * (
            SELECT sum(energy_kwh) / sum(distance_km) FROM trips
            WHERE trip_date < '2026-02-01' AND energy_kwh IS NOT NULL
        )))
        FROM trips WHERE trip_date >= '2026-02-01'
        """,
        medium_dir,
    )
    predictions = reports.trip_energy_model(spark, medium_dir).toPandas()
    assert len(predictions) == predictions.trip_id.nunique() == trip_count
    assert predictions.predicted_kwh.between(0, 1000).all()
    assert (
        predictions.predicted_kwh - predictions.energy_kwh
    ).abs().mean() < 0.4 * baseline_error


@pytest.mark.parametrize("history", [[], ["2"], ["2", "2"], ["1", "3", "0", None]])
def test_energy_model_handles_minimal_training_data_without_leakage(spark, history):
    holdout_fields = {"trip_date": date(2026, 3, 1), "vehicle_id": "unregistered"}
    records = [make_trip("10", kwh) for kwh in history]
    records += [
        make_trip("10", "99", regen_kwh=Decimal(9), **holdout_fields),
        make_trip("10", None, **holdout_fields),
    ]
    vehicles_df = table(spark, "vehicles", [{"battery_kwh": math.inf}])
    trips_df = table(spark, "trip_logs", records)
    predictions_df = energy_model.predict_energy(
        trips_df, vehicles_df, date(2026, 2, 1)
    )
    [(first,), (second,)] = collect_rows(predictions_df, "predicted_kwh")
    training_kwh = [float(kwh) for kwh in history if kwh] or [1, 3]
    assert first == second and min(training_kwh) <= round(first, 2) <= max(training_kwh)


@pytest.mark.parametrize(
    "kwh_per_km",
    ["if(avg_speed_kmh < 50, 0, 0.2)", "0.1 + pmod(hash(vehicle_id), 20) / 100"],
)
def test_energy_model_handles_zero_targets_and_high_cardinality_features(
    spark, kwh_per_km
):
    trips_df = spark.range(4200).selectExpr(
        "id AS trip_id",
        "id % 300 AS vehicle_id",
        "date'2026-01-31' + int(id >= 3600) AS trip_date",
        "50 + id % 7 AS distance_km",
        "10 + id % 83 AS avg_speed_kmh",
        "20 AS battery_temp_c",
        f"distance_km * ({kwh_per_km}) AS energy_kwh",
    )
    vehicles_df = spark.range(300).selectExpr(
        "id vehicle_id",
        "string(id) model",
        "2024 model_year",
        "60 battery_kwh",
        "'AWD' drivetrain",
    )
    predictions_df = energy_model.predict_energy(
        trips_df, vehicles_df, date(2026, 2, 1)
    )
    training_trips = trips_df.where("trip_id < 3600").groupBy()
    total_kwh, total_km = training_trips.sum("energy_kwh", "distance_km").first()
    mae_exprs = (
        f"avg(abs({kwh} - energy_kwh))"
        for kwh in ("predicted_kwh", f"distance_km * {total_kwh / total_km}")
    )
    model_error, baseline_error = map(
        float, predictions_df.selectExpr(*mae_exprs).first()
    )
    assert model_error < 0.3 * baseline_error
