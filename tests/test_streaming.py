"""Streams give the batch result whatever the arrival order, and across stops and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetmeter.plans.assistant.traces import trace_sample
from fleetmeter.streaming import costs, gateway, telemetry, traces
from tests.support import LEDGER_HEADER, NOON, NOON_MS, write_raw_file, collect_rows

SOURCE_BY_JOB = {
    telemetry.telemetry_bronze_silver_gold: "vehicle_logs",
    telemetry.telemetry_expectation_stream: "vehicle_logs",
    telemetry.vehicle_latest_stream: "vehicle_logs",
    gateway.payload_tracking_stream: "gateway_payload",
    gateway.rate_limit_stream: "gateway_payload",
    costs.reply_metering_stream: "reply_chunks",
    traces.trace_scoring_stream: "agent_spans",
}


def delete_last_checkpoint_commits(work):
    """Leave the checkpoints as if each stream had died just after writing its last batch."""
    for commits in work.glob("checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


def test_the_layers_account_for_every_reading(spark, data, work):
    rules = telemetry.SILVER_RULES | {"moving": "speed_kmh > 0"}
    charges = (-0.1, 0.0, 100.0, 100.1, float("nan"), None)
    for speed in (1, None):
        write_raw_file(
            data,
            "vehicle_logs",
            [{"battery_pct": pct, "speed_kmh": speed} for pct in charges],
        )
        gold = telemetry.telemetry_bronze_silver_gold(spark, data, work, rules)
        delete_last_checkpoint_commits(work)

    assert collect_rows(gold) == [(None, 50.0, 2)]
    assert spark.read.parquet(f"{work}/bronze").count() == 12
    assert collect_rows(spark.read.parquet(f"{work}/silver"), "battery_pct") == [
        (0.0,),
        (100.0,),
    ]
    drops = spark.read.parquet(f"{work}/silver_drops").groupBy("rule").sum("dropped")
    assert collect_rows(drops) == [("moving", 6), ("valid_battery", 8)]


def test_expectations_take_any_rules(spark, data):
    write_raw_file(
        data, "vehicle_logs", [{"speed_kmh": speed} for speed in (10, 999, None)]
    )
    counts = telemetry.telemetry_expectation_stream(
        spark, data, rules={"sane": "speed_kmh < 300"}
    )
    assert collect_rows(counts) == [(NOON.date(), "sane", 1, 2)]


def test_columns_that_early_payload_files_lack_are_null(spark, data):
    write_raw_file(data, "gateway_payload", pa.table({"request_id": [7]}))
    write_raw_file(
        data, "gateway_payload", [{"timestamp_ms": NOON_MS + 5, "status_code": 200}]
    )
    assert collect_rows(gateway.payload_tracking_stream(spark, data)) == [
        (1, None, datetime(2026, 1, 10, 12, 0, 0, 5000), NOON.date(), 200, None),
        (7, None, None, None, None, None),
    ]


def test_the_quota_and_its_period_are_parameters(spark, data, work):
    for minute in (0, 30, 59):
        request = {"request_id": minute, "timestamp_ms": NOON_MS + minute * 60_000}
        write_raw_file(data, "gateway_payload", [request | {"client_user_id": "a"}])
        counts = gateway.rate_limit_stream(
            spark, data, work, calls=2, period_seconds=3600
        )
    assert collect_rows(counts) == [("a", NOON, 3, 2, 1)]


def test_a_new_price_list_leaves_finished_calls_alone(spark, data, work):
    chunk = {"model": "m", "input_tokens": 1000}
    for call_id, rate in [(1, 5), (2, 7)]:
        entry = {
            "provider": f"p{rate}",
            "model": "m",
            "list_order": -rate,
            "cost_per_1k_in": rate,
        }
        write_raw_file(data, "providers", [entry])
        write_raw_file(data, "reply_chunks", [chunk | {"call_id": call_id}])
        calls = costs.reply_metering_stream(spark, data, work)
    assert collect_rows(calls, "call_id", "provider", "cost_usd") == [
        (1, "p5", 5.0),
        (2, "p7", 7.0),
    ]


def test_a_late_upload_updates_its_day_once(spark, data, work):
    line = {
        "ts": "2026-01-01T00:00:00",
        "in_tok": "1",
        "out_tok": "1",
        "cost_usd": "0.1",
    }
    write_raw_file(data, "cost_ledger", [line, line | {"ts": "2026-02-01T00:00:00"}])
    costs.cost_upload_stream(spark, data, work)

    (work / "uploads" / "late.csv").write_text(
        f"{LEDGER_HEADER}\n2026-01-01T09:00:00,,,,1,1,0.2\n"
    )
    os.utime(work / "uploads" / "late.csv", (0, 0))
    costs.cost_upload_stream(spark, data, work)
    delete_last_checkpoint_commits(work)
    assert collect_rows(costs.cost_upload_stream(spark, data, work)) == [
        (date(2026, 1, 1), None, 2, 0.3),
        (date(2026, 2, 1), None, 1, 0.1),
    ]


def test_a_job_with_an_interval_runs_until_a_stream_is_stopped(spark, data, work):
    def wait_for_batch(number):
        deadline = time.time() + 120
        while not (work / "checkpoints" / "silver" / "commits" / str(number)).exists():
            assert time.time() < deadline and not running.done()
            time.sleep(0.1)

    write_raw_file(data, "vehicle_logs", [{"battery_pct": 10.0}])
    with ThreadPoolExecutor(1) as pool:
        job = telemetry.telemetry_bronze_silver_gold
        running = pool.submit(job, spark, data, work, every="200 milliseconds")
        try:
            wait_for_batch(0)
            write_raw_file(data, "vehicle_logs", [{"battery_pct": 20.0}])
            wait_for_batch(1)
        finally:
            spark.streams.active[0].stop()
    assert collect_rows(running.result()) == [(None, 15.0, 2)]
    assert spark.streams.active == []


def make_source_rows(source, numbers):
    """One row of a source for each number, with its own key, that many seconds after noon."""
    for n in numbers:
        at = NOON + timedelta(seconds=n)
        yield {
            "vehicle_logs": {
                "log_id": str(n),
                "vehicle_id": str(n),
                "battery_pct": 1.0,
            },
            "gateway_payload": {
                "request_id": n,
                "client_user_id": str(n),
                "timestamp_ms": NOON_MS + 1000 * n if n % 5 else None,
            },
            "reply_chunks": {"call_id": n},
            "agent_spans": {"span_id": n, "started_at": at, "ended_at": at},
        }[source]


def get_stage_io_row_counts(spark):
    """By stage, the rows that Spark has read from files and written to them."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    newest = (
        context.statusStore().stageList(None, False, False, no_quantiles, None).take(80)
    )
    stages = map(newest.apply, range(newest.size()))
    return {
        stage.stageId(): stage.inputRecords() + stage.outputRecords()
        for stage in stages
    }


@pytest.mark.parametrize("job", SOURCE_BY_JOB, ids=lambda job: job.__name__)
def test_a_batch_costs_the_same_after_ten_times_the_history(spark, tmp_path, job):
    def cost_after(history):
        data = tmp_path / f"data{history}"
        work = tmp_path / f"work{history}"
        write_raw_file(data, "providers", [{"provider": "p", "model": "m"}])
        for numbers in (range(history), [30_000], range(40_000, 40_020)):
            write_raw_file(
                data, SOURCE_BY_JOB[job], make_source_rows(SOURCE_BY_JOB[job], numbers)
            )
            last_stage = max(get_stage_io_row_counts(spark), default=-1)
            job(spark, data, work)
        return sum(
            moved
            for stage, moved in get_stage_io_row_counts(spark).items()
            if stage > last_stage
        )

    assert 0 < cost_after(10_000) <= 1.2 * cost_after(1000)


def test_the_reports_read_the_tracking_table_once_it_is_there(
    spark, data, work, caplog
):
    write_raw_file(data, "cost_ledger", [{"provider": "p", "cost_usd": "2"}])
    assert gateway.tracking_reports_refresh(spark, data, work).count() == 1
    assert "No gateway request" in caplog.text

    write_raw_file(
        data,
        "gateway_payload",
        [{"request_id": 1, "timestamp_ms": NOON_MS, "total_tokens": 50}] * 2,
    )
    assert collect_rows(gateway.tracking_reports_refresh(spark, data, work)) == [
        ("minute", "2026-01-10 12:00", "gateway", "gateway", None, 1, 50, 0.005),
        ("spend", None, "external", "p", None, 1, None, 2.0),
        ("spend", "2026-01-10", "gateway", "gateway", None, 1, 50, 0.005),
    ]
    assert collect_rows(spark.table(gateway.UNIFIED_VIEW), "cost") == [(0.005,), (2.0,)]
