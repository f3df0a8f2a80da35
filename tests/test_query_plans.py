"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from fleetmeter.jobs import get_all_jobs
from fleetmeter.operators import skew
from fleetmeter.operators.fleet import trips
from fleetmeter.plans.costs import calls
from fleetmeter.session import session_setting
from tests.support import assert_matches_sql, get_physical_plan

# Jobs that only apply row-wise transformations or look up values in a config table.
JOBS_WITHOUT_SHUFFLE = [
    "low_battery_readings",
    "telemetry_preview",
    "usage_enrich",
    "recent_costs",
    "route_calls",
    "governed_telemetry_read",
    "mask_by_tag",
    "screen_generated_sql",
    "result_context_build",
    "answer_figure_check",
]

# Jobs on wide tables, mapped to the columns they should read after column pruning.
EXPECTED_COLUMNS_READ = {
    "battery_by_location": "location battery_pct",
    "usage_by_hour": "request_time latency_ms",
    "cost_total": "cost_usd",
    "rate_limit_verdicts": "request_id timestamp_ms status_code client_user_id",
    "cost_by_run": "call_id run_id seq model input_tokens output_tokens",
    "question_routes": "question_id classifier_reply",
    "span_tree_paths": "span_id trace_id parent_span_id span_name",
}


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize("name", JOBS_WITHOUT_SHUFFLE)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(get_all_jobs()[name](spark, small_dir))
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS_READ)
def test_unused_columns_are_pruned(spark, small_dir, name):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(get_all_jobs()[name](spark, small_dir)),
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == set(
        EXPECTED_COLUMNS_READ[name].split()
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("low_battery_readings", "LessThanOrEqual(battery_pct,30.0)"),
        ("latency_percentiles", "EqualTo(status_code,200)"),
        ("agent_daily_report", "IsNull(parent_span_id)"),
        ("pii_protection_audit", "EqualTo(setting,pii)"),
    ],
)
def test_predicates_are_pushed_down(spark, small_dir, name, pushed):
    assert pushed in get_physical_plan(get_all_jobs()[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "table"),
    [("most_efficient", "trip_logs"), ("cost_allocation", "gateway_payload")],
)
def test_multi_part_reports_scan_source_table_once(spark, small_dir, name, table):
    report_df = get_all_jobs()[name](spark, small_dir)
    report_df.collect()
    final_plan = get_physical_plan(report_df).split("\n+- == Initial Plan")[0]
    assert len(re.findall(rf"ColumnarToRow\n.*FileScan.*{table}", final_plan)) == 1


def test_spend_forecast_does_not_rescan_source_log(spark, small_dir):
    assert "FileScan" not in get_physical_plan(
        get_all_jobs()["team_spend_forecast"](spark, small_dir)
    )


def test_join_vehicles_splits_skewed_partition(spark):
    trips_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS vehicle_id"
    )
    joined_df = trips.join_vehicles(trips_df, spark.range(9).toDF("vehicle_id"))
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "job", [calls.route_calls, calls.cost_by_call], ids=lambda j: j.__name__
)
def test_large_price_table_falls_back_to_shuffle_join(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 2)
    result_df = job(spark, small_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, job, small_dir)
