"""Tests for reports on a small synthetic dataset against hand-calculated results.

Reports that guarantee a sort order are compared in the order their rows are returned.
"""

from datetime import date, datetime, timedelta

import pytest

from fleetmeter.jobs import get_all_jobs
from tests.support import NOON, NOON_MS, assert_same_rows, write_raw_file, collect_rows

DAY, NEXT_DAY = NOON.date(), date(2026, 1, 11)
EARLY = datetime(2026, 1, 10, 8)
LATE = datetime(2026, 1, 11, 8)

INPUT_TABLES = {
    "vehicle_logs": (
        "log_id logged_at speed_kmh",
        [("a", NOON, 10), ("a", NOON, 10), ("b", NOON, 40), ("c", NOON, None)]
        + [("d", datetime(2025, 12, 31, 23, 59), None)],
    ),
    "vehicles": (
        "vehicle_id model",
        [("V1", "A"), ("V2", "B"), ("V3", None), ("V4", "idle")],
    ),
    "trip_logs": (
        "trip_id vehicle_id distance_km energy_kwh",
        [(1, "V1", 10, 1), (1, "V1", 10, 1), (2, "V1", 40, 16), (3, "V2", 60, 12)]
        + [(4, "V2", None, 5), (5, "V3", 20, 10), (6, "V9", 100, 1)],
    ),
    "gateway_usage": (
        "request_id request_time user_name prompt_tokens completion_tokens latency_ms",
        [(1, "2026-01-10 12:00:00", "ann", 10, 5, 100)] * 2
        + [
            (2, "2026-01-11 03:00:00", "Ann", 40, 1, 2),
            (3, "2026-01-11 03:59:59", "Ann", 7, None, 3),
        ]
        + [(4, "2026-02-30 00:00:00", None, 1, 1, None)],
    ),
    "gateway_payload": (
        "request_id timestamp_ms status_code total_tokens custom_tags",
        [(1, NOON_MS + 1500, 200, 15, {"team": "x"})] * 2
        + [(2, NOON_MS + 60_000, 429, 40, {"Team": "x"}), (3, NOON_MS, 500, 5, None)]
        + [(9, None, None, None, None)],
    ),
    "cost_ledger": (
        "ts task provider in_tok out_tok cost_usd",
        [("2026-01-10T08:00:00", "report", "a", "1000", "10", "0.000025")] * 2
        + [("2026-01-11T08:00:00", "costfirst:report", "b", "2000", "0", "2")]
        + [
            ("2026-01-11T08:00:00", None, "b", "1,024", "5", "nan"),
            ("never", "", None, None, None, "1"),
        ],
    ),
    "providers": (
        "provider model cost_per_1k_in cost_per_1k_out has_key routes",
        [
            (name, "m", rate, 100, name != "keyless", [("default", "report", 1)])
            for name, rate in [("keyless", 1), ("a", 2), ("b", 3)]
        ],
    ),
    "router_calls": ("call_id run_id", [(1, 1), (2, 1), (3, 2)]),
    "reply_chunks": (
        "call_id seq model input_tokens output_tokens",
        [
            (1, 2, "", 0, 20),
            (1, 1, "m", 500, 30),
            (1, 1, "m", 500, 30),
            (3, 1, None, 7, None),
            (8, 1, "m", 1, 1),
        ],
    ),
    "agent_spans": (
        "span_id parent_span_id ended_at span_status metadata",
        [(1, None, NOON + timedelta(seconds=3), "OK", {"source": "model", "user": "u"})]
        * 2
        + [
            (2, None, None, "ERROR", {"source": "model", "user": "u"}),
            (3, 1, NOON, "ERROR", None),
        ]
        + [(4, None, None, None, None)],
    ),
    "agent_questions": (
        "route_label classifier_reply",
        [
            ("DATA", "no data"),
            ("DATA", "DATA"),
            ("DATA", "DATA"),
            ("DATA", None),
            (None, "ＤＡＴＡ"),
        ],
    ),
    "governance_log": (
        "verb object_name object_column setting setting_value",
        [("SET_TAG", "t", "c", "pii", "name"), ("SET_TAG", "t", "c", "pii", None)]
        + [
            ("SET_TAG", "u", "d", "pii", "address"),
            ("SET_TAG", "v", "e", "PII", "name"),
        ]
        + [
            ("SET_MASK", "t", "c"),
            ("SET_MASK", "u", "d"),
            ("DROP_MASK", "u", "d"),
            ("SET_ROW_FILTER", "u"),
        ]
        + [
            ("READS_FROM", target, None, source)
            for target, source in ["vt", "vt", "tu", "ut", ("u", None)]
        ],
    ),
}

EXPECTED_ORDERED_ROWS = {
    "speed_by_hour": [(12, 20.0, 4), (23, None, 1)],
    "logs_by_month": [("2025-12", 1), ("2026-01", 4)],
    "top_distance_vehicles": [
        (1, "V9", 100.0, 1),
        (2, "V1", 60.0, 3),
        (3, "V2", 60.0, 1),
        (4, "V3", 20.0, 1),
    ],
    "usage_daily": [
        (None, 1, 2, 0.0002),
        ("2026-01-10", 2, 30, 0.003),
        ("2026-01-11", 2, 41, 0.0041),
    ],
    "usage_by_user": [("Ann", 2, 41, 3.0), ("ann", 2, 30, 100.0), (None, 1, 2, None)],
    "usage_by_hour": [(None, 1, None), (3, 2, 3.0), (12, 2, 100.0)],
    "payload_by_minute": [
        ("2026-01-10 12:01", 429, 1, 40),
        ("2026-01-10 12:00", 200, 2, 30),
        ("2026-01-10 12:00", 500, 1, 5),
        (None, None, 1, None),
    ],
    "cost_total": [(3.0001, 5)],
    "cost_by_provider": [
        ("b", 2.0, 2000, 5),
        (None, 1.0, None, None),
        ("a", 0.0001, 2000, 20),
    ],
    "cost_by_task": [
        ("costfirst:report", "b", 2.0),
        ("", None, 1.0),
        ("report", "a", 0.00005),
        (None, "b", None),
    ],
    "cost_daily": [(None, 1.0, 1), (DAY, 0.00005, 2), (NEXT_DAY, 2.0, 2)],
    "recent_costs": [
        (1, LATE, None, "b", None, "1,024", "5", "nan"),
        (2, LATE, "costfirst:report", "b", None, "2000", "0", "2"),
        (3, EARLY, "report", "a", None, "1000", "10", "0.000025"),
        (4, EARLY, "report", "a", None, "1000", "10", "0.000025"),
    ],
    "unified_costs": [
        ("external", "b", 2.0, LATE),
        ("external", "b", None, LATE),
        ("gateway", "gateway", 0.004, NOON + timedelta(minutes=1)),
        *[("gateway", "gateway", 0.0015, NOON + timedelta(seconds=1))] * 2,
        ("gateway", "gateway", 0.0005, NOON),
        *[("external", "a", 0.000025, EARLY)] * 2,
        ("external", None, 1.0, None),
        ("gateway", "gateway", None, None),
    ],
}

EXPECTED_UNORDERED_ROWS = {
    "distance_by_model": [
        ("model", "A", 3, 20.0),
        ("model", "B", 2, 60.0),
        ("model", None, 1, 20.0),
        ("fleet", None, 7, 40.0),
    ],
    "efficiency_by_model": [
        ("A", 3, 0.2, 0.3),
        ("B", 1, 0.2, 0.2),
        (None, 1, 0.5, 0.5),
    ],
    "most_efficient": [
        ("vehicle", 1, "V1", 0.2, 3),
        ("vehicle", 2, "V2", 0.2, 1),
        ("vehicle", 3, "V3", 0.5, 1),
        ("model", 1, "A", 0.2, 3),
        ("model", 2, "B", 0.2, 1),
    ],
    "cost_by_run": [(1, 2, 500, 20, 2.5), (2, 1, 7, 0, 0.0)],
    "gateway_log_reconcile": [
        (2, "tokens_differ", 41, 40),
        (4, "usage_only", 2, None),
        (9, "payload_only", None, None),
    ],
    "cost_allocation": [
        ("team", "x", 1, 15, 0.0015),
        ("team", None, 3, 45, 0.0045),
        *(
            (dimension, None, 4, 60, 0.006)
            for dimension in ("project", "workspace", "sku", "total")
        ),
    ],
    "routing_what_if": [("default", "report", "a", 3, 10.0)],
    "agent_daily_report": [(DAY, "model", 2, 1, 1, 3.0), (DAY, None, 1, 0, 0, None)],
    "pii_protection_audit": [
        ("t", "c", None, True, False),
        ("u", "d", "address", False, True),
    ],
    "question_route_agreement": [
        ("DATA", "DATA", 3, 0.75),
        ("DATA", "GENERAL", 1, 0.25),
        (None, "GENERAL", 1, 1.0),
    ],
    "table_lineage_closure": [
        ("v", "t", 1, True),
        ("v", "u", 2, True),
        ("t", "u", 1, True),
        ("u", "t", 1, True),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, (columns, records) in INPUT_TABLES.items():
        write_raw_file(
            data_dir,
            table_name,
            [dict(zip(columns.split(), record)) for record in records],
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_ordered_report_matches_expected_rows(spark, worked_dir, name):
    assert (
        list(map(tuple, get_all_jobs()[name](spark, worked_dir).collect()))
        == EXPECTED_ORDERED_ROWS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_ROWS)
def test_unordered_report_matches_expected_rows(spark, worked_dir, name):
    assert_same_rows(
        collect_rows(get_all_jobs()[name](spark, worked_dir)),
        EXPECTED_UNORDERED_ROWS[name],
    )
