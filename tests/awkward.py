"""Synthetic test tables, sampled from small pools of edge-case values so that ties are common."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import NOON, NOON_MS, write_raw_file

DAY_MS = 86_400_000
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

NAMES = ["", " ", "a", "A", "a ", "東京", "ｱ", "🚗", 'x,"y"\n\\']
TIMES = [NOON + timedelta(hours=hours) for hours in (0, 3, 11, 35, 600)]
TIMES += [
    NOON + timedelta(microseconds=5000),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]
COUNTS = [None, 0, 1, 2, 5, -3, 3_000_000_000]
STATUSES = [None, 200, 200, 429, 99, -1]
MODELS = [None, "", "m1", "m2", "M1", "wrenlet-0"]
PROVIDERS = ["orvanel", "a", "A", "", "東京", "unknown"]
TASKS = [
    None,
    "",
    "report",
    "costfirst:report",
    "costfirst:costfirst:report",
    'x,"y"\r\n',
]
STRATEGIES = ["default", "cost-first", "Cost-first", ""]
TEXTS = [
    *NAMES,
    "abc 1.50",
    "🚗🚗🚗 1.5.0",
    "[source: abc] 7",
    "a@b.c 03-1234-5678 GRIMVEX",
]
TEXTS.append("é" * 2001)
LABELS = [None, "", f"{IDEOGRAPHIC_SPACE}data\n", "NO DATA", "ＤＡＴＡ", "general"]
SQL_TEXTS = [
    "",
    "select 1",
    f"{IDEOGRAPHIC_SPACE}```sql\r\nSELECT 1\n``` ```",
    "```SELECT```",
    "```\n",
    "-- x",
]
OBJECTS = [
    "prod",
    "prod.fleet",
    *["prod.fleet.vehicle_logs"] * 3,
    "prod.fleet.t",
    "..",
    "",
    ".",
]
GROUPS = ["admins", "pii_readers", "g", "g@", ""]
USERS = [f"{name}@fleet.example" for name in ("admin", "reader", "analyst", "privacy")]
VERBS = {
    "ADD_MEMBER": GROUPS + [None] * 15,
    "GRANT": ["USE CATALOG", "USE SCHEMA", "SELECT", "select"],
    "READS_FROM": OBJECTS,
    "SET_TAG": ["pii", "PII", ""],
    **dict.fromkeys(["CREATE_TABLE", "COMMENT", "SET_MASK", "DROP_MASK"], [None]),
    **dict.fromkeys(["SET_ROW_FILTER", "DROP_ROW_FILTER"], [None]),
}


def nullable(pool):
    return [None, *pool]


def nullable_decimals(*values):
    return nullable(map(Decimal, values))


def nullable_maps(keys):
    values = nullable(NAMES[:4])
    return nullable(
        dict(zip(keys[start:], values[n:] + values))
        for start in (0, 1)
        for n in range(5)
    )


VALUE_POOLS = {
    "vehicle_logs": {
        "vehicle_id": NAMES,
        "location": nullable(NAMES),
        "battery_pct": [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            30.0,
            100.0,
            10.1,
            70.25,
            1e9,
        ],
        "speed_kmh": [None, 0, -1, 2**31 - 1],
        "temperature_c": [None, math.nan, 1.5],
        "logged_at": TIMES,
        "received_at": TIMES,
    },
    "trip_logs": {
        "vehicle_id": NAMES,
        "trip_date": [
            date(2026, month, day) for month in (1, 2) for day in range(1, 9)
        ],
        "distance_km": nullable_decimals("0", "-1", "0.1", "16", "9999.9"),
        "energy_kwh": nullable_decimals("0", "-1", "1", "999.9"),
        "avg_speed_kmh": nullable_decimals("0", "999.9"),
        "battery_temp_c": nullable_decimals("-99.9", "0.1", "99.9"),
        "regen_kwh": nullable_decimals("0"),
    },
    "gateway_usage": {
        "request_time": [
            *map(str, TIMES),
            "2026-01-10 24:00:00",
            "2026-01-10 12:00:00\n",
            "",
        ],
        **dict.fromkeys(["user_name", "model", "prompt"], nullable(NAMES)),
        **dict.fromkeys(["prompt_tokens", "completion_tokens", "latency_ms"], COUNTS),
        "status_code": STATUSES,
    },
    "gateway_payload": {
        "timestamp_ms": [
            None,
            -1,
            NOON_MS + 59_999,
            *(NOON_MS + d * DAY_MS for d in (0, 1, -20)),
        ],
        "status_code": STATUSES,
        "total_tokens": COUNTS,
        **dict.fromkeys(["client_user_id", "workspace", "sku"], nullable(NAMES)),
        "custom_tags": nullable_maps(["team", "project", "Team"]),
        **dict.fromkeys(["request_text", "response_text"], nullable(TEXTS)),
    },
    "cost_ledger": {
        "ts": [
            *(time.isoformat() for time in TIMES),
            None,
            "ts",
            "2026-02-29T00:00:00",
        ],
        "task": TASKS,
        "provider": nullable(NAMES),
        "model": MODELS,
        **dict.fromkeys(
            ["in_tok", "out_tok"], [None, "0", "007", "999999999", "1", "1 "]
        ),
        "cost_usd": [None, "0", "0.000050", "999999999999.999999", "1.", "12"],
    },
    "router_calls": {
        "run_id": [0, 1, -1],
        "called_at": TIMES,
        "strategy": STRATEGIES,
        "task": TASKS,
        "provider_override": [None] * 6 + PROVIDERS,
        "primary_provider": [*PROVIDERS, "nobody"],
        "fallback_provider": nullable(PROVIDERS),
        "prompt": TEXTS,
    },
    "reply_chunks": {
        "call_id": range(-2, 60),
        "content": nullable(NAMES),
        "model": MODELS,
        **dict.fromkeys(["input_tokens", "output_tokens"], COUNTS),
    },
    "agent_questions": {
        "asked_at": TIMES,
        "question": TEXTS,
        "route_label": [None, "DATA", "GENERAL", "data"],
        "classifier_reply": LABELS,
        **dict.fromkeys(["service_error", "service_text"], [None, "", "7 " * 200]),
        **dict.fromkeys(["service_sql", "sql_reply"], nullable(SQL_TEXTS)),
        "service_columns": [None, [], ["a", None, "b", "a"], NAMES],
        "service_rows": [
            None,
            [],
            [None],
            [[], ["1.5", None]],
            [NAMES[::-1]] * 10 + [["7"]],
        ],
        **dict.fromkeys(
            ["sql_output", "summary_reply", "plain_reply"], nullable(TEXTS)
        ),
    },
    "agent_spans": {
        "trace_id": [1] * 12 + list(range(12)),
        "parent_span_id": [None] * 20 + list(range(60)),
        "span_name": ["classify", "Classify", "", "a/b"],
        "started_at": TIMES,
        "ended_at": nullable(TIMES),
        "span_status": [None, "ERROR", "error"],
        "input_text": nullable(TEXTS),
        "output_text": TEXTS + LABELS,
        "metadata": nullable_maps(
            ["user", "source", "session", "sql", "model", "source_tables"]
        ),
    },
    "governance_log": {
        "event_time": TIMES,
        "verb": [*VERBS, "GRANT", "GRANT", "GRANT"],
        "object_name": nullable(OBJECTS),
        "object_column": [None, "", "vehicle_id", "battery_pct", "Location"],
        "principal": nullable(GROUPS + USERS),
        "setting_value": nullable(NAMES),
    },
    "documents": {"text": nullable(TEXTS)},
    "embeddings": {
        "embedding": [
            None,
            [1],
            *([x] * 63 + [y] for x in (0, 1) for y in (None, 0, -3e38)),
        ],
        "label": [None, 1, 2],
    },
}


def write_edge_case_tables(data_dir: Path, seed: int, num_rows: int = 300) -> None:
    """Generate every raw table from edge-case values and write it to ``data_dir``."""
    choice = random.Random(seed).choice
    for name, pools in VALUE_POOLS.items():
        records = [
            {column: choice(pool) for column, pool in pools.items()}
            for _ in range(num_rows)
        ]
        if name == "governance_log":
            records = [
                record | {"setting": choice(VERBS[record["verb"]])}
                for record in records
            ]
        write_raw_file(data_dir, name, records)

    capacities = [None, math.nan, math.inf, 0.0, -5.0, 4.1, 64.0]
    vehicles = [
        {"vehicle_id": name, "model": choice(MODELS), "battery_kwh": choice(capacities)}
        for name in [*NAMES[:-2], "idle"]
    ]
    write_raw_file(data_dir, "vehicles", vehicles)

    rates = [Decimal(rate) for rate in ("0", "0.000500", "0.000001", "999.999999")]
    providers = [
        {
            "provider": name,
            "model": choice(MODELS[1:]),
            "cost_per_1k_in": choice(rates),
            "cost_per_1k_out": choice(rates),
            "has_key": choice([True, True, False]),
            "routes": nullable(
                (choice(STRATEGIES), choice(TASKS), choice([None, 1, 2]))
                for _ in range(8)
            ),
        }
        for name in PROVIDERS
    ]
    write_raw_file(data_dir, "providers", providers)

    verdicts = [
        '{"result": "yes"}',
        '{"RESULT": "No", "rationale": ""}',
        '{"result": null}',
        "{}",
    ]
    judge_calls = [
        {
            "span_id": choice(range(40)),
            "scorer": choice(["safety", "relevance", "Safety", ""]),
            "reply": choice(nullable(TEXTS + verdicts * 5)),
            "error": choice([None, None, "", " "]),
        }
        for _ in range(num_rows)
    ]
    write_raw_file(data_dir, "judge_replies", judge_calls)
