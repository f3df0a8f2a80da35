"""Raw table schemas and schema validation helpers."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

Columns = Mapping[str, str]

TABLES: dict[str, Columns] = {
    "vehicle_logs": {
        "log_id": "string",
        "vehicle_id": "string",
        "location": "string",
        "battery_pct": "double",
        "speed_kmh": "int",
        "temperature_c": "double",
        "logged_at": "timestamp",
        "received_at": "timestamp",
    },
    "vehicles": {
        "vehicle_id": "string",
        "model": "string",
        "model_year": "bigint",
        "battery_kwh": "double",
        "drivetrain": "string",
    },
    "trip_logs": {
        "trip_id": "bigint",
        "vehicle_id": "string",
        "trip_date": "date",
        "distance_km": "decimal(5,1)",
        "energy_kwh": "decimal(4,1)",
        "avg_speed_kmh": "decimal(4,1)",
        "battery_temp_c": "decimal(3,1)",
        "regen_kwh": "decimal(3,1)",
    },
    "gateway_usage": {
        "request_id": "bigint",
        "request_time": "string",
        "user_name": "string",
        "model": "string",
        "prompt": "string",
        "prompt_tokens": "bigint",
        "completion_tokens": "bigint",
        "status_code": "bigint",
        "latency_ms": "bigint",
    },
    "gateway_payload": {
        "request_id": "bigint",
        "timestamp_ms": "bigint",
        "status_code": "int",
        "total_tokens": "bigint",
        "client_user_id": "string",
        "workspace": "string",
        "sku": "string",
        "custom_tags": "map<string,string>",
        "request_text": "string",
        "response_text": "string",
    },
    "cost_ledger": {
        "ts": "string",
        "task": "string",
        "provider": "string",
        "model": "string",
        "in_tok": "string",
        "out_tok": "string",
        "cost_usd": "string",
    },
    "providers": {
        "provider": "string",
        "model": "string",
        "list_order": "int",
        "cost_per_1k_in": "decimal(12,6)",
        "cost_per_1k_out": "decimal(12,6)",
        "has_key": "boolean",
        "routes": "array<struct<strategy:string,task:string,preference:int>>",
    },
    "router_calls": {
        "call_id": "bigint",
        "run_id": "bigint",
        "called_at": "timestamp",
        "strategy": "string",
        "task": "string",
        "provider_override": "string",
        "primary_provider": "string",
        "fallback_provider": "string",
        "prompt": "string",
    },
    "reply_chunks": {
        "call_id": "bigint",
        "seq": "bigint",
        "content": "string",
        "model": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
    },
    "agent_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp",
        "user_id": "string",
        "session_id": "string",
        "question": "string",
        "route_label": "string",
        "classifier_reply": "string",
        "service_error": "string",
        "service_text": "string",
        "service_sql": "string",
        "service_columns": "array<string>",
        "service_rows": "array<array<string>>",
        "sql_reply": "string",
        "sql_output": "string",
        "summary_reply": "string",
        "plain_reply": "string",
    },
    "agent_spans": {
        "span_id": "bigint",
        "trace_id": "bigint",
        "parent_span_id": "bigint",
        "span_name": "string",
        "span_type": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "span_status": "string",
        "input_text": "string",
        "output_text": "string",
        "metadata": "map<string,string>",
    },
    "governance_log": {
        "event_id": "bigint",
        "event_time": "timestamp",
        "verb": "string",
        "object_name": "string",
        "object_column": "string",
        "principal": "string",
        "setting": "string",
        "setting_value": "string",
    },
    "judge_replies": {
        "span_id": "bigint",
        "scorer": "string",
        "attempt": "bigint",
        "reply": "string",
        "error": "string",
    },
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def diff_schemas(
    actual: StructType, expected: Columns, *, allow_extra: bool = False
) -> list[str]:
    """Return a message for each missing column, type mismatch or undeclared column.

    ``timestamp_ntz`` is treated as ``timestamp``, since all stored timestamps are UTC.
    """
    actual_types = {
        f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for f in actual
    }
    differences = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual_types.get(name) != dtype
    ]
    if not allow_extra:
        differences += [
            f"{name} is not declared" for name in actual_types if name not in expected
        ]
    return differences
