"""Tests for executing model-generated SQL. The malicious statements are synthetic."""

import json
from decimal import Decimal

import pytest

from fleetmeter.operators.assistant import generated_sql
from fleetmeter.plans.assistant.answers import text_to_sql_answers
from tests.support import write_raw_file, collect_rows, collect_sql_rows

ORDER_BY_DISTANCE_SQL = "SELECT trip_id FROM trip_logs ORDER BY distance_km DESC"


@pytest.fixture
def ask(spark, data, work):
    """Return a helper that runs one question per SQL statement and collects results in order."""
    write_raw_file(data, "vehicles", [{"model": "Mk  I"}])
    write_raw_file(
        data, "trip_logs", [{"distance_km": Decimal(km)} for km in range(1, 31)]
    )

    def run_statements(statements, **options):
        write_raw_file(
            data,
            "agent_questions",
            [{"sql_reply": statement} for statement in statements],
        )
        return (
            text_to_sql_answers(spark, data, work, **options)
            .orderBy("question_id")
            .collect()
        )

    return run_statements


def test_statements_query_full_tables_and_return_at_most_ten_rows(ask, monkeypatch):
    monkeypatch.setattr(generated_sql, "PAGE_STATEMENTS", 2)
    join_sql = "select model, Sum (distance_km) AS Km from trip_logs join vehicles USING (vehicle_id)"
    two_rows, truncated, empty, aggregated, unknown_column, divide_by_zero = ask(
        [
            f"```sql\n{ORDER_BY_DISTANCE_SQL} LIMIT 2;\n```",
            f"{ORDER_BY_DISTANCE_SQL} limit 25",
            f"{ORDER_BY_DISTANCE_SQL} LIMIT 0",
            f"{join_sql} WHERE model = 'Mk  I' GROUP BY 1",
            "SELECT no_such_column FROM vehicles",
            "SELECT 1 / (trip_id - 1) FROM trip_logs",
        ]
    )
    assert two_rows.context == '{"trip_id":"30"}\n{"trip_id":"29"}'
    assert [json.loads(line) for line in truncated.context.split()] == [
        {"trip_id": str(n)} for n in range(30, 20, -1)
    ]
    assert (empty.status, empty.answer) == ("no_rows", None)
    assert aggregated.answer == '[source: fleet tables] {"model":"Mk  I","Km":"465.0"}'
    assert unknown_column.status == divide_by_zero.status == "failed"
    assert (
        "no_such_column" in unknown_column.error
        and "DIVIDE_BY_ZERO" in divide_by_zero.error
    )


def test_recorded_statement_results_match_duckdb(spark, small_dir):
    answered_df = text_to_sql_answers(spark, small_dir).filter("status = 'answered'")
    results = collect_rows(answered_df, "sql_text", "context")
    assert len(results) > 30
    for statement, context in results:
        actual = [
            float(list(json.loads(line).values())[1]) for line in context.split("\n")
        ]
        expected = sorted(
            (float(row[1]) for row in collect_sql_rows(statement, small_dir)),
            reverse=True,
        )
        assert actual == pytest.approx(expected[:10], abs=1e-5)


def test_benign_sql_is_not_rejected(ask):
    results = ask(
        [
            "SELECT quarter(trip_date), ifnull(energy_kwh, 0) FROM trip_logs",
            "SELECT model, count(*) FROM vehicles GROUP BY ROLLUP (model)",
            "SELECT count(*) FROM vehicles WHERE model = 'Mk (I); -- using'",
            "SELECT distance_km AS `distance (km)` FROM trip_logs",
            "SELECT distance_km / km FROM trip_logs, (SELECT sum(distance_km) km FROM trip_logs)",
        ]
    )
    assert [(result.status, result.error) for result in results] == [
        ("answered", None)
    ] * 5


def test_long_running_join_is_cancelled_on_timeout(ask):
    joins = " ".join(f"JOIN trip_logs {alias} USING (vehicle_id)" for alias in "bcdef")
    [result] = ask([f"SELECT count(*) FROM trip_logs a {joins}"], timeout_seconds=0.2)
    assert (result.status, result.error) == ("failed", "cancelled after 0.2 seconds")
