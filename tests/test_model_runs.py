"""Tests for inference jobs: failures, restarts and the ledger. Prompts and providers are fake."""

import time
from datetime import datetime
from decimal import Decimal

import pytest

from fleetmeter.plans.costs import runs, uploads
from fleetmeter.streaming.costs import cost_upload_stream
from tests.support import LEDGER_HEADER, write_raw_file, get_file_mtimes, collect_rows

PROVIDERS = [
    {"provider": "a", "model": "ma", "cost_per_1k_in": Decimal("0.0005")},
    {"provider": "b", "model": "ma", "cost_per_1k_in": Decimal(9)},
    {"provider": "keyless", "model": "mk", "has_key": False},
]


def test_ledger_is_append_only_csv(spark, data, work):
    write_raw_file(data, "providers", PROVIDERS)
    called_at = datetime(2026, 1, 2, 3, 4, 5, 6)
    write_raw_file(data, "router_calls", [{"task": 'a,"b"\nc', "called_at": called_at}])
    write_raw_file(
        data, "reply_chunks", [{"call_id": 2, "model": "ma", "input_tokens": 3 * 10**9}]
    )
    runs.logged_replies_to_ledger(spark, data, work)
    initial_mtimes = get_file_mtimes(work / "ledger")
    expected_line = '2026-01-02T03:04:05.000006,"a,""b""\nc",unknown,,0,0,0.000000'
    assert [path.read_text() for path in initial_mtimes] == [
        f"{LEDGER_HEADER}\n{expected_line}\n"
    ]

    write_raw_file(data, "router_calls", [{"call_id": 2}])
    ledger_df = runs.logged_replies_to_ledger(spark, data, work)
    assert collect_rows(ledger_df, "model", "in_tok", "cost_usd") == [
        ("", 0, 0),
        ("ma", 3 * 10**9, 1500),
    ]
    assert initial_mtimes.items() < get_file_mtimes(work / "ledger").items()


@pytest.mark.parametrize("job", [uploads.cost_csv_load, cost_upload_stream])
def test_cost_reports_reconcile_with_routed_run_ledger(spark, small_dir, work, job):
    billed_df = (
        runs.routed_inference_run(spark, small_dir, work).groupBy().sum("cost_usd")
    )
    reported_df = (
        job(spark, small_dir, upload_dir=f"{work}/ledger").groupBy().sum("cost_usd")
    )
    assert float(reported_df.first()[0]) == pytest.approx(float(billed_df.first()[0]))


def make_failing_service(*failing_providers):
    """Return a stub service that responds with a 503 error for the given providers."""

    def respond(request):
        return (
            {"error": "503"}
            if request["provider"] in failing_providers
            else {"in_tok": 2, "out_tok": 0}
        )

    return respond
