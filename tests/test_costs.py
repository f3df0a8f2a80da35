"""Tests for routing, metering, pricing and the cost ledger. All providers and prices are synthetic."""

import random
from decimal import Decimal

import pytest

from fleetmeter.operators.costs import ledger, pricing, replies, routing
from fleetmeter.plans.costs import uploads
from fleetmeter.sources.tables import load_records
from fleetmeter.streaming.costs import cost_upload_stream
from tests.support import LEDGER_HEADER, write_raw_file, collect_rows, table

USAGE_RECORD = {
    "ts": "2026-01-10T12:00:00",
    "in_tok": "1",
    "out_tok": "2",
    "cost_usd": "0.000050",
}
LATER_LEDGER_CSV = f"{LEDGER_HEADER}\n2026-01-11T00:00:00,t,p,m,1,1,1\n"


def make_provider_record(
    provider, model, *routes, has_key=True, rates=("0.001", "0.004")
):
    return {
        "provider": provider,
        "model": model,
        "has_key": has_key,
        "cost_per_1k_in": Decimal(rates[0]),
        "cost_per_1k_out": Decimal(rates[1]),
        "routes": list(routes) or None,
    }


def test_first_provider_entry_sets_model_price(spark):
    entries = [
        make_provider_record("z", "m", has_key=False),
        make_provider_record("a", "m", rates=("9", "9")),
    ]
    calls = load_records(
        spark,
        [(model, 1500, 500) for model in ("m", "x", "", None)],
        {"model": "string", "in_tok": "bigint", "out_tok": "bigint"},
    )
    priced_df = pricing.price_calls(calls, table(spark, "providers", entries))
    assert collect_rows(priced_df, "model", "provider", "cost_usd") == [
        (None, "unknown", 0),
        ("", "unknown", 0),
        ("m", "z", Decimal("0.0035")),
        ("x", "x", 0),
    ]


def test_ledger_lines_without_model_match_no_provider(spark):
    costs = ledger.parse_lines(
        table(spark, "cost_ledger", [USAGE_RECORD | {"model": ""}, USAGE_RECORD])
    )
    repriced_df = pricing.reprice(
        costs, table(spark, "providers", [make_provider_record("nameless", "")])
    )
    assert collect_rows(repriced_df) == [("unknown", 2, 2, 4, 0.0)]


def test_replacing_entries_preserves_order_and_ignores_unknown_providers(spark):
    providers = table(
        spark,
        "providers",
        [make_provider_record("a", "old"), make_provider_record("b", "new")],
    )
    updates = table(
        spark,
        "providers",
        [
            make_provider_record("x", "y"),
            make_provider_record("a", "new", rates=("0", "0")),
        ],
    )
    updated_df = pricing.replace_provider_entries(
        providers, updates.drop("list_order", "has_key", "routes")
    )
    assert collect_rows(pricing.get_model_prices(updated_df)) == [("new", "a", 0, 0)]


def test_routing_precedence(spark):
    providers = [
        make_provider_record(
            "a",
            "ma",
            ("default", "report", 3),
            ("default", "odd", None),
            (None, None, 1),
        ),
        make_provider_record("b", "mb", ("default", "report", 2)),
        make_provider_record("c", "mc", ("default", "report", 2)),
        make_provider_record(
            "keyless",
            "mk",
            ("default", "report", 1),
            ("default", "lonely", 1),
            has_key=False,
        ),
    ]
    cases = [
        ({"provider_override": "c", "task": "report"}, "c", "override"),
        ({"provider_override": "keyless", "task": "report"}, None, "none"),
        ({"provider_override": "", "task": "report"}, "b", "task"),
        ({"task": "report", "strategy": "cost-first"}, "a", "primary"),
        ({"task": "lonely"}, "a", "primary"),
        (
            {"task": "odd", "primary_provider": "keyless", "fallback_provider": "b"},
            "b",
            "fallback",
        ),
        ({"primary_provider": "A"}, None, "none"),
    ]
    calls = table(spark, "router_calls", [call for call, *_ in cases])
    routed_df = routing.route(calls, table(spark, "providers", providers))
    expected = [(n, *outcome) for n, (_, *outcome) in enumerate(cases, start=1)]
    assert collect_rows(routed_df, "call_id", "provider", "reason") == expected


@pytest.mark.parametrize("count", [0, 3, routing.MAX_INLINED_PROVIDERS + 1])
def test_calls_fan_out_to_all_providers_with_api_key(spark, count):
    entries = [make_provider_record(f"p{n}", "m") for n in range(count)] + [
        make_provider_record("x", "m", has_key=False)
    ]
    calls = table(spark, "router_calls", [{}, {}])
    providers = table(spark, "providers", entries)
    expected = sorted(
        (call_id, f"p{n}", "m") for call_id in (1, 2) for n in range(count)
    )
    requests = routing.fan_out_to_providers(calls, providers)
    assert collect_rows(requests, "call_id", "provider", "model") == expected


def test_assemble_uses_last_reported_token_counts(spark):
    reported_usage = [("first", 9, 1), ("second", 5, None), ("", 0, 0)]
    chunks = [
        {"model": m, "output_tokens": out_tok, "input_tokens": in_tok}
        for m, out_tok, in_tok in reported_usage
    ]
    assembled_df = replies.assemble(
        table(spark, "reply_chunks", [*chunks, {"call_id": 2}])
    )
    assert collect_rows(assembled_df) == [(1, "", "second", 1, 5), (2, "", None, 0, 0)]


def test_assemble_handles_out_of_order_chunks_duplicates_and_gaps(spark):
    rng = random.Random(7)
    fragments = ["a", "a", " ", "\n", "🚗", "", None]
    chunks = [
        {"seq": seq, "content": rng.choice(fragments)} for seq in range(-400, 3000, 3)
    ]
    expected = "".join(chunk["content"] or "" for chunk in chunks)
    shuffled_chunks = rng.sample(chunks * 2, 2 * len(chunks))
    assembled_df = replies.assemble(
        table(spark, "reply_chunks", shuffled_chunks), segment_chunks=50
    )
    assert collect_rows(assembled_df, "reply_text") == [(expected,)]


def test_cost_first_strategy_requires_exact_prefix(spark):
    tasks = ["costfirst:report", "report", None, " costfirst:x", "CostFirst:x"]
    costs = ledger.parse_lines(
        table(spark, "cost_ledger", [{"task": task} for task in tasks])
    )
    assert collect_rows(ledger.spend_by_strategy(costs)) == [
        ("cost-first", None, 1),
        ("default", None, 4),
    ]


def test_cost_table_is_created_once_and_records_rejection_reasons(spark, data, work):
    header = {name: name for name in LEDGER_HEADER.split(",")}
    invalid_records = [
        USAGE_RECORD | {"in_tok": "1,024", "cost_usd": "nan"},
        USAGE_RECORD | {"ts": ""},
    ]
    write_raw_file(
        data, "cost_ledger", [USAGE_RECORD | {"task": ""}, header, *invalid_records]
    )
    uploads.cost_csv_load(spark, data, work, "cost_load")

    (work / "uploads" / "more.csv").write_text(LATER_LEDGER_CSV)
    rerun_df = uploads.cost_csv_load(spark, data, work, "cost_load")
    assert collect_rows(rerun_df, "task", "cost_usd") == [(None, Decimal("0.00005"))]
    assert collect_rows(spark.table("cost_load.model_costs_rejected"), "reason") == [
        ("unreadable in_tok, unreadable cost_usd",),
        ("unreadable ts",),
    ]


def test_dashboard_refresh_includes_new_uploads(spark, data, work):
    def refresh():
        tiles = uploads.cost_dashboard_refresh(spark, data, work)
        return collect_rows(
            tiles.filter("tile IN ('strategy', 'total')"), "tile", "cost", "requests"
        )

    write_raw_file(data, "cost_ledger", [USAGE_RECORD])
    assert refresh() == [("strategy", 0.00005, 1), ("total", 0.0001, 1)]
    (work / "uploads" / "more.csv").write_text(LATER_LEDGER_CSV)
    assert refresh() == [("strategy", 1.00005, 2), ("total", 1.0001, 2)]


def test_columns_are_mapped_by_header_and_malformed_rows_are_quarantined(
    spark, data, work
):
    # Synthetic CSV files, some of them deliberately malformed.
    row_prefix = "2026-01-01T00:00:00,t,p,m"
    files = {
        "surplus": f"{LEDGER_HEADER}\n{row_prefix},1,024,500,0.01\n{row_prefix},1,2\n{row_prefix},1,2,3,\n",
        "swapped": f"ts,task,provider,model,out_tok,in_tok,cost_usd\n{row_prefix},7,5,0.5\n",
        "headless": f"{row_prefix},1,1,100\n{row_prefix},1,1,200\n",
        "windows": f'{LEDGER_HEADER}\r\n2026-01-01T00:00:00,t,"a\r\nb",m,1,2,0.25\r\n',
    }
    data.mkdir()
    for name, text in files.items():
        (data / f"{name}.csv").write_bytes(text.encode())

    batch_df = uploads.cost_csv_load(spark, data, work, "strict", upload_dir=str(data))
    assert collect_rows(batch_df, "provider", "in_tok", "out_tok") == [
        ("a\r\nb", 1, 2),
        ("p", 5, 7),
    ]
    streamed_df = cost_upload_stream(spark, data, work, upload_dir=str(data))
    assert collect_rows(streamed_df, "provider", "cost_usd") == [
        ("a\r\nb", 0.25),
        ("p", 0.5),
    ]
    for rejects_path in (
        f"{work}/strict.db/model_costs_rejected",
        f"{work}/rejected_lines",
    ):
        reasons = [
            reason.split(":")[0]
            for (reason,) in collect_rows(spark.read.parquet(rejects_path), "reason")
        ]
        assert (
            reasons == ["file without the header"] * 2 + ["wrong number of fields"] * 3
        )


def test_new_raw_ledger_files_are_ingested_after_restart(spark, data, work):
    for expected in (1, 2):
        write_raw_file(data, "cost_ledger", [USAGE_RECORD])
        tiles = uploads.cost_dashboard_refresh(spark, data, work / "batch").filter(
            "tile = 'total'"
        )
        spend = cost_upload_stream(spark, data, work / "stream")
        assert (
            collect_rows(tiles, "requests")
            == collect_rows(spend, "requests")
            == [(expected,)]
        )
