"""Tests for grants, policies, tags and comments. All users and groups are synthetic."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from fleetmeter.operators.governance import policies
from fleetmeter.operators.governance.access import (
    Caller,
    resolve_readable_tables,
    resolve_callers,
)
from fleetmeter.plans.governance import access, metadata, reports
from fleetmeter.plans.governance.access import TELEMETRY_TABLE
from fleetmeter.sources.schemas import TABLES
from tests.support import (
    assert_matches_sql,
    write_raw_file,
    get_physical_plan,
    collect_rows,
    table,
)

READINGS = [
    {"location": location, "speed_kmh": 9}
    for location in ("東京", "東京 ", "大阪", None)
]
ADMIN = Caller("boss", frozenset({"admins"}))
OTHER = Caller("guest")


def make_add_member_statement(principal, group):
    return {"verb": "ADD_MEMBER", "principal": principal, "setting": group}


def make_grant_statement(principal, privilege, name):
    return {
        "verb": "GRANT",
        "principal": principal,
        "setting": privilege,
        "object_name": name,
    }


def make_statement(
    verb, column=None, setting=None, value=None, name=TELEMETRY_TABLE, **overrides
):
    target = {"object_name": name, "object_column": column}
    return (
        {"verb": verb, "setting": setting, "setting_value": value} | target | overrides
    )


READER_GRANTS = [
    make_grant_statement("everyone", "USE CATALOG", "prod"),
    make_grant_statement("readers", "USE SCHEMA", "prod.fleet"),
    make_grant_statement("readers", "SELECT", "prod"),
    make_add_member_statement("readers", "everyone"),
    make_add_member_statement("everyone", "loop"),
    make_add_member_statement("loop", "everyone"),
]


def test_read_access_requires_all_three_privileges_and_reports_most_specific_select(
    spark,
):
    log = [
        *READER_GRANTS,
        *(
            make_statement("CREATE_TABLE", name=n)
            for n in (TELEMETRY_TABLE, "prod.fleet.b", "prod.x.c")
        ),
        make_statement("CREATE_TABLE", name="prod.fleet.too.deep"),
        make_add_member_statement("in@x", "readers"),
        make_grant_statement("in@x", "SELECT", "prod.fleet.b"),
        make_grant_statement("in@x", "SELECT", "prod.fleet.never_created"),
        make_add_member_statement("out@x", "everyone"),
        make_add_member_statement("out@x", "admins"),
        make_grant_statement("out@x", "SELECT", TELEMETRY_TABLE),
        make_grant_statement("out@x", "USE SCHEMA", "prod"),
    ]
    log = table(spark, "governance_log", log)
    assert collect_rows(resolve_readable_tables(log)) == [
        ("in@x", "prod.fleet.b", "table"),
        ("in@x", TELEMETRY_TABLE, "catalog"),
    ]
    assert resolve_callers(
        log, ["in@x", "out@x", "new@x"], ["admins"], TELEMETRY_TABLE
    ) == [
        Caller("in@x"),
        Caller("out@x", frozenset({"admins"}), may_read=False),
        Caller("new@x", may_read=False),
    ]


def test_effective_access_matches_sql_on_dense_random_grants(spark, data):
    rng = random.Random(8)
    principals = [f"u{n}@x" for n in range(25)] + [f"g{n}" for n in range(15)] + [None]
    object_names = [
        ".".join(rng.choices(["a", "b", ""], k=rng.randint(1, 4))) for _ in range(80)
    ]
    privileges = ["USE CATALOG", "USE SCHEMA", "SELECT", "MODIFY"]
    log = [make_statement("CREATE_TABLE", name=name) for name in object_names[:60]]
    log += [make_add_member_statement(*rng.choices(principals, k=2)) for _ in range(50)]
    log += [
        make_grant_statement(*map(rng.choice, (principals, privileges, object_names)))
        for _ in range(300)
    ]
    write_raw_file(data, "governance_log", log)

    access_df = access.effective_access(spark, data)
    assert {level for (level,) in collect_rows(access_df, "select_level")} == {
        "catalog",
        "schema",
        "table",
    }
    assert_matches_sql(access_df, access.effective_access, data)


def test_views_update_when_policies_are_set_replaced_and_dropped(spark):
    governed_table = policies.GovernedTable(table(spark, "vehicle_logs", READINGS))
    governed_table.serve(ADMIN, "for_boss")
    governed_table.serve(OTHER, "for_guest")
    all_rows = collect_rows(spark.table("for_guest"))

    def query_guest_view():
        return collect_rows(spark.sql("SELECT location, vehicle_id FROM for_guest"))

    governed_table.set_row_filter("location", policies.TOKYO_ROW_FILTER)
    governed_table.set_mask("vehicle_id", policies.VEHICLE_ID_MASK)
    assert query_guest_view() == [("東京", "VH-***")]
    assert collect_rows(spark.table("for_guest").filter("vehicle_id = 'V1'")) == []
    assert collect_rows(spark.table("for_boss")) == all_rows

    governed_table.set_row_filter(
        "location", replace(policies.TOKYO_ROW_FILTER, body="value = '大阪'")
    )
    assert query_guest_view() == [("大阪", "VH-***")]

    governed_table.drop_row_filter()
    governed_table.drop_mask("vehicle_id")
    assert collect_rows(spark.table("for_guest")) == all_rows
    assert collect_rows(governed_table.read(replace(ADMIN, may_read=False))) == []


def test_row_filter_applies_before_masking_and_is_pushed_down(spark, data):
    write_raw_file(data, "vehicle_logs", READINGS)
    governed_table = policies.GovernedTable(
        spark.read.parquet(f"{data}/vehicle_logs.parquet")
    )
    governed_table.set_mask("location", policies.VEHICLE_ID_MASK)
    assert collect_rows(governed_table.read(OTHER), "location") == [("VH-***",)] * 4

    governed_table.set_row_filter("location", policies.TOKYO_ROW_FILTER)
    assert collect_rows(governed_table.read(OTHER), "log_id", "location") == [
        ("L0001", "VH-***")
    ]
    assert "EqualTo(location,東京)" in get_physical_plan(governed_table.read(OTHER))


def test_only_latest_policy_changes_apply(spark, data):
    write_raw_file(data, "vehicle_logs", READINGS)
    policy_changes = [
        make_statement("DROP_ROW_FILTER", event_time=datetime(2026, 2, 1)),
        make_statement("SET_ROW_FILTER"),
        make_statement("DROP_MASK", "vehicle_id"),
        make_statement("SET_MASK", "vehicle_id"),
    ]
    write_raw_file(
        data,
        "governance_log",
        [*READER_GRANTS, make_add_member_statement("a@x", "readers"), *policy_changes],
    )
    visible_df = access.governed_telemetry_read(spark, data, ["a@x", "A@x"])
    assert collect_rows(visible_df, "caller", "vehicle_id") == [("a@x", "VH-***")] * 4
    assert spark.table(policies.build_view_name("vehicle_logs", "a@x")).count() == 4


def test_tagged_columns_are_masked_for_unauthorized_callers(spark, data):
    write_raw_file(data, "vehicle_logs", READINGS[:1])
    tags = [("speed_kmh", "pii"), ("location", "PII"), (None, "pii"), ("LOG_ID", "pii")]
    memberships = [
        make_add_member_statement("in@x", "desk"),
        make_add_member_statement("desk", "pii_readers"),
        make_add_member_statement("out@x", "admins"),
    ]
    write_raw_file(
        data,
        "governance_log",
        [make_statement("SET_TAG", *tag) for tag in tags] + memberships,
    )
    assert collect_rows(access.mask_by_tag(spark, data, ["in@x", "out@x"])) == [
        ("in@x", "L0001", "V1", "東京", None, 9),
        ("out@x", "L0001", "V1", "東京", None, None),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_tag_upserts_are_independent_of_batch_order(spark, work, order):
    batches = [
        [
            make_statement("SET_TAG", None, "level", "low", event_id=1),
            make_statement(
                "SET_TAG", None, "level", "own", "prod.fleet2.t", event_id=2
            ),
        ],
        [make_statement("SET_TAG", "location", "level", "column", event_id=3)],
        [make_statement("SET_TAG", None, "level", None, event_id=4)],
    ]
    tag_table = metadata.TagTable(spark, work)
    for batch_index in order:
        tag_table.apply(table(spark, "governance_log", batches[batch_index]))

    assert tag_table.tags().count() == 3
    fleet_tags = collect_rows(
        tag_table.tags(schema="prod.fleet"), "column_name", "tag_value"
    )
    assert fleet_tags == [(None, None), ("location", "column")]
    assert collect_rows(tag_table.tags(table="prod.fleet2.t"), "tag_value") == [
        ("own",)
    ]


def test_data_dictionary_lists_columns_in_order_with_latest_comments(spark, data, work):
    for name in metadata.FLEET_TABLES:
        write_raw_file(data, name, [{}])
    comments = [
        (None, "Readings"),
        ("location", "first"),
        ("location", "it's 東京"),
        ("speed_kmh", "soon gone"),
        ("speed_kmh", ""),
        ("LOG_ID", "no such column"),
    ]
    write_raw_file(
        data,
        "governance_log",
        [make_statement("COMMENT", c, value=text) for c, text in comments],
    )
    for _ in range(2):
        dictionary_df = metadata.data_dictionary(spark, data, work)

    assert collect_rows(
        dictionary_df, "table_name", "position", "column_name"
    ) == sorted(
        (name, position, column)
        for name in metadata.FLEET_TABLES
        for position, column in enumerate([None, *TABLES[name]])
    )
    commented_rows = collect_rows(
        dictionary_df.dropna(subset="comment"), "position", "data_type", "comment"
    )
    assert commented_rows == [(0, None, "Readings"), (3, "string", "it's 東京")]
    assert not list(work.rglob("*.parquet"))


def test_reports_enforce_policies_on_all_source_tables(spark, data, caplog):
    def make_table_statement(verb, name, **overrides):
        return {"verb": verb, "object_name": f"prod.fleet.{name}"} | overrides

    def collect_distance_report():
        return collect_rows(
            reports.governed_fleet_reports(spark, data, ["a@x"]).drop(
                "caller", "report"
            )
        )

    privileges = {"prod": "USE CATALOG", "prod.fleet": "USE SCHEMA"}
    privileges |= dict.fromkeys(
        ["prod.fleet.trip_logs", "prod.fleet.vehicles"], "SELECT"
    )
    log = [
        {
            "verb": "GRANT",
            "principal": "a@x",
            "object_name": object_name,
            "setting": privilege,
        }
        for object_name, privilege in privileges.items()
    ]
    log += [
        make_table_statement("SET_MASK", name, object_column="vehicle_id")
        for name in ("trip_logs", "vehicles")
    ]
    write_raw_file(data, "governance_log", log)
    write_raw_file(data, "vehicle_logs", [{}])
    write_raw_file(data, "vehicles", [{"model": "m"}, {"model": "m"}])
    write_raw_file(
        data,
        "trip_logs",
        [{"distance_km": 10}, {"distance_km": 20}, {"vehicle_id": "other"}],
    )
    assert collect_distance_report() == [("m", 6, 15.0)]
    assert "a@x is denied speed_by_vehicle" in caplog.text

    write_raw_file(
        data,
        "governance_log",
        [
            make_table_statement(
                "SET_MASK", "trip_logs", object_column="distance_km", event_id=20
            )
        ],
    )
    assert collect_distance_report() == [("m", 6, None)]
    write_raw_file(
        data,
        "governance_log",
        [make_table_statement("SET_ROW_FILTER", "vehicles", event_id=21)],
    )
    assert collect_distance_report() == []
