"""Tests for readers, stored tables, the catalog and the CSV ledger format."""

import csv
from types import SimpleNamespace

import pyarrow as pa
import pytest

from fleetmeter.operators.ranking import latest_per_key
from fleetmeter.sources import ledger_csv, workspace
from fleetmeter.sources.catalog import CatalogSchema
from fleetmeter.sources.schemas import SchemaMismatchError
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import load_records, read_validated
from tests.support import (
    assert_same_rows,
    write_raw_file,
    get_file_mtimes,
    collect_rows,
    table,
)

SCHEMA = {"key": "int", "version": "int", "part": "int"}


@pytest.fixture
def make(spark):
    return lambda *records: load_records(spark, records, SCHEMA)


@pytest.fixture
def stored(spark, work):
    return StoredTable(spark, str(work), "things", SCHEMA, "part")


def newest(versions):
    return latest_per_key(versions, ["key"], ["version"])


def test_read_validated_reports_all_missing_or_mistyped_columns(spark, data):
    write_raw_file(
        data, "vehicles", pa.table({"vehicle_id": [1], "model": ["m"], "extra": [0]})
    )
    with pytest.raises(
        SchemaMismatchError, match="id is bigint, not string; model_year is missing"
    ):
        read_validated(spark, data, "vehicles")
    assert collect_rows(read_validated(spark, data, "vehicles", ["model"])) == [("m",)]


def test_load_records_accepts_tuples_and_dicts(make):
    assert collect_rows(make((1, 2, 3), {"part": 6, "key": 4})) == [
        (1, 2, 3),
        (4, None, 6),
    ]


def test_each_key_is_appended_once_including_in_null_partition(stored, make):
    assert collect_rows(stored.read()) == []
    for batch_df in (
        make((1, 1, 0), (2, 1, None)),
        make((2, 1, None), (3, 1, 0), (4, 1, 5)),
    ):
        stored.append(stored.missing(batch_df, ["key"]))
    assert collect_rows(stored.read(), "key") == [(1,), (2,), (3,), (4,)]


def test_append_does_not_commit_orphaned_files_from_killed_job(stored, make, work):
    uncommitted_df = make((1, 1, 0))
    uncommitted_df.drop("part").write.parquet(
        f"{work}/things/_temporary/0/task_1_0001_m_000000/part=0"
    )
    stored.append(stored.missing(uncommitted_df, ["key"]))
    assert collect_rows(stored.read()) == [(1, 1, 0)]


def test_only_affected_partitions_are_read(stored, make):
    stored.append(make((1, 1, 0), (2, 1, 1)))
    assert all(
        "part=1" in path for path in stored.read_beside(make((9, 9, 1))).inputFiles()
    )


def test_upsert_does_not_rewrite_unaffected_partitions(stored, make, work):
    stored.upsert(make((1, 1, 0), (2, 1, 1), (3, 5, 1)), ["key"], newest)
    mtimes_before = get_file_mtimes(work / "things" / "part=0")
    for _ in range(2):
        stored.upsert(make((2, 2, 1), (3, 4, 1), (4, 1, 2)), ["key"], newest)
    assert collect_rows(stored.read()) == [(1, 1, 0), (2, 2, 1), (3, 5, 1), (4, 1, 2)]
    assert get_file_mtimes(work / "things" / "part=0") == mtimes_before


def test_upsert_recovers_from_failure_during_partition_overwrite(
    stored, make, monkeypatch
):
    def truncate_partition_and_fail(self, merged_df):
        overwrite_table(make().drop("part"), self.path, "part=1")
        raise RuntimeError("power cut")

    stored.upsert(make((1, 1, 1), (2, 1, 1)), ["key"], newest)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StoredTable, "replace_partitions", truncate_partition_and_fail)
        stored.upsert(make((2, 2, 1)), ["key"], newest)
    assert collect_rows(stored.read()) == []

    stored.upsert(make((2, 2, 1)), ["key"], newest)
    assert collect_rows(stored.read()) == [(1, 1, 1), (2, 2, 1)]


def test_overwrite_table_drops_stale_partitions(make, work):
    overwrite_table(make((1, 1, 0), (2, 1, 1)), str(work), "things", "part")
    assert collect_rows(
        overwrite_table(make((3, 1, 1)), str(work), "things", "part")
    ) == [(3, 1, 1)]


def test_create_table_if_absent_keeps_data_after_catalog_entry_is_dropped(
    spark, make, work
):
    schema = CatalogSchema.open(spark, str(work))
    schema.create_table_if_absent("things", make((1, 1, 1)))
    assert collect_rows(schema.create_table_if_absent("things", make((2, 2, 2)))) == [
        (1, 1, 1)
    ]
    spark.sql(f"DROP TABLE {schema.full_name('things')}")
    assert collect_rows(schema.create_table_if_absent("things", make((2, 2, 2)))) == [
        (1, 1, 1)
    ]
    assert collect_rows(schema.replace_table("things", make((3, 3, 3)))) == [(3, 3, 3)]


def test_comments_round_trip_special_characters(spark, make, work):
    comment = 'it\'s \\n a "quote"; -- ${env:HOME} :name ? {x} %_ \n東京🚗\\'
    schema = CatalogSchema.open(spark, str(work))
    schema.replace_table("things", make())
    schema.set_comments(
        "things", {None: comment, "key": comment, "version": "temporary"}
    )
    schema.set_comments("things", {"version": None})
    assert collect_rows(
        schema.dictionary(["things"]), "position", "column_name", "comment"
    ) == [
        (0, None, comment),
        (1, "key", comment),
        (2, "version", None),
        (3, "part", None),
    ]


# Synthetic values that exercise CSV quoting, escaping and encoding.
EDGE_CASE_FIELDS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        " padded ",
        "\t",
        " ",
        "#note",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r",
        "null",
        "ts",
        "東京🚗",
        "nul\0",
    ),
]


def test_ledger_files_round_trip_edge_case_fields(spark, work):
    records = [
        {"ts": text, "model": text, "cost_usd": text}
        for text in [*EDGE_CASE_FIELDS, None]
    ]
    ledger_df = table(spark, "cost_ledger", records)
    ledger_csv.append_ledger_files(ledger_df.repartition(3), str(work), "first")
    assert collect_rows(ledger_csv.read_ledger_files(spark, str(work))) == [
        (*r, None) for r in collect_rows(ledger_df)
    ]


def test_reads_ledger_files_written_by_other_tools(spark, work):
    rows = [
        (*[field] * 6, cost)
        for field in EDGE_CASE_FIELDS
        for cost in ("0.1", f"{field}.", None)
    ]
    work.mkdir()
    with (work / "upload.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([list(ledger_csv.LEDGER_COLUMNS), *rows, []])
    actual = collect_rows(ledger_csv.read_ledger_files(spark, str(work)))
    assert_same_rows(actual, [(*row, None) for row in rows])


def test_ledger_append_is_idempotent_and_limits_rows_per_file(spark, work, monkeypatch):
    monkeypatch.setattr(ledger_csv, "LINES_PER_FILE", 2)
    ledger_df = table(spark, "cost_ledger", [{"task": "t"}] * 5).coalesce(1)
    for batch_id in ("first", "first", "second"):
        ledger_csv.append_ledger_files(ledger_df, str(work), batch_id)
    assert ledger_csv.read_ledger_files(spark, str(work)).count() == 10
    assert len(list(work.rglob("*.csv"))) == 6


def test_default_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.resolve_work_dir(spark, None) for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
