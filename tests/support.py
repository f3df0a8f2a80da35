"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.crosscheck import get_crosscheck_sql
from fleetmeter.sources.schemas import TABLES, to_ddl
from fleetmeter.sources.tables import load_records

NOON = datetime(2026, 1, 10, 12)
NOON_MS = 1_768_046_400_000
LEDGER_HEADER = "ts,task,provider,model,in_tok,out_tok,cost_usd"

# Default values for each table's non-nullable columns, as a function of the row number.
_REQUIRED_DEFAULTS = {
    "vehicle_logs": lambda n: dict(
        log_id=f"L{n:04}", vehicle_id="V1", logged_at=NOON, received_at=NOON
    ),
    "vehicles": lambda n: dict(vehicle_id=f"V{n}"),
    "trip_logs": lambda n: dict(
        trip_id=n, vehicle_id="V1", trip_date=date(2026, 1, 10)
    ),
    "gateway_usage": lambda n: dict(request_id=n, request_time="2026-01-10 12:00:00"),
    "gateway_payload": lambda n: dict(request_id=n),
    "cost_ledger": lambda n: {},
    "providers": lambda n: dict(
        list_order=n, cost_per_1k_in=0, cost_per_1k_out=0, has_key=True
    ),
    "router_calls": lambda n: dict(
        call_id=n,
        run_id=1,
        called_at=NOON,
        strategy="default",
        primary_provider="a",
        prompt="hi",
    ),
    "reply_chunks": lambda n: dict(call_id=1, seq=n),
    "agent_questions": lambda n: dict(
        question_id=n, asked_at=NOON, session_id="s", question="?"
    ),
    "agent_spans": lambda n: dict(
        span_id=n, trace_id=1, span_name="agent", span_type="CHAIN", started_at=NOON
    ),
    "governance_log": lambda n: dict(event_id=n, event_time=NOON),
    "judge_replies": lambda n: dict(span_id=1, scorer="safety", attempt=n),
    "documents": lambda n: dict(doc_id=n),
    "embeddings": lambda n: dict(vec_id=n),
}


def fill_required_columns(table_name: str, records: Iterable[Mapping]) -> list[dict]:
    """Fill in defaults for required columns missing from the records. Generated IDs start at 1."""
    return [
        _REQUIRED_DEFAULTS[table_name](n) | dict(record)
        for n, record in enumerate(records, start=1)
    ]


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build an in-memory raw table from records that specify only the columns under test."""
    return load_records(
        spark, fill_required_columns(table_name, records), TABLES[table_name]
    )


def write_raw_file(
    data_dir: Path, table_name: str, records: Iterable[Mapping] | pa.Table
) -> Path:
    """Append a Parquet file to a raw table on disk and return its path."""
    if not isinstance(records, pa.Table):
        storage_ddl = to_ddl(TABLES[table_name]).replace(
            "` timestamp", "` timestamp_ntz"
        )
        schema = to_arrow_schema(StructType.fromDDL(storage_ddl))
        records = pa.Table.from_pylist(
            fill_required_columns(table_name, records), schema
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(records, table_dir / "_arriving")
    return (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_records(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = _sort_records(actual)
    expected = _sort_records(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB over the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def collect_sql_rows(sql: str, data_dir: Path | str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples."""
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, job: Callable, data_dir: Path | str) -> None:
    """Assert that the column names, types and rows match those of the job's cross-check SQL."""
    expected = run_sql(get_crosscheck_sql(job), data_dir)
    actual_schema = to_arrow_schema(df.schema, timestamp_utc=False)
    assert actual_schema.names == expected.schema.names
    assert actual_schema.types == expected.schema.types
    assert_same_rows(collect_rows(df), _to_sorted_tuples(expected))


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    return _sort_records(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
