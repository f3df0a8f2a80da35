"""Cross-check every job against its DuckDB SQL on sample, dirty, edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmeter.crosscheck import get_crosscheck_sql
from fleetmeter.jobs import get_all_jobs
from fleetmeter.sources.schemas import TABLES
from tests.awkward import write_edge_case_tables
from tests.support import assert_matches_sql, fill_required_columns, write_raw_file

JOBS_WITH_SQL = [
    name for name, job in get_all_jobs().items() if get_crosscheck_sql(job)
]
JOBS_WITHOUT_SQL = [name for name in get_all_jobs() if name not in JOBS_WITH_SQL]

SOURCES_WITH_UNIQUE_KEYS = {
    "vehicles",
    "router_calls",
    "agent_questions",
    "documents",
    "embeddings",
}


@pytest.fixture(scope="module")
def rough_dir(small_dir, tmp_path_factory) -> Path:
    """Write the small tables with extra nulls and duplicates, shuffled into three files each."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(5)
    for name in TABLES:
        original = pq.read_table(f"{small_dir}/{name}.parquet")
        records = list(
            {repr(record): record for record in original.to_pylist()}.values()
        )
        if name != "providers":
            nullable_columns = [
                column
                for column in TABLES[name]
                if column not in fill_required_columns(name, [{}])[0]
            ]
            for record in records:
                record.update(
                    {column: None for column in nullable_columns if rng.random() < 0.06}
                )
            if name not in SOURCES_WITH_UNIQUE_KEYS:
                records += rng.choices(records, k=len(records) // 4)
        rng.shuffle(records)
        for file_index in range(3):
            write_raw_file(
                data_dir,
                name,
                pa.Table.from_pylist(records[file_index::3], original.schema),
            )
    return data_dir


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=3)
    return data_dir


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_raw_file(data_dir, name, [])
    return data_dir


def check(spark, job, data_dir: str, has_rows: bool) -> list:
    result = job(spark.newSession(), data_dir)
    if get_crosscheck_sql(job):
        assert_matches_sql(result, job, data_dir)
    else:
        assert result.collect() or not has_rows
    return result.dtypes


@pytest.fixture(
    scope="module", params=["medium_dir", "rough_dir", "awkward_dir", "empty_dir"]
)
def checks(spark, request):
    """Check every job on one dataset and return the futures. Jobs are small, so they run concurrently."""
    data_dir = str(request.getfixturevalue(request.param))
    has_rows = request.param != "empty_dir"
    with ThreadPoolExecutor(6) as pool:
        jobs = get_all_jobs().items()
        return {
            name: pool.submit(check, spark, job, data_dir, has_rows)
            for name, job in jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_crosscheck_sql(checks, name):
    checks[name].result()


@pytest.fixture(scope="module")
def first_columns() -> dict:
    return {}


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_same_schema_across_datasets(checks, first_columns, name):
    dtypes = checks[name].result()
    assert first_columns.setdefault(name, dtypes) == dtypes
