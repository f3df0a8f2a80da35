"""Tests for row counts and the CLI."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetmeter import cli
from fleetmeter.jobs import get_all_jobs
from fleetmeter.operators.basics import count_by_remainder
from fleetmeter.plans import environment
from fleetmeter.sources.schemas import TABLES
from tests.support import collect_rows


def test_count_by_remainder_on_one_million_ids(spark):
    counts = count_by_remainder(spark.range(1_000_000)).collect()
    assert counts == [
        (0, 142_858),
        *((remainder, 142_857) for remainder in range(1, 7)),
    ]


def test_row_counts_match_parquet_metadata(spark, small_dir):
    expected_counts = {
        name: pq.read_metadata(f"{small_dir}/{name}.parquet").num_rows
        for name in TABLES
    }
    assert (
        dict(collect_rows(environment.table_row_counts(spark, small_dir)))
        == expected_counts
    )


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed_jobs == list(get_all_jobs())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_cli_passes_typed_options_and_does_not_overwrite_output(spark, small_dir, work):
    options = [
        "--work-dir",
        str(work),
        "--environment",
        "staging",
        "--run-date",
        "2025-11-03",
    ]
    command = [
        "telemetry_daily_refresh",
        small_dir,
        *options,
        "--output",
        f"{work}/out",
    ]
    cli.main(command)
    assert max(collect_rows(spark.read.parquet(f"{work}/out"), "log_date")) <= (
        date(2025, 11, 3),
    )
    assert (work / "staging").is_dir()
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_cli_prints_results(small_dir, capsys):
    cli.main(["vehicle_status", small_dir, "--ids", "V-00000001", "V-00000002"])
    assert capsys.readouterr().out.count("V-0000000") == 2
