"""Daily production job that incrementally merges new readings into a summary by day and location.

Progress is tracked per file: the cutoff up to which its rows were ingested, and whether any remain.
A late-arriving file is therefore ingested in full regardless of its row timestamps, and a fully
ingested file is never reread. Each reading is stored once, partitioned by the run date it was due
in. The totals for the affected arrival days and the summary for the affected months are then
recomputed, and progress is committed last, so every step is safe to retry after a failure.
"""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, trunc

from fleetmeter.operators.fleet import telemetry
from fleetmeter.operators.ranking import latest_per_key
from fleetmeter.sources.stored import StoredTable
from fleetmeter.sources.tables import (
    file_version,
    load_records,
    read_files,
    list_table_files,
)
from fleetmeter.sources.workspace import materialize, resolve_work_dir

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "staging", "prod")

_SOURCE_TABLE = "vehicle_logs"
_KEY_COLUMNS = {"log_date": "date", "location": "string"}
_INGESTED_COLUMNS = {
    "log_id": "string",
    **_KEY_COLUMNS,
    "battery_pct": "double",
    "due_date": "date",
}
_COUNT_COLUMNS = _KEY_COLUMNS | {"readings": "bigint"}
_TOTALS_COLUMNS = _COUNT_COLUMNS | {
    "battery_total": "double",
    "late_readings": "bigint",
    "due_date": "date",
}
_SUMMARY_COLUMNS = _COUNT_COLUMNS | {
    "avg_battery": "double",
    "late_readings": "bigint",
    "month": "date",
}
_RUN_COLUMNS = {"run_date": "date", "readings": "bigint", "finished_at": "timestamp"}
# taken_until is the file's watermark (last run to read it); last_due is its latest row's due date.
_PROGRESS_COLUMNS = {"file": "string", "taken_until": "date", "last_due": "date"}


class DailyRefresh:
    """Maintains an environment's summary, totals and run history in its ``work_dir`` subfolder."""

    def __init__(self, spark: SparkSession, work_dir: str, environment: str):
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment is one of {ENVIRONMENTS}, not {environment!r}"
            )
        self._spark = spark
        env_dir = f"{work_dir}/{environment}"
        self.runs = StoredTable(spark, env_dir, "refresh_runs", _RUN_COLUMNS)
        self._progress = StoredTable(spark, env_dir, "source_files", _PROGRESS_COLUMNS)
        self._taken = StoredTable(
            spark, env_dir, "taken_readings", _INGESTED_COLUMNS, "due_date"
        )
        self._totals = StoredTable(spark, env_dir, "arrival_totals", _TOTALS_COLUMNS)
        self._summary = StoredTable(
            spark, env_dir, "daily_summary", _SUMMARY_COLUMNS, "month"
        )

    def summary(self) -> DataFrame:
        """Return reading count, mean charge and late reading count per local day and location."""
        return self._summary.read().drop("month")

    def catch_up(self, data_dir: str) -> None:
        """Ingest all pending readings: one backfill run, then one for the latest arrival day."""
        if last_due := self._open_files(data_dir).agg(F.max("last_due")).first()[0]:
            self.run(data_dir, last_due - timedelta(days=1))
            self.run(data_dir, last_due)

    def run(self, data_dir: str, run_date: date) -> None:
        """Ingest the unprocessed readings that arrived before the cutoff for ``run_date``."""
        files = self._open_files(data_dir).filter(
            ~(col("taken_until") >= run_date).eqNullSafe(True)
        )
        # Safe to collect: Spark already holds the file listing for any scan on the driver.
        paths_by_watermark = (
            files.groupBy("taken_until").agg(collect_list("path")).collect()
        )
        if (
            not paths_by_watermark
            and not self.runs.read().filter(col("run_date") >= run_date).isEmpty()
        ):
            log.info("Nothing to do for %s", run_date)
            return
        batches = [
            self._arrivals(paths, watermark, run_date)
            for watermark, paths in paths_by_watermark
        ]
        valid_count = self._merge(reduce(DataFrame.union, batches)) if batches else 0
        self.runs.append(
            load_records(
                self._spark, [(run_date, valid_count, datetime.now(UTC))], _RUN_COLUMNS
            )
        )
        self._progress.append(files.withColumn("taken_until", lit(run_date)))

    def _open_files(self, data_dir: str) -> DataFrame:
        """Return the ``path`` and progress of each file that may contain unprocessed rows."""
        max_exprs = (
            F.max(column).alias(column) for column in ("taken_until", "last_due")
        )
        progress = self._progress.read().groupBy("file").agg(*max_exprs)
        files = list_table_files(self._spark, data_dir, _SOURCE_TABLE).join(
            progress, "file", "left"
        )
        files = materialize(
            files.filter("taken_until IS NULL OR taken_until < last_due")
        )
        new_paths = [row.path for row in files.filter("taken_until IS NULL").collect()]
        if not new_paths:
            return files
        max_due_date = telemetry.due_date(F.max("received_at")).alias("newest")
        file_due_dates = (
            read_files(self._spark, _SOURCE_TABLE, new_paths)
            .groupBy(file_version())
            .agg(max_due_date)
        )
        files = files.join(file_due_dates, "file", "left")
        return materialize(files.withColumn("last_due", coalesce("last_due", "newest")))

    def _arrivals(self, paths: list[str], since: date | None, until: date) -> DataFrame:
        received_at = col("received_at")
        readings = read_files(self._spark, _SOURCE_TABLE, paths).filter(
            received_at < telemetry.get_cutoff_time(until)
        )
        return (
            readings.filter(received_at >= telemetry.get_cutoff_time(since))
            if since
            else readings
        )

    def _merge(self, new_readings: DataFrame) -> int:
        """Store new readings, recompute the affected aggregates and return the valid row count."""
        valid_readings = materialize(
            telemetry.prepare_daily_readings(new_readings).distinct()
        )
        self._taken.append(self._taken.missing(valid_readings, ["log_id"]))
        self._totals.append(
            telemetry.compute_daily_totals(self._taken.read_beside(valid_readings))
        )
        counts_by_month = dict(valid_readings.groupBy(_log_month()).count().collect())
        affected_totals = self._totals.read().filter(
            _log_month().isin(*counts_by_month)
        )
        # Readings are append-only, so an arrival day's row with the highest count is its latest.
        affected_totals = latest_per_key(
            affected_totals, [*_KEY_COLUMNS, "due_date"], ["readings"]
        )
        self._summary.replace_partitions(
            telemetry.daily_summary(affected_totals).select("*", _log_month())
        )
        return sum(counts_by_month.values())


def telemetry_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    environment: str = "dev",
    run_date: date | None = None,
) -> DataFrame:
    """Run one environment's daily refresh for ``run_date`` and return the summary.

    If ``run_date`` is omitted, catch up with one backfill run and one for the latest arrival day.
    """
    refresh = DailyRefresh(spark, resolve_work_dir(spark, work_dir), environment)
    if run_date:
        refresh.run(data_dir, run_date)
    else:
        refresh.catch_up(data_dir)
    return refresh.summary()


def _log_month() -> Column:
    return trunc("log_date", "month").alias("month")
