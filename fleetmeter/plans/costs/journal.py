"""Exactly-once appends to the CSV cost ledger.

Ledger lines have no key, so a restarted job cannot use them to detect what it already wrote. Priced
calls are therefore written first to a Parquet journal, which includes their ids. Each journal batch
(a ``posting`` partition) is then exported to the ledger under the same id, unless that export has
already completed.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetmeter.operators.costs import ledger
from fleetmeter.sources.ledger_csv import (
    append_ledger_files,
    is_delivered,
    read_ledger_files,
)
from fleetmeter.sources.schemas import Columns
from fleetmeter.sources.stored import StoredTable

_JOURNAL_COLUMNS = {
    "call_id": "bigint",
    "run_id": "bigint",
    "ts": "timestamp",
    "task": "string",
    "provider": "string",
    "model": "string",
    "in_tok": "bigint",
    "out_tok": "bigint",
    "cost_usd": "decimal(21,9)",
    "reply": "string",
    "error": "string",
    "posting": "string",
}
_SUCCESS_CONDITION = "error IS NULL"


class CallJournal:
    """A job's call journal and cost ledger. ``extra_columns`` extends the journal schema."""

    def __init__(
        self, spark: SparkSession, job_dir: str, extra_columns: Columns | None = None
    ):
        self._spark = spark
        columns = {**(extra_columns or {}), **_JOURNAL_COLUMNS}
        self._table = StoredTable(spark, job_dir, "call_journal", columns, "posting")
        self.ledger_dir = f"{job_dir}/ledger"

    def attempts(self) -> DataFrame:
        """Return all recorded attempts, successful or failed."""
        return self._table.read()

    def finished(self) -> DataFrame:
        """Return the successful calls with their unrounded cost."""
        return self._table.read().filter(_SUCCESS_CONDITION)

    def failed(self) -> DataFrame:
        """Return the failed attempts, which are not billed and do not mark a call as finished."""
        return self._table.read().filter(f"NOT ({_SUCCESS_CONDITION})")

    def unfinished(self, calls: DataFrame) -> DataFrame:
        """Filter ``calls`` to those with no successful attempt in the journal."""
        return calls.join(self.finished().select("call_id"), "call_id", "left_anti")

    def post(self, priced_calls: DataFrame) -> None:
        """Append priced router calls to the journal and export pending batches to the ledger."""
        batch_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        derived_columns = {
            "ts": col("called_at"),
            "task": ledger.tag_task_with_strategy(col("task"), col("strategy")),
            "posting": lit(batch_id),
        }
        for name in {"reply", "error"} - set(priced_calls.columns):
            derived_columns[name] = lit(None)
        self._table.append(priced_calls.withColumns(derived_columns), gather=False)

        for batch_id in self._table.partitions():
            if not is_delivered(self._spark, self.ledger_dir, batch_id):
                billable_calls = self._table.read_partitions([batch_id]).filter(
                    _SUCCESS_CONDITION
                )
                append_ledger_files(
                    ledger.to_lines(billable_calls), self.ledger_dir, batch_id
                )

    def read_ledger(self) -> DataFrame:
        """Read the ledger's CSV files and parse the lines into typed columns."""
        return ledger.from_lines(
            read_ledger_files(self._spark, self.ledger_dir).drop("fault")
        )
