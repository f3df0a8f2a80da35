"""Lifecycle management for a job's streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmeter.session import session_setting
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import STREAM_OPTIONS

# The aggregation state is small, and every state store partition writes files in each micro-batch.
_STATE_PARTITIONS = 4


@dataclass
class StreamRunner:
    """Context manager that runs a job's streaming queries, each checkpointed under its own name.

    Without ``every``, each query processes all available data before the next one starts. With
    it, the queries run concurrently, and the ``with`` block exits when any of them stops or fails.
    """

    folder: str
    every: str | None = None
    _queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            while not error and not any(
                query.awaitTermination(1) for query in self._queries
            ):
                pass
        finally:
            for query in self._queries:
                query.stop()

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table ``name`` exactly once and return the table as a stream."""
        path = f"{self.folder}/{name}"
        self._drain(
            self._start(name, df.writeStream.format("parquet").option("path", path))
        )
        reader = df.sparkSession.readStream.schema(df.schema)
        return reader.options(**STREAM_OPTIONS).parquet(path)

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
        self._drain(self._start(name, df.writeStream.foreachBatch(process_batch)))

    def keep_totals(self, name: str, totals: DataFrame) -> StoredTable:
        """Keep the table ``name`` in sync with a low-cardinality streaming aggregation."""
        spark = totals.sparkSession
        writer = totals.writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda batch_df, _: overwrite_table(batch_df, self.folder, name)
        )
        with session_setting(
            spark, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
        ):
            query = self._start(name, writer)
        self._drain(query)
        return StoredTable(spark, self.folder, name, dict(totals.dtypes))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = f"{self.folder}/checkpoints/{name}"
        self._queries.append(
            writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        )
        return self._queries[-1]

    def _drain(self, query: StreamingQuery) -> None:
        if not self.every:
            query.awaitTermination()
