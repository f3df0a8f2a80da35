"""An aggregate table that micro-batches update incrementally, without a full rewrite."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmeter.sources import files
from fleetmeter.sources.stored import StoredTable

_BATCH_MARKER_PREFIX = "_BATCHES_"


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """The result of ``combine`` over all micro-batches so far, with each row counted exactly once.

    Compaction follows a binary counter: every second batch is merged with the previous one, every
    fourth with the previous three, and so on. After ``n`` batches, each row has been written about
    ``log2(n)`` times, and a read merges at most that many levels.
    """

    table: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch. IDs must be consecutive from 0; the latest batch may be replayed."""
        batch_count = batch_id + 1
        level = (batch_count & -batch_count).bit_length() - 1
        # Lower levels are only overwritten by later batches, so a replay can still read them.
        level_table = self._part(level)
        level_table.replace(
            self._combined(range(level), batch_df.select(*self.table.columns))
        )
        files.touch(
            level_table.spark, f"{level_table.path}/{_BATCH_MARKER_PREFIX}{batch_count}"
        )

    def read(self) -> DataFrame:
        """Return the current aggregate, which is empty before the first batch."""
        spark, path = self.table.spark, self.table.path
        levels = files.list_dir(spark, path)
        file_names = (
            name
            for level in levels
            for name in files.list_dir(spark, f"{path}/{level}")
        )
        batch_counts = (
            int(name.removeprefix(_BATCH_MARKER_PREFIX))
            for name in file_names
            if name.startswith(_BATCH_MARKER_PREFIX)
        )
        batch_count = max(batch_counts, default=0)
        levels = [
            level
            for level in range(batch_count.bit_length())
            if batch_count >> level & 1
        ]
        if len(levels) == 1:
            return self._part(levels[0]).read()
        return self._combined(levels, self.table.read_partitions([]))

    def _part(self, level: int) -> StoredTable:
        return StoredTable(
            self.table.spark, self.table.path, f"level={level}", self.table.columns
        )

    def _combined(self, levels: Iterable[int], df: DataFrame) -> DataFrame:
        for level in levels:
            df = df.unionByName(self._part(level).read())
        return self.combine(df)
