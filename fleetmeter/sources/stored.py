"""Parquet tables maintained by jobs. Every write can be retried after a failure.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from fleetmeter.session import session_setting
from fleetmeter.sources import files
from fleetmeter.sources.schemas import Columns, to_ddl
from fleetmeter.sources.tables import load_records

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum batch size, in rows, for broadcasting its keys.
_SMALL_ROW_COUNT = 1_000_000

# Lookups filter the sort column on a limited number of ranges, built from one-minute bins.
_MAX_RANGES = 64
_RANGE_BIN_WIDTH = 60_000
_MAX_RANGE_BINS = 50_000

# With the v2 committer, each task commits its own files. By default they stay in a temporary
# directory until job commit, so after a crash the next job would commit them along with its own.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Opening a file takes longer than writing a few rows, so even small writes are parallelized.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "16k",
)


def overwrite_table(
    df: DataFrame, base_dir: str, name: str, partition_col: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` under ``base_dir`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, base_dir, name, dict(df.dtypes), partition_col)
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table in a job's work directory, optionally partitioned by one column.

    The partition column should have low cardinality and simple values, such as days, months or
    bucket numbers. Files may be sorted by a bigint column ``order``, such as epoch milliseconds,
    to enable data skipping in lookups.
    """

    spark: SparkSession
    folder: str
    name: str
    columns: Columns
    partition: str | None = None
    order: str | None = None

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.folder}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last ``replace`` completed successfully."""
        return files.is_write_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._scan([self.path] if self.exists() else [])

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        prefix = f"{self.partition}="
        names = files.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        existing_values = sorted(set(values) & set(self.partitions()))
        return self._scan(
            [f"{self.path}/{self.partition}={value}" for value in existing_values]
        )

    def read_beside(self, df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Read the partitions that ``df`` touches, or all rows if it lacks the partition column.

        If ``order`` is set, the scan is limited to ranges covering its values in ``df``.
        If ``df`` is small, a broadcast semi join on ``key_cols`` filters rows during the scan,
        so that a small batch does not cause whole partitions to be shuffled.
        """
        if self.partition not in df.columns:
            return self.read()
        partition_value = coalesce(
            col(self.partition).cast("string"), lit(_NULL_PARTITION)
        )
        partition_counts = dict(
            df.groupBy(self.partition)
            .count()
            .select(partition_value, "count")
            .collect()
        )
        pruned_df = self.read_partitions(partition_counts)
        if self.order:
            pruned_df = pruned_df.filter(_build_range_filter(df, self.order))
        if key_cols and sum(partition_counts.values()) <= _SMALL_ROW_COUNT:
            return pruned_df.join(
                broadcast(df.select(*key_cols)), list(key_cols), "left_semi"
            )
        return pruned_df

    def missing(
        self, df: DataFrame, key_cols: Sequence[str], repeats: bool = False
    ) -> DataFrame:
        """Return rows whose key is not in the table, deduplicated by key if ``repeats`` is set.

        A given key must always have the same partition and ``order`` values.
        """
        incoming_df = df.dropDuplicates(list(key_cols)) if repeats else df
        if not self.exists():
            return incoming_df
        return incoming_df.join(
            self.read_beside(df, key_cols).select(*key_cols),
            list(key_cols),
            "left_anti",
        )

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows. To avoid duplicate keys, pass the result of ``missing``.

        Not atomic: committed task output remains even if another task fails the job. With
        ``gather=False``, each task writes its own rows, with no shuffle by partition column.
        """
        self._write(df, "append", _COMMITTER_V2_OPTIONS, gather)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(
            df,
            "overwrite",
            files.SUCCESS_MARKER_OPTIONS | {"partitionOverwriteMode": "static"},
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def upsert(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates_df`` by key, leaving other rows unchanged.

        ``merge_fn`` reduces existing and new rows to one per key, and must be idempotent with
        respect to duplicate rows. Affected partitions are staged before being overwritten, so if
        a run fails during the overwrite, the next run completes it.
        """
        updates_df = merge_fn(updates_df).select(*self.columns)
        if not self.exists():
            self.append(updates_df)
            return
        self._publish_staged()
        updates_df.persist()
        try:
            existing_df = self.read_beside(updates_df)
            join_cond = [
                existing_df[column].eqNullSafe(updates_df[column])
                for column in key_cols
            ]
            merged_df = merge_fn(
                existing_df.join(updates_df, join_cond, "left_semi").unionByName(
                    updates_df
                )
            )
            staged_df = existing_df.join(
                updates_df, join_cond, "left_anti"
            ).unionByName(merged_df)
            staged_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                self._staged, "overwrite"
            )
        finally:
            updates_df.unpersist()
        self._publish_staged()

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    def _publish_staged(self) -> None:
        marker_path = f"{self._staged}/_PUBLISHED"
        if files.is_write_complete(self.spark, self._staged) and not files.exists(
            self.spark, marker_path
        ):
            self.replace_partitions(
                self.spark.read.schema(to_ddl(self.columns)).parquet(self._staged)
            )
            files.touch(self.spark, marker_path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return load_records(self.spark, [], self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.columns)

    def _write(
        self, df: DataFrame, mode: str, options: dict, gather: bool = True
    ) -> None:
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        df = df.selectExpr(*cast_exprs)
        if not (self.partition and gather):
            df.write.options(**options).parquet(self.path, mode, self.partition)
            return
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        df = df.hint("rebalance", self.partition)
        df = df.sortWithinPartitions(self.partition, self.order) if self.order else df
        writer = df.write.options(**options)
        with session_setting(df.sparkSession, *_MIN_PARTITION_SIZE_CONF):
            writer.parquet(self.path, mode, self.partition)


def _build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate from a few ranges covering all values of ``column`` in ``df``."""
    bins_df = df.groupBy(expr(f"`{column}` DIV {_RANGE_BIN_WIDTH}")).agg(
        F.min(column), F.max(column)
    )
    bounds = sorted(row[1:] for row in bins_df.take(_MAX_RANGE_BINS + 1))
    if not 0 < len(bounds) <= _MAX_RANGE_BINS:
        return lit(True)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = [0, *sorted(widest_gaps[: _MAX_RANGES - 1]), len(bounds)]
    predicates = (
        f"`{column}` BETWEEN {bounds[start][0]} AND {bounds[end - 1][1]}"
        for start, end in pairwise(split_points)
    )
    return expr(" OR ".join(predicates))
