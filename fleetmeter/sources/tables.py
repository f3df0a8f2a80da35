"""Readers for raw tables, each a ``<name>.parquet`` file or directory under the data directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.session import set_utc_timezone
from fleetmeter.sources import files
from fleetmeter.sources.schemas import (
    TABLES,
    Columns,
    SchemaMismatchError,
    to_ddl,
    diff_schemas,
)

# Process a backlog in bounded micro-batches, each committed separately. Accept files of any age;
# by default Spark ignores those more than a week older than the newest file.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table has any data files."""
    entries = files.list_dir(spark, table_path(data_dir, name))
    return any(not entry.startswith(("_", ".")) for entry in entries)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Columns missing from a file are read as null."""
    return read_files(spark, name, [table_path(data_dir, name)])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def file_version() -> Column:
    """Return an identifier for a row's source file that changes when the file is rewritten."""
    modified_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_ms
    ).alias("file")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path`` and ``file_version`` of a raw table's files without opening them."""
    files_df = spark.read.load(table_path(data_dir, name), "binaryFile")
    return files_df.select("path", file_version())


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files of a raw table with its declared schema."""
    set_utc_timezone(spark)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(*paths)


def read_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its actual schema, merged from all Parquet footers."""
    set_utc_timezone(spark)
    return spark.read.parquet(table_path(data_dir, name), mergeSchema=True)


def read_validated(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read some or all columns of a raw table, raising if any is missing or has the wrong type."""
    expected_schema = {
        column: TABLES[name][column] for column in columns or TABLES[name]
    }
    actual_schema = read_with_merged_schema(spark, data_dir, name).schema
    if differences := diff_schemas(actual_schema, expected_schema, allow_extra=True):
        raise SchemaMismatchError(f"{name}: {'; '.join(differences)}")
    return read_table(spark, data_dir, name).select(*expected_schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a raw table with its declared schema, processing each file once."""
    set_utc_timezone(spark)
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return reader.options(**STREAM_OPTIONS).parquet(glob_pattern)


def load_records(
    spark: SparkSession, records: Iterable[Sequence | Mapping], columns: Columns
) -> DataFrame:
    """Create a small DataFrame (e.g. prices) from tuples or dicts. Missing keys become null."""
    schema = StructType.fromDDL(to_ddl(columns))
    rows = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in records
    ]
    # Using Arrow produces a local relation, giving the optimizer accurate size statistics.
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
