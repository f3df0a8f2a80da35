"""Read and write the cost ledger's exchange format: CSV with a header and seven string fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat,
    element_at,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    transform,
    when,
    xxhash64,
)

from fleetmeter.session import set_utc_timezone
from fleetmeter.sources import files
from fleetmeter.sources.schemas import TABLES, to_ddl
from fleetmeter.sources.tables import STREAM_OPTIONS, load_records
from fleetmeter.sources.workspace import materialize

LEDGER_COLUMNS = TABLES["cost_ledger"]

# Multiline CSV files are not splittable (one task per file), so keep them small.
LINES_PER_FILE = 500_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _CSV_OPTIONS | {
    # Spark would skip the header without validating it; ``parse_ledger_lines`` handles it instead.
    "header": False,
    "multiLine": True,
    # With line ending auto-detection, Spark would also normalize CRLF inside quoted fields.
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "malformed",
    "recursiveFileLookup": True,
}
_RECORD_SCHEMA = to_ddl(LEDGER_COLUMNS | {"malformed": "string"})


def is_delivered(spark: SparkSession, folder: str, delivery: str) -> bool:
    """Return whether the named delivery has been fully written to the ledger directory."""
    return files.is_write_complete(spark, f"{folder}/delivery-{delivery}")


def append_ledger_files(lines_df: DataFrame, folder: str, delivery: str) -> None:
    """Idempotently write ledger lines to the ledger directory as a named delivery.

    A partially written delivery is overwritten; a complete one is never modified.
    """
    if not is_delivered(lines_df.sparkSession, folder, delivery):
        options = (
            _CSV_OPTIONS
            | files.SUCCESS_MARKER_OPTIONS
            | {"maxRecordsPerFile": LINES_PER_FILE}
        )
        writer = lines_df.select(*LEDGER_COLUMNS).write.options(**options)
        writer.mode("overwrite").csv(f"{folder}/delivery-{delivery}")


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory's CSV files and parse them with ``parse_ledger_lines``."""
    set_utc_timezone(spark)
    if not files.exists(spark, folder):
        return load_records(spark, [], LEDGER_COLUMNS | {"fault": "string"})
    return parse_ledger_lines(
        _with_file_id(
            spark.read.schema(_RECORD_SCHEMA).options(**_READ_OPTIONS).csv(folder)
        )
    )


def stream_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV files, reading each once. Pass each micro-batch to ``parse_ledger_lines``."""
    set_utc_timezone(spark)
    reader = spark.readStream.schema(_RECORD_SCHEMA).options(
        **_READ_OPTIONS, **STREAM_OPTIONS
    )
    return _with_file_id(reader.csv(folder))


def parse_ledger_lines(raw_df: DataFrame) -> DataFrame:
    """Return the data rows as strings, mapping fields to columns by each file's header.

    The input must contain whole files. Empty fields are null. ``fault`` describes the error if a
    row has the wrong number of fields, or if its file does not start with the seven column names,
    in any order. Files are parsed once, and all later steps are parallelized across tasks
    regardless of file size.
    """
    # Assign IDs before the shuffle to record the line order. Spark only detects a wrong field
    # count when every column is parsed.
    indexed_df = raw_df.withColumn("place", monotonically_increasing_id())
    indexed_df = materialize(indexed_df.hint("rebalance", "file", "place"))
    fields = array(*LEDGER_COLUMNS)
    headers_df = indexed_df.groupBy("file").agg(
        min_by(fields, "place").alias("names"), F.min("place")
    )
    header_names = transform("names", lambda name: btrim(name, lit("\ufeff\r")))
    headers_df = headers_df.select(
        "file",
        col("min(place)").alias("first"),
        when(
            sort_array(header_names) == lit(sorted(LEDGER_COLUMNS)), header_names
        ).alias("names"),
        element_at("names", -1).endswith("\r").alias("crlf"),
    )
    *leading_cols, last_col = map(col, LEDGER_COLUMNS)
    last_without_cr = nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    values = array(
        *leading_cols, when(col("crlf"), last_without_cr).otherwise(last_col)
    )

    def resolve_field(name: str) -> Column:
        value_by_header = element_at(
            "values", array_position("names", name).cast("int")
        )
        return when(isnull("names"), col(name)).otherwise(value_by_header).alias(name)

    malformed_line = btrim("malformed", lit("\r\n"))
    error_reason = when(isnull("names"), "file without the header").otherwise(
        concat(lit("wrong number of fields: "), malformed_line)
    )
    data_df = indexed_df.join(headers_df, "file").filter(
        "names IS NULL OR place != first"
    )
    data_df = data_df.filter(~malformed_line.eqNullSafe("")).withColumn(
        "values", values
    )
    return data_df.select(
        *map(resolve_field, LEDGER_COLUMNS), error_reason.alias("fault")
    )


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.select("*", xxhash64("_metadata.file_path").alias("file"))
