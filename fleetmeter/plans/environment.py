"""Environment setup jobs: row counts for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.basics import row_count, union_with_label
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.tables import has_table, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that exists in ``data_dir``."""
    existing_tables = [name for name in TABLES if has_table(spark, data_dir, name)]
    if not existing_tables:
        raise FileNotFoundError(f"{data_dir} holds none of the known tables")
    counts = {
        name: row_count(read_table(spark, data_dir, name)) for name in existing_tables
    }
    return union_with_label(counts, "table_name")
