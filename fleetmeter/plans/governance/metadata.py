"""Governance metadata jobs: tags, comments, lineage and the PII audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod

from fleetmeter.operators.governance import statements
from fleetmeter.sources.catalog import CatalogSchema
from fleetmeter.sources.stored import StoredTable
from fleetmeter.sources.tables import read_table, table_path
from fleetmeter.sources.workspace import resolve_work_dir

FLEET_SCHEMA = "prod.fleet"
FLEET_TABLES = ("vehicle_logs", "vehicles", "trip_logs")

_TAG_BUCKETS = 16
_TAG_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "tag_name": "string",
    "tag_value": "string",
    "set_at": "timestamp",
    "event_id": "bigint",
    "bucket": "int",
}


class TagTable:
    """Table of current tags, persisted in a job's work directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, "tags", _TAG_COLUMNS, "bucket")

    def apply(self, log_df: DataFrame) -> None:
        """Upsert the tag statements from a governance log batch. Batches may be out of order."""
        bucket = pmod(F.hash("table_name"), lit(_TAG_BUCKETS))
        updates_df = statements.get_tag_statements(log_df).withColumn("bucket", bucket)
        self._table.upsert(updates_df, statements.TAG_KEY, statements.current_tags)

    def tags(self, schema: str | None = None, table: str | None = None) -> DataFrame:
        """Return tags, optionally filtered by ``catalog.schema`` or ``catalog.schema.table``."""
        tags_df = self._table.read().drop("event_id", "bucket")
        if schema is not None:
            tags_df = tags_df.filter(col("table_name").startswith(f"{schema}."))
        return tags_df if table is None else tags_df.filter(col("table_name") == table)


def tag_inventory(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Upsert tags from the governance log and list them, optionally for one schema or table."""
    tag_table = TagTable(spark, resolve_work_dir(spark, work_dir))
    tag_table.apply(read_table(spark, data_dir, "governance_log"))
    return tag_table.tags(schema, table)


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Register the fleet tables as external tables and return their data dictionary.

    Table and column comments are applied from the governance log.
    """
    catalog_schema = CatalogSchema.open(
        spark, resolve_work_dir(spark, work_dir), schema
    )
    target_exists = lit(False)
    for table in FLEET_TABLES:
        catalog_schema.register_table(table, table_path(data_dir, table))
        column_matches = isnull("column_name") | col("column_name").isin(
            catalog_schema.table(table).columns
        )
        target_exists |= (
            col("table_name") == f"{FLEET_SCHEMA}.{table}"
        ) & column_matches

    log_df = read_table(spark, data_dir, "governance_log")
    # Safe to collect: at most one row per fleet table and one per column.
    for row in statements.get_current_comments(log_df).filter(target_exists).collect():
        catalog_schema.set_comments(
            row.table_name.rpartition(".")[2], {row.column_name: row.comment}
        )
    return catalog_schema.dictionary(FLEET_TABLES)


def pii_protection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each PII-tagged column has an active column mask and row filter."""
    return statements.get_pii_protection_status(
        read_table(spark, data_dir, "governance_log")
    )


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's transitive upstream tables, showing where PII may have propagated."""
    return statements.build_lineage(read_table(spark, data_dir, "governance_log"))
