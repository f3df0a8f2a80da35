"""Create, register and document tables in the Spark catalog."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.sources import files
from fleetmeter.sources.tables import load_records

DICTIONARY_COLUMNS = {
    "table_name": "string",
    "position": "int",
    "column_name": "string",
    "data_type": "string",
    "comment": "string",
}


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema whose table data is stored under ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str, name: str | None = None) -> Self:
        """Create the schema if it does not exist. The default name is unique to ``work_dir``."""
        work_dir = files.qualify_path(spark, work_dir)
        name = (
            name or f"fleetmeter_{hashlib.sha256(work_dir.encode()).hexdigest()[:12]}"
        )
        location = f"{work_dir}/{name}.db"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location)}"
        )
        return cls(spark, name, location)

    def full_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def table(self, table: str) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.full_name(table))

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        writer = (
            df.write.format("parquet")
            .options(**files.SUCCESS_MARKER_OPTIONS)
            .mode("overwrite")
        )
        writer.saveAsTable(self.full_name(table), path=f"{self.folder}/{table}")
        return self.table(table)

    def find_table(self, table: str) -> DataFrame | None:
        """Return the table or None, re-registering it if a previous session wrote it."""
        if not self.spark.catalog.tableExists(self.full_name(table)):
            if not files.is_write_complete(self.spark, f"{self.folder}/{table}"):
                return None
            self.register_table(table, f"{self.folder}/{table}")
        return self.table(table)

    def create_table_if_absent(self, table: str, df: DataFrame) -> DataFrame:
        """Return the table, creating it from ``df`` if it does not exist."""
        existing_df = self.find_table(table)
        return self.replace_table(table, df) if existing_df is None else existing_df

    def register_table(self, table: str, path: str) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        location = quote_literal(files.qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} USING parquet LOCATION {location}"
        )

    def set_comments(
        self, table: str, comments: Mapping[str | None, str | None]
    ) -> None:
        """Set comments by column name. A key of None sets the table comment."""
        qualified_name = self.full_name(table)
        for column, comment in comments.items():
            literal = quote_literal(comment or "")
            if column is None:
                self.spark.sql(f"COMMENT ON TABLE {qualified_name} IS {literal}")
            else:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} ALTER {quote_identifier(column)} COMMENT {literal}"
                )

    def dictionary(self, tables: Sequence[str]) -> DataFrame:
        """Build a data dictionary: one row per table (position 0) and column, with comments."""
        entries = []
        for table in tables:
            description = self.spark.catalog.getTable(self.full_name(table)).description
            entries.append((table, 0, None, None, description or None))
            for position, field in enumerate(self.table(table).schema, start=1):
                dtype = field.dataType.simpleString()
                comment = field.metadata.get("comment")
                entries.append((table, position, field.name, dtype, comment or None))
        return load_records(self.spark, entries, DICTIONARY_COLUMNS)


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL literal, escaping braces to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
