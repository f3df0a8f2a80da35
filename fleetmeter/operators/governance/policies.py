"""Row filters and column masks, applied at read time.

Policies only affect each caller's view and persist nothing. They are not a security boundary:
anyone with access to the Spark session can still read the underlying files.
"""

import hashlib
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit

from fleetmeter.operators.governance.access import Caller
from fleetmeter.sources.catalog import quote_identifier

ADMINS_GROUP = "admins"
PII_READERS_GROUP = "pii_readers"


@dataclass(frozen=True)
class Policy:
    """A named SQL UDF that takes a column's ``value`` and whether the caller is ``exempt``.

    A row filter returns BOOLEAN; a mask returns the column's type.
    """

    name: str
    body: str
    returns: str
    value_type: str = "STRING"
    exempt_group: str = ADMINS_GROUP

    def define(self, spark: SparkSession) -> None:
        """Create or replace the policy's temporary function in the session."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(self.name)}"
            f"(value {self.value_type}, exempt BOOLEAN) RETURNS {self.returns} RETURN {self.body}"
        )

    def apply(self, column: str, caller: Caller) -> Column:
        """Apply the policy function to a column.

        The caller's membership is passed as a literal, so the policy is constant-folded into a
        predicate that is pushed down to the scan. A join could be evaluated after the caller's own
        expressions, whose error messages could then leak hidden values.
        """
        is_exempt = lit(self.exempt_group in caller.groups)
        return call_function(quote_identifier(self.name), col(column), is_exempt)


# Non-admins see only Tokyo rows, with vehicle IDs masked.
TOKYO_ROW_FILTER = Policy("tokyo_only", "exempt OR value = '東京'", "BOOLEAN")
VEHICLE_ID_MASK = Policy("hide_vehicle_id", "IF(exempt, value, 'VH-***')", "STRING")


class GovernedTable:
    """A table with its attached policies and per-caller views."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._row_filter: tuple[str, Policy] | None = None
        self._masks: dict[str, Policy] = {}
        self._views: dict[str, Caller] = {}

    def set_row_filter(self, column: str, policy: Policy) -> None:
        """Filter rows by applying the policy to ``column``, replacing any existing row filter."""
        policy.define(self._rows.sparkSession)
        self._row_filter = (column, policy)
        self._refresh_views()

    def drop_row_filter(self) -> None:
        """Remove the row filter."""
        self._row_filter = None
        self._refresh_views()

    def set_mask(self, column: str, policy: Policy) -> None:
        """Mask ``column`` with the policy's result."""
        policy.define(self._rows.sparkSession)
        self._masks[column] = policy
        self._refresh_views()

    def drop_mask(self, column: str) -> None:
        """Remove the mask from ``column``."""
        self._masks.pop(column, None)
        self._refresh_views()

    def read(self, caller: Caller) -> DataFrame:
        """Read as the caller, applying grants, then the row filter on raw values, then masks."""
        visible_df = self._rows.filter(lit(caller.may_read))
        if self._row_filter:
            column, policy = self._row_filter
            visible_df = visible_df.filter(policy.apply(column, caller))
        masked_columns = {
            column: policy.apply(column, caller)
            for column, policy in self._masks.items()
        }
        return visible_df.withColumns(masked_columns)

    def serve(self, caller: Caller, view_name: str) -> DataFrame:
        """Register a temporary view for the caller that is refreshed whenever policies change."""
        self._views[view_name] = caller
        self.read(caller).createOrReplaceTempView(quote_identifier(view_name))
        return self._rows.sparkSession.table(quote_identifier(view_name))

    def _refresh_views(self) -> None:
        for view_name, caller in self._views.items():
            self.serve(caller, view_name)


def with_fleet_policies(
    rows: DataFrame, apply_row_filter: bool, masked_columns: Collection[str]
) -> GovernedTable:
    """Return a ``GovernedTable`` with the given column masks and, optionally, the fleet row filter.

    Without a ``location`` column, the filter hides all rows from non-admins. Masks replace strings
    with a placeholder and other types with null.
    """
    table = GovernedTable(rows)
    if apply_row_filter and "location" in rows.columns:
        table.set_row_filter("location", TOKYO_ROW_FILTER)
    elif apply_row_filter:
        column, dtype = rows.dtypes[0]
        table.set_row_filter(
            column,
            Policy(build_view_name("no_rows", dtype), "exempt", "BOOLEAN", dtype),
        )
    for column, dtype in rows.dtypes:
        if column in masked_columns:
            null_mask = Policy(
                build_view_name("hide", dtype), "IF(exempt, value, NULL)", dtype, dtype
            )
            table.set_mask(column, VEHICLE_ID_MASK if dtype == "string" else null_mask)
    return table


def build_view_name(table: str, caller: str) -> str:
    """Build a per-caller view name, with a hash suffix because Spark names are case-insensitive."""
    digest = hashlib.sha256(caller.encode()).hexdigest()[:12]
    return f"{table}_{re.sub(r'[^A-Za-z0-9]', '_', caller.partition('@')[0])}_{digest}"


def redact_columns(
    rows: DataFrame,
    columns: Collection[str],
    caller: Caller,
    exempt_group: str = PII_READERS_GROUP,
) -> DataFrame:
    """Set ``columns`` to null unless the caller belongs to ``exempt_group``."""
    if exempt_group in caller.groups:
        return rows
    null_columns = {
        column: lit(None).cast(rows.schema[column].dataType) for column in columns
    }
    return rows.withColumns(null_columns)
