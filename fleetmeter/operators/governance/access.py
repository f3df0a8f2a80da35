"""Resolve group memberships and table read access.

Reading a table requires USE CATALOG on its catalog, USE SCHEMA on its schema, and SELECT on the
table or on either parent. Each privilege may be inherited from a different group.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    lit,
    regexp_count,
    struct,
    substring_index,
    when,
)

from fleetmeter.operators.governance.statements import filter_statements
from fleetmeter.operators.graph import shortest_paths, shortest_paths_from
from fleetmeter.operators.skew import fan_out_join
from fleetmeter.sources.tables import load_records
from fleetmeter.sources.workspace import materialize

_USER_OBJECT_KEY = ("user_name", "object_name")


@dataclass(frozen=True)
class Caller:
    """A principal querying a table, with its relevant group memberships and read permission."""

    name: str
    groups: frozenset[str] = frozenset()
    may_read: bool = True


def resolve_memberships(
    log_df: DataFrame, members: Sequence[str] | None = None
) -> DataFrame:
    """Return the direct and transitive memberships of each user or group, with hop counts."""
    edges = filter_statements(log_df, "ADD_MEMBER").selectExpr(
        "principal AS source", "setting AS target"
    )
    paths = (
        shortest_paths(edges)
        if members is None
        else shortest_paths_from(edges, members)
    )
    return paths.toDF("member", "group_name", "hops")


def resolve_readable_tables(log_df: DataFrame) -> DataFrame:
    """Return each user's readable tables, with the most specific level that grants SELECT.

    Privileges are resolved per user and schema before schemas are expanded to tables, which avoids
    generating user-table pairs that would later be deduplicated or filtered out.
    """
    privileges = materialize(_effective_privileges(log_df))
    catalogs, schemas, tables = (
        privileges.filter(_object_depth() == depth) for depth in range(3)
    )

    usable_catalogs = catalogs.filter("use_catalog").select(
        "user_name", _parent_name("catalog"), col("can_select").alias("on_catalog")
    )
    inherited_level = when(col("can_select"), "schema").when(
        col("on_catalog"), "catalog"
    )
    usable_schemas = (
        schemas.filter("use_schema")
        .select("*", _parent_name("catalog"))
        .join(usable_catalogs, ["user_name", "catalog"])
        .select(
            "user_name", _parent_name("schema"), inherited_level.alias("select_level")
        )
    )

    create_statements = filter_statements(log_df, "CREATE_TABLE").filter(
        _object_depth() == 2
    )
    existing_tables = (
        create_statements.select("object_name")
        .distinct()
        .select("*", _parent_name("schema"))
    )
    table_grants = (
        tables.filter("can_select")
        .join(existing_tables, "object_name")
        .join(usable_schemas, ["user_name", "schema"], "left_semi")
        .select("user_name", "object_name", lit("table").alias("select_level"))
    )
    readable_schemas = usable_schemas.filter("select_level IS NOT NULL")
    inherited_grants = (
        fan_out_join(readable_schemas, existing_tables, "schema", _USER_OBJECT_KEY)
        .join(table_grants, list(_USER_OBJECT_KEY), "left_anti")
        .drop("schema")
    )
    return table_grants.unionByName(inherited_grants).withColumnRenamed(
        "object_name", "table_name"
    )


def resolve_callers(
    log_df: DataFrame,
    names: Sequence[str],
    groups: Collection[str],
    table: str | None = None,
) -> list[Caller]:
    """Resolve each caller's membership in ``groups`` and read access to ``table``, if given."""
    return [access[table] for access in resolve_access(log_df, names, groups, [table])]


def resolve_access(
    log_df: DataFrame,
    names: Sequence[str],
    groups: Collection[str],
    tables: Sequence[str | None],
) -> list[dict[str | None, Caller]]:
    """Return a mapping from table to ``Caller`` for each of ``names``.

    Collects one row per caller to the driver, regardless of the number of groups and grants.
    """
    user_principals = load_records(
        log_df.sparkSession,
        zip(names, names),
        {"member": "string", "principal": "string"},
    )
    principals = user_principals.union(
        resolve_memberships(log_df, names).select("member", "group_name")
    )
    required = {table: _required_grants(table) if table else {} for table in tables}
    is_relevant = lit(False)
    for privilege, objects in chain.from_iterable(
        grants.items() for grants in required.values()
    ):
        is_relevant |= (col("setting") == privilege) & col("object_name").isin(objects)

    principal = col("principal")
    access_df = principals.join(
        filter_statements(log_df, "GRANT").filter(is_relevant), "principal", "left"
    )
    access_df = access_df.groupBy("member").agg(
        collect_set(when(principal.isin(*groups), principal)),
        collect_set(struct("setting", "object_name")),
    )

    def has_read_access(table: str | None, granted: list) -> bool:
        return all(
            any((priv, obj) in granted for obj in objects)
            for priv, objects in required[table].items()
        )

    callers = {
        name: {
            table: Caller(name, frozenset(member_of), has_read_access(table, granted))
            for table in tables
        }
        for name, member_of, granted in access_df.collect()
    }
    return [callers[name] for name in names]


def _required_grants(table: str) -> dict[str, list[str]]:
    """Map each privilege required to read ``table`` to the objects it may be granted on."""
    schema = table.rpartition(".")[0]
    catalog = schema.rpartition(".")[0]
    return {
        "USE CATALOG": [catalog],
        "USE SCHEMA": [schema],
        "SELECT": [catalog, schema, table],
    }


def _effective_privileges(log_df: DataFrame) -> DataFrame:
    """Return each user's privileges on each object, granted directly or through groups."""
    privileges = {
        "use_catalog": "USE CATALOG",
        "use_schema": "USE SCHEMA",
        "can_select": "SELECT",
    }
    flags = (
        bool_or(col("setting") == name).alias(flag) for flag, name in privileges.items()
    )
    grants = (
        filter_statements(log_df, "GRANT")
        .filter(col("setting").isin(*privileges.values()))
        .filter("principal IS NOT NULL AND object_name IS NOT NULL")
        .groupBy("principal", "object_name")
        .agg(*flags)
    )
    memberships = resolve_memberships(log_df).filter(_is_user("member"))
    memberships = memberships.selectExpr(
        "member AS user_name", "group_name AS principal"
    )
    group_grants = fan_out_join(memberships, grants, "principal", _USER_OBJECT_KEY)
    direct_grants = grants.filter(_is_user("principal")).withColumnRenamed(
        "principal", "user_name"
    )
    grouped = direct_grants.unionByName(group_grants.drop("principal")).groupBy(
        *_USER_OBJECT_KEY
    )
    return grouped.agg(*(bool_or(flag).alias(flag) for flag in privileges))


def _is_user(column: str) -> Column:
    return col(column).contains("@")


def _object_depth() -> Column:
    return regexp_count("object_name", lit(r"\."))


def _parent_name(level: str) -> Column:
    num_parts = {"catalog": 1, "schema": 2}[level]
    return substring_index("object_name", ".", num_parts).alias(level)
