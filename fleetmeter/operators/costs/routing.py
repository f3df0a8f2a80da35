"""Routing of calls to providers. A provider is available if it has an API key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fleetmeter.functions.text import has_text
from fleetmeter.operators.skew import prepare_lookup, fan_out_join

# Up to this many providers are inlined into the query plan as literals.
MAX_INLINED_PROVIDERS = 100

_CANDIDATE_COLUMNS = {
    "override": "provider_override",
    "primary": "primary_provider",
    "fallback": "fallback_provider",
}


def get_task_routes(providers: DataFrame) -> DataFrame:
    """Return the preferred available provider, model and rates per ``strategy`` and ``task``."""
    entry_columns = ["provider", "model", "cost_per_1k_in", "cost_per_1k_out"]
    routes = providers.filter("has_key").select(
        "list_order", *entry_columns, inline("routes")
    )
    return (
        routes.filter(
            "strategy IS NOT NULL AND task IS NOT NULL AND preference IS NOT NULL"
        )
        .groupBy("strategy", "task")
        .agg(F.min(struct("preference", "list_order", *entry_columns)).alias("best"))
        .select("strategy", "task", *(f"best.{column}" for column in entry_columns))
    )


def route(calls: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the selected ``provider``, its ``model`` and the ``reason`` it was selected.

    If an override is set, it is the only candidate. Otherwise the first available provider is
    selected in this order: the routes for the call's strategy and task, the primary, the fallback.
    If no candidate is available, the reason is ``none``.
    """
    entry = struct("provider", "model")
    task_lookup = prepare_lookup(
        get_task_routes(providers).select("strategy", "task", entry.alias("_task"))
    )
    provider_lookup = prepare_lookup(
        providers.filter("has_key").select("provider", entry)
    )
    candidates = calls.join(task_lookup, ["strategy", "task"], "left")
    for reason, column in _CANDIDATE_COLUMNS.items():
        candidates = candidates.join(
            provider_lookup.toDF(column, f"_{reason}"), column, "left"
        )

    def get_candidate(reason: str) -> Column:
        return col(f"_{reason}").withField("reason", lit(reason))

    first_available = coalesce(*map(get_candidate, ("task", "primary", "fallback")))
    selected = when(
        has_text(col("provider_override")), get_candidate("override")
    ).otherwise(first_available)
    return candidates.select(
        *calls.columns,
        selected["provider"].alias("provider"),
        selected["model"].alias("model"),
        coalesce(selected["reason"], lit("none")).alias("reason"),
    )


def with_candidates(calls: DataFrame, providers: DataFrame) -> DataFrame:
    """Add a deduplicated ``candidates`` array, in the priority order used by ``route``.

    Each candidate is a struct of ``provider``, ``model`` and ``list_order``.
    """
    available = providers.filter("has_key")
    entry = struct("provider", "model", "list_order")
    routes = available.select(entry.alias("offer"), inline("routes")).dropna()
    ranked = sort_array(collect_list(struct("preference", "offer.list_order", "offer")))
    task_lookup = prepare_lookup(
        routes.groupBy("strategy", "task").agg(ranked["offer"].alias("_task"))
    )
    provider_lookup = prepare_lookup(available.select("provider", entry))
    joined = calls.join(task_lookup, ["strategy", "task"], "left")
    for reason, column in _CANDIDATE_COLUMNS.items():
        joined = joined.join(provider_lookup.toDF(column, f"_{reason}"), column, "left")

    by_priority = concat(coalesce("_task", array()), array("_primary", "_fallback"))
    candidates = when(has_text(col("provider_override")), array("_override")).otherwise(
        by_priority
    )
    return joined.select(
        *calls.columns, array_distinct(array_compact(candidates)).alias("candidates")
    )


def fan_out_to_providers(calls: DataFrame, providers: DataFrame) -> DataFrame:
    """Cross join calls with the available providers, adding ``provider`` and ``model``."""
    entries = providers.filter("has_key").select("provider", "model")
    provider_rows = entries.take(MAX_INLINED_PROVIDERS + 1)
    if len(provider_rows) > MAX_INLINED_PROVIDERS:
        join_inputs = (df.withColumn("_all", lit(0)) for df in (calls, entries))
        return fan_out_join(*join_inputs, "_all", ("call_id", "provider")).drop("_all")
    pairs = array(
        *(struct(lit(provider), lit(model)) for provider, model in provider_rows)
    )
    return calls.select(
        "*", inline(pairs.cast("array<struct<provider:string,model:string>>"))
    )
