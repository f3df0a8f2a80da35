"""Token pricing based on the provider list."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from fleetmeter.functions.text import non_empty, or_default
from fleetmeter.operators.costs.ledger import strip_strategy_prefix
from fleetmeter.operators.costs.routing import get_task_routes
from fleetmeter.operators.skew import prepare_lookup

UNKNOWN_PROVIDER = "unknown"

_RATE_COLUMNS = ["cost_per_1k_in", "cost_per_1k_out"]


def list_price_cost() -> Column:
    """Return the exact decimal cost of ``in_tok`` and ``out_tok`` at the row's per-1k rates."""
    unscaled_cost = expr("in_tok * cost_per_1k_in + out_tok * cost_per_1k_out")
    return unscaled_cost * lit(Decimal("0.001"))


def get_model_prices(providers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one price per model, taken from the provider with the lowest ``list_order``."""
    first_entry = F.min(struct("list_order", "provider", *_RATE_COLUMNS)).alias("entry")
    entries = providers.groupBy("model", *by).agg(first_entry)
    return entries.select("model", *by, "entry.*").drop("list_order")


def price_calls(
    calls: DataFrame,
    providers: DataFrame,
    provider_column: str = "provider",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the billing provider and unrounded ``cost_usd``, based on ``model`` and token counts.

    An unlisted model costs zero and its name is used as the provider. Calls with an ``error`` get
    a null cost. With multiple price lists, ``by`` names the extra join keys that select one.
    """
    prices = prepare_lookup(
        get_model_prices(providers, by).withColumnRenamed("provider", "_listed")
    )
    billing_provider = coalesce("_listed", or_default(col("model"), UNKNOWN_PROVIDER))
    cost = coalesce(list_price_cost(), lit(0))
    if "error" in calls.columns:
        cost = when(isnull("error"), cost)
    return (
        calls.join(prices, ["model", *by], "left")
        .withColumns({provider_column: billing_provider, "cost_usd": cost})
        .drop("_listed", *_RATE_COLUMNS)
    )


def replace_provider_entries(
    providers: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Update the model and rates of the matching providers, preserving their ``list_order``."""
    unchanged = providers.join(replacements, "provider", "left_anti")
    updated = providers.drop("model", *_RATE_COLUMNS).join(replacements, "provider")
    return unchanged.unionByName(updated)


def reprice(costs: DataFrame, providers: DataFrame) -> DataFrame:
    """Reprice logged calls with this price list and total calls, tokens and cost per provider."""
    return (
        price_calls(
            _aggregate_usage(costs, non_empty(col("model")).alias("model")), providers
        )
        .groupBy("provider")
        .agg(
            *(F.sum(column).alias(column) for column in ("calls", "in_tok", "out_tok")),
            F.sum("cost_usd").cast("double").alias("cost_usd"),
        )
    )


def estimate_strategy_costs(costs: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate the cost of each task's logged calls at each strategy's preferred provider."""
    task_usage = _aggregate_usage(
        costs, strip_strategy_prefix(col("task")).alias("task")
    )
    return task_usage.join(get_task_routes(providers), "task").select(
        "strategy",
        "task",
        "provider",
        "calls",
        list_price_cost().cast("double").alias("cost_usd"),
    )


def compute_run_totals(priced_calls: DataFrame) -> DataFrame:
    """Total calls, tokens and cost per run. Unlike the ledger, per-call costs are not rounded."""
    return priced_calls.groupBy("run_id").agg(
        count("*").alias("calls"),
        F.sum("in_tok").alias("in_tok"),
        F.sum("out_tok").alias("out_tok"),
        F.sum("cost_usd").cast("double").alias("total_cost_usd"),
    )


def _aggregate_usage(costs: DataFrame, group_key: Column) -> DataFrame:
    # Cost is linear in tokens, so pre-aggregate the ledger and price only the totals.
    return (
        costs.filter("in_tok IS NOT NULL AND out_tok IS NOT NULL")
        .groupBy(group_key)
        .agg(
            count("*").alias("calls"),
            F.sum("in_tok").alias("in_tok"),
            F.sum("out_tok").alias("out_tok"),
        )
    )
