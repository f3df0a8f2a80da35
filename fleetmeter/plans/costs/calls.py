"""Reports on the router's calls and their streamed replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.operators.costs import pricing, replies, routing
from fleetmeter.sources.tables import read_table, read_tables


def route_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider, model and routing reason for each call."""
    routed = routing.route(*read_tables(spark, data_dir, "router_calls", "providers"))
    return routed.select("call_id", "provider", "model", "reason")


def assemble_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each call's full reply, model and token counts from its chunks."""
    return replies.assemble(read_table(spark, data_dir, "reply_chunks"))


def cost_by_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged call's model, billing provider, token counts and unrounded cost."""
    cost = col("cost_usd").cast("double")
    priced = _read_priced_calls(spark, data_dir)
    return priced.select(
        "call_id", "run_id", "provider", "model", "in_tok", "out_tok", cost
    )


def cost_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, tokens and unrounded cost by router run."""
    return pricing.compute_run_totals(_read_priced_calls(spark, data_dir))


def _read_priced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    metered = replies.with_usage(
        *read_tables(spark, data_dir, "router_calls", "reply_chunks")
    )
    return pricing.price_calls(metered, read_table(spark, data_dir, "providers"))
