"""Parsing, serialisation and reporting for the cost ledger.

``lines`` are raw ledger rows with string columns; ``costs`` are the same rows with typed columns.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_date,
    when,
)

from fleetmeter.functions.numbers import (
    MONEY,
    USD_PER_TOKEN,
    parse_count,
    parse_money,
    token_cost,
)
from fleetmeter.functions.times import format_iso_time, parse_iso_time, period_start
from fleetmeter.operators.basics import union_with_label, filter_without_pushdown
from fleetmeter.operators.quality import not_null
from fleetmeter.operators.ranking import top_k

# The two routing strategies, and the task prefix that marks cost-first calls in the ledger.
DEFAULT_STRATEGY = "default"
COST_FIRST = "cost-first"
COST_FIRST_PREFIX = "costfirst:"

# Grouping columns for each cost dashboard tile other than the grand total.
TILE_GROUP_COLUMNS = {
    "provider": ["provider"],
    "task": ["task", "provider"],
    "daily": ["date"],
    "strategy": ["routing_strategy"],
}

_TEXT_FIELDS = ["task", "provider", "model"]
_PARSERS = {
    "ts": parse_iso_time,
    "in_tok": parse_count,
    "out_tok": parse_count,
    "cost_usd": parse_money,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the time, token and cost fields. Invalid values become null; no line is dropped."""
    return lines.withColumns(
        {field: parser(col(field)) for field, parser in _PARSERS.items()}
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse uploaded lines, dropping any with a ``fault`` or invalid field. Empty text becomes null."""
    well_formed_df = lines.filter("fault IS NULL").drop("fault")
    valid_df = filter_without_pushdown(
        parse_lines(well_formed_df), expr(not_null(_PARSERS))
    )
    return valid_df.replace("", None, subset=_TEXT_FIELDS)


def rejected(lines: DataFrame) -> DataFrame:
    """Return the raw data lines that ``parse_valid_lines`` drops, with a rejection ``reason``.

    Header lines in the middle of a file, which come from concatenating files, are excluded.
    """
    parse_errors = (
        when(parser(col(field)).isNull(), f"unreadable {field}")
        for field, parser in _PARSERS.items()
    )
    is_header = " AND ".join(
        f"{field} <=> '{field}'" for field in (*_PARSERS, *_TEXT_FIELDS)
    )
    with_reason_df = lines.withColumn(
        "reason", coalesce("fault", concat_ws(", ", *parse_errors))
    )
    return with_reason_df.filter(f"reason != '' AND NOT ({is_header})").drop("fault")


def tag_task_with_strategy(task: Column, strategy: Column) -> Column:
    """Return the ledger task name, prefixed if the call was routed cost-first."""
    return concat_ws("", when(strategy == COST_FIRST, COST_FIRST_PREFIX), task)


def extract_strategy(task: Column) -> Column:
    """Derive the routing strategy from a ledger task's prefix."""
    return when(task.startswith(COST_FIRST_PREFIX), COST_FIRST).otherwise(
        DEFAULT_STRATEGY
    )


def strip_strategy_prefix(task: Column) -> Column:
    """Remove the strategy prefix from a ledger task."""
    return regexp_replace(task, rf"\A{COST_FIRST_PREFIX}", "")


def to_lines(costs: DataFrame) -> DataFrame:
    """Format costs as ledger lines: ISO times in UTC, and costs rounded half up to six decimals."""
    return costs.select(
        format_iso_time(col("ts")).alias("ts"),
        *_TEXT_FIELDS,
        col("in_tok").cast("string"),
        col("out_tok").cast("string"),
        col("cost_usd").cast(MONEY).cast("string"),
    )


def from_lines(lines: DataFrame) -> DataFrame:
    """Invert ``to_lines``. Use ``parse_valid_lines`` for lines from any other source."""
    types = {
        "ts": "timestamp",
        "in_tok": "bigint",
        "out_tok": "bigint",
        "cost_usd": MONEY,
    }
    typed_df = lines.withColumns(
        {field: col(field).try_cast(dtype) for field, dtype in types.items()}
    )
    return typed_df.fillna("", subset=_TEXT_FIELDS)


def total(costs: DataFrame) -> DataFrame:
    """Return a single row with total spend, rounded to four decimals, and the request count."""
    return costs.agg(
        _total_spend(4).alias("total_cost_usd"), count("*").alias("total_requests")
    )


def spend_by_provider(costs: DataFrame) -> DataFrame:
    """Sum spend (to four decimals) and tokens per provider, sorted by cost descending."""
    totals_df = costs.groupBy("provider").agg(
        _total_spend(4).alias("total_cost"),
        F.sum("in_tok").alias("total_input_tokens"),
        F.sum("out_tok").alias("total_output_tokens"),
    )
    return totals_df.orderBy(desc("total_cost"), "provider")


def spend_by_task(costs: DataFrame) -> DataFrame:
    """Sum spend per task (including any strategy prefix) and provider, sorted by cost descending."""
    totals_df = costs.groupBy("task", "provider").agg(_total_spend(6).alias("cost"))
    return totals_df.orderBy(desc("cost"), "task", "provider")


def spend_by_day(costs: DataFrame) -> DataFrame:
    """Aggregate spend and request counts per UTC date."""
    grouped = costs.groupBy(to_date("ts").alias("date"))
    return grouped.agg(
        _total_spend(6).alias("daily_cost"), count("*").alias("requests")
    ).orderBy("date")


def to_daily_spend(costs: DataFrame) -> DataFrame:
    """Map each cost to a one-request spend row for its UTC date, for ``add_daily_spend``."""
    return costs.selectExpr(
        "to_date(ts) AS date", "provider", "1L AS requests", "cost_usd"
    )


def add_daily_spend(spend: DataFrame) -> DataFrame:
    """Sum requests and exact spend per date and provider."""
    total_cost = F.sum("cost_usd").cast("decimal(38,6)").alias("cost_usd")
    return spend.groupBy("date", "provider").agg(
        F.sum("requests").alias("requests"), total_cost
    )


def spend_by_strategy(costs: DataFrame) -> DataFrame:
    """Aggregate spend and request counts per routing strategy."""
    grouped = costs.groupBy(extract_strategy(col("task")).alias("routing_strategy"))
    return grouped.agg(
        _total_spend(6).alias("total_cost"), count("*").alias("requests")
    )


def build_dashboard_tiles(costs: DataFrame) -> DataFrame:
    """Roll up the grand total and every tile in ``TILE_GROUP_COLUMNS`` from one base aggregation."""
    keys = ["provider", "task", "date", "routing_strategy"]
    base_df = (
        costs.groupBy("provider", "task", to_date("ts").alias("date"))
        .agg(
            count("*").alias("requests"),
            *(F.sum(field).alias(field) for field in ("cost_usd", "in_tok", "out_tok")),
        )
        .withColumn("routing_strategy", extract_strategy(col("task")))
    )
    agg_exprs = [
        F.sum("cost_usd").alias("cost"),
        coalesce(F.sum("requests"), lit(0)).alias("requests"),
        F.sum("in_tok").alias("input_tokens"),
        F.sum("out_tok").alias("output_tokens"),
    ]

    def make_tile_key(tile: str) -> Column:
        key_columns = (
            when(lit(key in TILE_GROUP_COLUMNS[tile]), col(key)).alias(key)
            for key in keys
        )
        return struct(lit(tile).alias("tile"), *key_columns)

    exploded_df = base_df.withColumn(
        "key", explode(array(*map(make_tile_key, TILE_GROUP_COLUMNS)))
    )
    tiles_df = (
        exploded_df.groupBy("key").agg(*agg_exprs).select("key.*", "*").drop("key")
    )
    grand_total_df = base_df.agg(lit("total").alias("tile"), *agg_exprs)

    should_round = col("tile").isin("total", "provider")
    rounded = F.round("cost", 4).cast("double")
    exact = col("cost").cast("double")
    cost = when(should_round, rounded).otherwise(exact)
    return tiles_df.unionByName(grand_total_df, allowMissingColumns=True).withColumn(
        "cost", cost
    )


def get_latest_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` latest lines with a valid time. Other fields stay strings and break ties."""
    parsed_df = lines.withColumn("ts", parse_iso_time(col("ts")))
    tiebreakers = [field for field in lines.columns if field != "ts"]
    return top_k(parsed_df, k, [desc_nulls_last("ts"), *tiebreakers]).filter(
        "ts IS NOT NULL"
    )


def union_gateway_costs(
    costs: DataFrame, payload: DataFrame, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Union ledger rows with gateway requests at their estimated cost, newest first."""
    external_df = costs.select(
        "provider", col("cost_usd").cast("double").alias("cost"), "ts"
    )
    gateway_df = payload.select(
        lit("gateway").alias("provider"),
        token_cost(col("total_tokens"), usd_per_token).alias("cost"),
        period_start(col("timestamp_ms"), 1).alias("ts"),
    )
    spend = union_with_label({"external": external_df, "gateway": gateway_df}, "source")
    # The tiebreaker avoids sort skew: rows with equal or null timestamps can span partitions.
    with_id_df = spend.withColumn("_place", monotonically_increasing_id())
    return with_id_df.orderBy(desc_nulls_last("ts"), "_place").drop("_place")


def combined_spend_by_day(
    costs: DataFrame, payload: DataFrame, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Compute exact totals of the ``union_gateway_costs`` rows per day, source and provider."""

    def format_day(timestamp: Column) -> Column:
        return date_format(timestamp, "yyyy-MM-dd").alias("period")

    request_count = count("*").alias("requests")
    total_tokens = F.sum("total_tokens")
    external_df = costs.groupBy(format_day(col("ts")), "provider").agg(
        request_count, lit(None).alias("total_tokens"), _total_spend(6).alias("cost")
    )
    gateway_df = payload.groupBy(format_day(period_start(col("timestamp_ms"), 1))).agg(
        lit("gateway").alias("provider"),
        request_count,
        total_tokens.alias("total_tokens"),
        token_cost(total_tokens, usd_per_token).alias("cost"),
    )
    return union_with_label({"external": external_df, "gateway": gateway_df}, "source")


def _total_spend(scale: int) -> Column:
    return F.round(F.sum("cost_usd"), scale).cast("double")
