"""Reports on the gateway's usage log. Requests of every status are counted, even rejected ones."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    grouping,
    hour,
    to_date,
    when,
)

from fleetmeter.functions.numbers import USD_PER_TOKEN, token_cost
from fleetmeter.functions.times import parse_log_time

# Usage dashboard dataset name -> grouping column.
DASHBOARD_DATASETS = {
    "daily_usage": "date",
    "user_usage": "user_name",
    "hourly_dist": "hour",
    "error_rate": "status_code",
}

_HTTP_OK = 200


def enrich_requests(requests: DataFrame) -> DataFrame:
    """Add ``date`` and ``hour`` (null if the timestamp cannot be parsed) and ``total_tokens``.

    The other functions in this module expect these columns.
    """
    request_time = parse_log_time(col("request_time"))
    return requests.withColumns(
        {
            "date": to_date(request_time).cast("string"),
            "hour": hour(request_time),
            "total_tokens": col("prompt_tokens") + col("completion_tokens"),
        }
    )


def aggregate_by_day(
    usage: DataFrame, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Return the request count, total tokens and estimated cost per day."""
    return (
        usage.groupBy("date")
        .agg(
            F.count("*").alias("requests"),
            _total_tokens(),
            _estimated_cost(usd_per_token),
        )
        .orderBy("date")
    )


def aggregate_by_user(usage: DataFrame) -> DataFrame:
    """Return the request count, total tokens and mean latency per user, most tokens first."""
    return (
        usage.groupBy("user_name")
        .agg(F.count("*").alias("request_count"), _total_tokens(), _mean_latency())
        .orderBy(desc("total_tokens"), "user_name")
    )


def aggregate_by_hour(usage: DataFrame) -> DataFrame:
    """Return the request count and mean latency per hour of the day."""
    hourly_stats = usage.groupBy("hour").agg(
        F.count("*").alias("requests"), _mean_latency()
    )
    return hourly_stats.orderBy("hour")


def status_counts(usage: DataFrame) -> DataFrame:
    """Count requests per HTTP status, cast to string so that charts treat it as categorical."""
    counts = usage.groupBy("status_code").count().orderBy("status_code")
    return counts.withColumn("status_code", col("status_code").cast("string"))


def status_share(usage: DataFrame) -> DataFrame:
    """Return ``status_counts`` with each status's percentage of all requests."""
    return status_counts(usage).withColumn(
        "pct", _percent_of_total(usage, col("count"))
    )


def latency_percentiles(usage: DataFrame) -> DataFrame:
    """Return the p50, p95 and p99 latency of successful requests per model.

    Latencies are integer milliseconds, so the log aggregates to a small histogram that gives exact
    percentiles.
    """
    successful = usage.filter(
        (col("status_code") == _HTTP_OK) & col("latency_ms").isNotNull()
    )
    model_window = Window.partitionBy("model")
    request_count = F.sum("count")
    histogram = (
        successful.groupBy("model", "latency_ms")
        .count()
        .withColumn(
            "percent",
            100
            * request_count.over(model_window.orderBy("latency_ms"))
            / request_count.over(model_window),
        )
    )
    tail_latencies = {
        p: when(col("percent") >= p, col("latency_ms")) for p in (50, 95, 99)
    }
    percentiles = (
        F.min(latency).alias(f"p{p}_ms") for p, latency in tail_latencies.items()
    )
    return histogram.groupBy("model").agg(request_count.alias("requests"), *percentiles)


def build_dashboard_datasets(
    usage: DataFrame, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Build all ``DASHBOARD_DATASETS`` in one scan, one row per ``dataset`` and ``group_key``."""
    keys = list(DASHBOARD_DATASETS.values())
    dataset_names = (
        when(grouping(key) == 0, name) for name, key in DASHBOARD_DATASETS.items()
    )
    aggregated = usage.groupingSets([[key] for key in keys], *keys).agg(
        coalesce(*dataset_names).alias("dataset"),
        coalesce(*(col(key).cast("string") for key in keys)).alias("group_key"),
        F.count("*").alias("requests"),
        _total_tokens(),
        _estimated_cost(usd_per_token),
        _mean_latency(),
    )
    return aggregated.drop(*keys).withColumn(
        "pct", _percent_of_total(usage, col("requests"))
    )


def _total_tokens() -> Column:
    return F.sum("total_tokens").alias("total_tokens")


def _estimated_cost(usd_per_token: Decimal) -> Column:
    return F.round(token_cost(F.sum("total_tokens"), usd_per_token), 4).alias(
        "est_cost_usd"
    )


def _mean_latency() -> Column:
    return F.round(avg("latency_ms"), 0).alias("avg_latency_ms")


def _percent_of_total(usage: DataFrame, count: Column) -> Column:
    return F.round(count * 100 / usage.agg(F.count("*")).scalar(), 1)
