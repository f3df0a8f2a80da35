"""Reports on the gateway's payload log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    date_add,
    date_format,
    desc_nulls_last,
    explode,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from fleetmeter.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_key,
)
from fleetmeter.functions.times import from_epoch_ms, period_start


def select_tracking_columns(payload: DataFrame) -> DataFrame:
    """Select each request's user, time, status and token count, omitting the text columns."""
    request_time = from_epoch_ms(col("timestamp_ms"))
    return payload.select(
        "request_id",
        "client_user_id",
        request_time.alias("request_time"),
        to_date(request_time).alias("request_date"),
        "status_code",
        "total_tokens",
        "timestamp_ms",
    )


def get_latest_activity(payload: DataFrame, k: int = 20) -> DataFrame:
    """Aggregate requests and tokens by minute and status, returning the latest ``k`` groups."""
    minute = period_start(col("timestamp_ms"), 60).alias("minute")
    return (
        payload.groupBy(minute, "status_code")
        .agg(
            count("*").alias("request_count"),
            F.sum("total_tokens").alias("total_tokens"),
        )
        .orderBy(desc_nulls_last("minute"), asc_nulls_last("status_code"))
        .limit(k)
        .select(
            date_format("minute", "yyyy-MM-dd HH:mm").alias("time_bucket"),
            "status_code",
            "request_count",
            "total_tokens",
        )
    )


def estimate_active_users(payload: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct users on each active date and over the ``window_days`` ending on it.

    The log is aggregated to one HLL sketch per date; the rolling counts merge those sketches.
    """
    active_date = to_date(from_epoch_ms(col("timestamp_ms"))).alias("active_date")
    sketches = (
        payload.filter("client_user_id IS NOT NULL AND timestamp_ms IS NOT NULL")
        .select(active_date, sketch_merge_key(), "client_user_id")
        .groupBy("active_date", "task_group")
        .agg(distinct_sketch(col("client_user_id")).alias("users"))
        .groupBy("active_date")
        .agg(hll_union_agg("users").alias("users"))
    )
    daily_users = when(col("age") == 0, distinct_estimate(col("users")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("active_date", "age").alias("date"))
        .agg(
            F.max(daily_users).alias("daily_users"),
            distinct_estimate(hll_union_agg("users")).alias(f"users_{window_days}d"),
        )
        .filter("daily_users IS NOT NULL")
    )


def reconcile_logs(usage: DataFrame, payload: DataFrame) -> DataFrame:
    """Return requests that appear in only one log or whose token totals differ between the logs.

    Uses a union and aggregation instead of a join: one shuffle, and no fan-out from duplicates.
    """
    usage_rows = usage.selectExpr(
        "request_id", "TRUE AS in_usage", "prompt_tokens + completion_tokens AS tokens"
    )
    payload_rows = payload.selectExpr(
        "request_id", "FALSE AS in_usage", "total_tokens AS tokens"
    )
    in_usage = col("in_usage")
    tokens = col("tokens")
    requests = (
        usage_rows.unionByName(payload_rows)
        .groupBy("request_id")
        .agg(
            bool_and(in_usage).alias("usage_only"),
            bool_and(~in_usage).alias("payload_only"),
            F.max(when(in_usage, tokens)).alias("usage_tokens"),
            F.max(when(~in_usage, tokens)).alias("payload_tokens"),
        )
    )
    mismatch_type = (
        when(col("usage_only"), "usage_only")
        .when(col("payload_only"), "payload_only")
        .when(col("usage_tokens") != col("payload_tokens"), "tokens_differ")
    )
    return requests.select(
        "request_id", mismatch_type.alias("finding"), "usage_tokens", "payload_tokens"
    ).filter("finding IS NOT NULL")
