"""Reports on gateway traffic, spend, rate limits and content, from raw usage and payload logs."""

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.numbers import USD_PER_TOKEN
from fleetmeter.operators.gateway import guardrails, payload, rate_limits, spend, usage
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.tables import (
    has_table,
    load_records,
    read_with_merged_schema,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)


def usage_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage log enriched with date, hour and total tokens."""
    time_columns = ["request_time", "date", "hour"]
    outcome_columns = ["total_tokens", "status_code", "latency_ms"]
    return _read_usage(spark, data_dir).select(
        "request_id", *time_columns, "user_name", "model", *outcome_columns
    )


def usage_daily(
    spark: SparkSession, data_dir: str, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Aggregate requests, tokens and estimated cost by day."""
    return usage.aggregate_by_day(_read_usage(spark, data_dir), usd_per_token)


def usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, tokens and mean latency by user, highest usage first."""
    return usage.aggregate_by_user(_read_usage(spark, data_dir))


def usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and mean latency by hour of day."""
    return usage.aggregate_by_hour(_read_usage(spark, data_dir))


def usage_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP status."""
    return usage.status_counts(_read_usage(spark, data_dir))


def usage_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of requests per HTTP status."""
    return usage.status_share(_read_usage(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency of each model's successful requests."""
    return usage.latency_percentiles(_read_usage(spark, data_dir))


def payload_by_minute(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the latest request and token counts by minute and status.

    A new payload log is first missing, then empty, then lacks its timestamp column. In each of
    these states the job logs the reason and returns an empty DataFrame.
    """
    if reason := _get_payload_not_ready_reason(spark, data_dir):
        log.warning("No activity to show: the payload log %s", reason)
        return payload.get_latest_activity(
            load_records(spark, [], TABLES["gateway_payload"]), k
        )
    return payload.get_latest_activity(_read_payload(spark, data_dir), k)


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and over a trailing 30-day window."""
    return payload.estimate_active_users(_read_payload(spark, data_dir))


def gateway_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that are missing from either log or have mismatched token totals."""
    return payload.reconcile_logs(
        *read_tables(spark, data_dir, "gateway_usage", "gateway_payload")
    )


def rate_limit_verdicts(
    spark: SparkSession, data_dir: str, calls: int = 100
) -> DataFrame:
    """Simulate a rate limit of ``calls`` per user per minute, marking excess requests as 429."""
    decisions = rate_limits.evaluate_rate_limit(
        _read_payload(spark, data_dir), rate_limits.RateLimit(calls)
    )
    return decisions.withColumnRenamed("period_start", "minute_start")


def guardrail_scan(
    spark: SparkSession,
    data_dir: str,
    blocked_terms: Sequence[str] = guardrails.BLOCKED_TERMS,
) -> DataFrame:
    """Count email addresses, phone numbers and blocked terms in logged prompts and replies."""
    return guardrails.count_pattern_matches(
        _read_payload(spark, data_dir), guardrails.build_default_patterns(blocked_terms)
    )


def cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by team, project, workspace and SKU, with a grand total."""
    return spend.allocate_spend(_read_payload(spark, data_dir))


def budget_alerts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (80, 100)
) -> DataFrame:
    """Find the day in each month when a team reaches each threshold (% of prior-month spend)."""
    return spend.find_budget_alerts(
        spend.daily_tokens_by_team(_read_payload(spark, data_dir)), thresholds
    )


def team_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's spend to date, daily trend and 30-day spend forecast."""
    return spend.forecast_spend(
        spend.daily_tokens_by_team(_read_payload(spark, data_dir))
    )


def _read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.enrich_requests(read_table(spark, data_dir, "gateway_usage"))


def _read_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gateway_payload")


def _get_payload_not_ready_reason(spark: SparkSession, data_dir: str) -> str | None:
    if not has_table(spark, data_dir, "gateway_payload"):
        return "does not exist yet"
    payload_df = read_with_merged_schema(spark, data_dir, "gateway_payload")
    row_count = payload_df.count()
    log.info(
        "The payload log has %d rows and the columns %s",
        row_count,
        ", ".join(payload_df.columns),
    )
    if not row_count:
        return "is empty"
    return None if "timestamp_ms" in payload_df.columns else "has no timestamp_ms yet"
