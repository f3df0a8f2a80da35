"""Streaming jobs for gateway requests.

A duplicate request has the same timestamp as the original, so it can be detected no matter how
late it arrives by checking only the stored requests from the same minute.
"""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from fleetmeter.functions.numbers import USD_PER_TOKEN, token_cost
from fleetmeter.operators.basics import union_with_label
from fleetmeter.operators.costs import ledger
from fleetmeter.operators.gateway import payload, rate_limits
from fleetmeter.operators.gateway.rate_limits import PERIOD_KEY
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import has_table, read_table, stream_table
from fleetmeter.sources.workspace import materialize, resolve_work_dir
from fleetmeter.streaming.runner import StreamRunner
from fleetmeter.streaming.running import IncrementalAggregateTable

log = logging.getLogger(__name__)

UNIFIED_VIEW = "unified_model_costs"

_PERIOD_COUNT_COLUMNS = {
    "client_user_id": "string",
    "period_start": "timestamp",
    "requests": "bigint",
}
_COUNTED_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "timestamp_ms": "bigint",
    "batch": "bigint",
    "date": "date",
}
_TRACKING_COLUMNS = {
    "request_id": "bigint",
    "client_user_id": "string",
    "request_time": "timestamp",
    "request_date": "date",
    "status_code": "int",
    "total_tokens": "bigint",
    "timestamp_ms": "bigint",
    # Lookup key for deduplication: the timestamp, or the request ID if the timestamp is null.
    "locator": "bigint",
}


def tracking_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Return the tracking table in ``work_dir``. Reports can read it instead of the payload log."""
    return StoredTable(
        spark,
        work_dir,
        "tracked_requests",
        _TRACKING_COLUMNS,
        "request_date",
        "locator",
    )


def payload_tracking_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each request's user, time, status and tokens to the tracking table exactly once."""
    requests = payload.select_tracking_columns(
        stream_table(spark, data_dir, "gateway_payload")
    )
    requests = requests.withColumn("locator", coalesce("timestamp_ms", "request_id"))
    tracked_table = tracking_table(spark, resolve_work_dir(spark, work_dir))

    def append_new_requests(batch_df: DataFrame, _: int) -> None:
        tracked_table.append(
            tracked_table.missing(batch_df, ["request_id"], repeats=True)
        )

    with StreamRunner(tracked_table.folder, every) as runner:
        runner.each_batch(tracked_table.name, requests, append_new_requests)
    return tracked_table.read().drop("timestamp_ms", "locator")


def tracking_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    usd_per_token: Decimal = USD_PER_TOKEN,
) -> DataFrame:
    """Ingest new requests, then write the per-minute activity and daily model spend reports.

    Also registers the ``unified_model_costs`` view, with one row per tracked request or ledger line.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    if has_table(spark, data_dir, "gateway_payload"):
        payload_tracking_stream(spark, data_dir, output_dir)
    costs = ledger.parse_lines(read_table(spark, data_dir, "cost_ledger"))
    tracked_df = tracking_table(spark, output_dir).read()
    if tracked_df.isEmpty():
        log.warning("No gateway request has been tracked yet")
    ledger.union_gateway_costs(
        costs, tracked_df, usd_per_token
    ).createOrReplaceTempView(UNIFIED_VIEW)

    minute_report = payload.get_latest_activity(tracked_df).select(
        col("time_bucket").alias("period"),
        *(lit("gateway").alias(name) for name in ("source", "provider")),
        "status_code",
        col("request_count").alias("requests"),
        "total_tokens",
        token_cost(col("total_tokens"), usd_per_token).alias("cost"),
    )
    daily_spend = ledger.combined_spend_by_day(costs, tracked_df, usd_per_token)
    reports = {
        "minute": minute_report,
        "spend": daily_spend.withColumn("status_code", lit(None)),
    }
    return overwrite_table(
        union_with_label(reports, "report"), output_dir, "tracking_reports"
    )


def rate_limit_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    calls: int = 100,
    period_seconds: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Count allowed and rejected requests per user and period (one minute by default).

    Each micro-batch is deduplicated against earlier batches, then added to ``request_counts``.
    """
    limit = rate_limits.RateLimit(calls, period_seconds)
    date_col = to_date("period_start").alias("date")
    requests = (
        rate_limits.with_period_start(
            stream_table(spark, data_dir, "gateway_payload"), limit
        )
        .select("request_id", "timestamp_ms", *PERIOD_KEY, date_col)
        .filter("client_user_id IS NOT NULL AND period_start IS NOT NULL")
    )
    output_dir = resolve_work_dir(spark, work_dir)
    seen_table = StoredTable(
        spark,
        output_dir,
        "counted_requests",
        _COUNTED_REQUEST_COLUMNS,
        "date",
        "timestamp_ms",
    )
    counts = IncrementalAggregateTable(
        StoredTable(spark, output_dir, "request_counts", _PERIOD_COUNT_COLUMNS),
        _merge_counts,
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must recount its requests, so ignore rows written under its own batch ID.
        seen_df = seen_table.read_beside(batch_df, ["request_id"]).filter(
            col("batch") < batch_id
        )
        new_df = materialize(
            batch_df.distinct().join(seen_df, "request_id", "left_anti")
        )
        seen_table.append(new_df.withColumn("batch", lit(batch_id)))
        counts.add(new_df.withColumn("requests", lit(1)), batch_id)

    with StreamRunner(output_dir, every) as runner:
        runner.each_batch(counts.table.name, requests, update_counts)
    quota_df = rate_limits.apply_quota(counts.read(), limit)
    return quota_df.withColumnRenamed("period_start", "minute_start")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PERIOD_KEY).agg(F.sum("requests").alias("requests"))
