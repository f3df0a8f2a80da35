"""Per-user fixed-window rate limiting, applied to logged requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from fleetmeter.functions.times import period_start
from fleetmeter.operators.skew import MAX_GROUP_ROWS, find_hot_keys, add_row_number

TOO_MANY_REQUESTS = 429

PERIOD_KEY = ["client_user_id", "period_start"]


@dataclass(frozen=True)
class RateLimit:
    """The maximum number of calls per user in each period."""

    calls: int = 100
    period_seconds: int = 60

    def __post_init__(self) -> None:
        if self.calls < 0 or self.period_seconds < 1:
            raise ValueError(f"not a usable limit: {self}")


def with_period_start(requests: DataFrame, limit: RateLimit) -> DataFrame:
    """Add ``period_start``, the start of the period in which each request was made."""
    start = period_start(col("timestamp_ms"), limit.period_seconds)
    return requests.withColumn("period_start", start)


def evaluate_rate_limit(
    payload: DataFrame,
    limit: RateLimit = RateLimit(),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Number each user's requests within a period and mark those over the quota as rate limited.

    Duplicate log rows do not consume quota. Requests without a user or timestamp are never limited.
    Hot keys (over ``max_group_rows`` rows for one user and period) are split across multiple tasks.
    """
    request_log = payload.select(
        "request_id", "client_user_id", "timestamp_ms", "status_code"
    )
    hot_keys = find_hot_keys(
        with_period_start(request_log, limit), PERIOD_KEY, max_group_rows
    )
    requests = with_period_start(request_log.distinct(), limit)
    order_columns = ["timestamp_ms", "request_id"]
    numbered = add_row_number(
        requests, PERIOD_KEY, order_columns, "call_number", hot_keys
    )

    is_limited = coalesce(col("call_number") > limit.calls, lit(False))
    status = when(is_limited, TOO_MANY_REQUESTS).otherwise(col("status_code"))
    result_columns = [is_limited.alias("limited"), status.alias("status_code")]
    return numbered.select("request_id", *PERIOD_KEY, "call_number", *result_columns)


def apply_quota(counts: DataFrame, limit: RateLimit) -> DataFrame:
    """Split the ``requests`` count per user and period into ``allowed`` and ``rejected``."""
    allowed = least("requests", lit(limit.calls))
    return counts.withColumns(
        {"allowed": allowed, "rejected": col("requests") - allowed}
    )
