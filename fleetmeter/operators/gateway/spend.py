"""Gateway spend by team: chargeback, budget alerts and forecasts.

Requests are deduplicated. Integer token counts are summed before pricing, so totals are exact.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    explode,
    greatest,
    lit,
    min_by,
    month,
    to_date,
    unix_date,
    when,
    year,
)

from fleetmeter.functions.numbers import USD_PER_TOKEN, token_cost
from fleetmeter.functions.times import from_epoch_ms
from fleetmeter.sources.workspace import materialize

# Dimension name -> SQL expression for a request's value in that dimension.
DIMENSIONS = {
    "team": "custom_tags['team']",
    "project": "custom_tags['project']",
    "workspace": "workspace",
    "sku": "sku",
}


def allocate_spend(
    payload: DataFrame,
    dimensions: Mapping[str, str] = DIMENSIONS,
    usd_per_token: Decimal = USD_PER_TOKEN,
) -> DataFrame:
    """Return spend per dimension member (null means unallocated), plus one ``total`` row."""
    dimension_columns = (
        F.expr(expr).cast("string").alias(name) for name, expr in dimensions.items()
    )
    requests = payload.select(
        "request_id", "total_tokens", *dimension_columns
    ).distinct()
    pre_aggregated = requests.groupBy(*dimensions).agg(
        count("*").alias("requests"), F.sum("total_tokens").alias("total_tokens")
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("requests", "total_tokens")
    ]
    by_member = (
        pre_aggregated.unpivot(
            ["requests", "total_tokens"], list(dimensions), "dimension", "member"
        )
        .groupBy("dimension", "member")
        .agg(*sums)
    )
    total = pre_aggregated.agg(lit("total").alias("dimension"), *sums)
    allocation = by_member.unionByName(total, allowMissingColumns=True)
    return allocation.withColumn(
        "cost_usd", token_cost(col("total_tokens"), usd_per_token)
    )


def daily_tokens_by_team(payload: DataFrame) -> DataFrame:
    """Sum ``tokens`` per ``team`` tag and UTC ``date``, dropping requests where either is null."""
    return (
        payload.select(
            "request_id",
            F.expr(DIMENSIONS["team"]).alias("team"),
            to_date(from_epoch_ms(col("timestamp_ms"))).alias("date"),
            coalesce("total_tokens", lit(0)).alias("tokens"),
        )
        .filter("team IS NOT NULL AND date IS NOT NULL")
        .distinct()
        .groupBy("team", "date")
        .agg(F.sum("tokens").alias("tokens"))
    )


def find_budget_alerts(
    daily_tokens: DataFrame,
    thresholds: Sequence[int] = (80, 100),
    budgets: DataFrame | None = None,
    usd_per_token: Decimal = USD_PER_TOKEN,
) -> DataFrame:
    """Find the first date on which a team's month-to-date spend reaches each percentage of budget.

    ``daily_tokens`` comes from ``daily_tokens_by_team``. ``budgets`` has ``team``, ``month``
    (``yyyy-MM``) and ``budget_usd``; if omitted, the budget is the team's previous month's spend.
    """
    price = lit(usd_per_token)
    month_index = year("date") * 12 + month("date")
    month_to_date_window = Window.partitionBy("team", "month").orderBy("date")
    previous_month_window = (
        Window.partitionBy("team").orderBy(month_index).rangeBetween(-1, -1)
    )

    daily_tokens = daily_tokens.withColumn("month", date_format("date", "yyyy-MM"))
    if budgets is None:
        daily_tokens = daily_tokens.withColumn(
            "budget_usd", F.sum("tokens").over(previous_month_window) * price
        )
    else:
        daily_tokens = daily_tokens.join(budgets, ["team", "month"])
    return (
        daily_tokens.withColumn(
            "spent_usd", F.sum("tokens").over(month_to_date_window) * price
        )
        .withColumn("threshold_pct", explode(lit(list(thresholds))))
        .filter("budget_usd > 0 AND spent_usd * 100 >= budget_usd * threshold_pct")
        .groupBy("team", "month", "threshold_pct")
        .agg(
            F.min("date").alias("alert_date"),
            min_by("spent_usd", "date").cast("double").alias("spent_usd"),
            F.min("budget_usd").cast("double").alias("budget_usd"),
        )
    )


def forecast_spend(
    daily_tokens: DataFrame, horizon: int = 30, usd_per_token: Decimal = USD_PER_TOKEN
) -> DataFrame:
    """Fit a least-squares line to each team's daily spend and sum it over the next ``horizon`` days.

    All teams are fitted over the full date range of ``daily_tokens``. Days without spend contribute
    nothing to the regression sums, so missing dates do not need to be zero-filled.
    """
    epoch_day = unix_date("date")
    sums = daily_tokens.groupBy("team").agg(
        F.sum("tokens").alias("tokens"),
        F.sum(col("tokens").cast("decimal(20,0)") * epoch_day).alias("day_weighted"),
        F.min(epoch_day).alias("first"),
        F.max(epoch_day).alias("last"),
    )
    team_stats = materialize(sums)
    period = team_stats.agg(
        F.expr("struct(min(first) AS first, max(last) AS last)")
    ).scalar()

    tokens = col("tokens")
    first_day = col("period.first")
    last_day = col("period.last")
    n = (last_day - first_day + 1).cast("double")
    co_moment = (
        2 * col("day_weighted") - tokens.cast("decimal(20,0)") * (first_day + last_day)
    ) / 2
    slope = when(n > 1, co_moment / (n * (n * n - 1) / 12)).otherwise(0.0)
    forecast_tokens = horizon * (tokens / n + slope * (n + horizon) / 2)
    return team_stats.withColumn("period", period).select(
        "team",
        token_cost(tokens, usd_per_token).alias("spent_usd"),
        token_cost(slope, usd_per_token).alias("trend_usd_per_day"),
        token_cost(greatest(forecast_tokens, lit(0.0)), usd_per_token).alias(
            f"next_{horizon}_days_usd"
        ),
    )
