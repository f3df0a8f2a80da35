"""Verdicts and coverage metrics from the call log of the model that judges traced answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from fleetmeter.functions.text import has_text
from fleetmeter.operators.assistant.evaluation import parse_verdict

_CASE_KEY = ["span_id", "scorer"]
_CALL_COUNT_COLUMNS = ["calls", "failed_calls", "unreadable_calls"]


def resolve_verdicts(calls: DataFrame) -> DataFrame:
    """Return one row per span and scorer, with the verdict of the first attempt that gave one.

    Replies from failed calls are ignored, and duplicate calls are counted once. A verdict is
    ``disputed`` if a later attempt contradicts it.
    """
    failed = has_text(col("error"))
    verdict = when(~failed, parse_verdict(col("reply")))
    parsed_df = calls.select(
        *_CASE_KEY, "attempt", failed.alias("failed"), verdict.alias("verdict")
    )
    parsed_df = parsed_df.select(
        *_CASE_KEY, "attempt", "failed", "verdict.*"
    ).distinct()

    has_verdict = isnotnull("passed")
    resolved_df = parsed_df.groupBy(*_CASE_KEY).agg(
        F.min(when(has_verdict, struct("attempt", "passed", "rationale"))).alias(
            "first"
        ),
        (bool_or("passed") != bool_and("passed")).alias("disputed"),
        count("*").alias("calls"),
        count_if("failed").alias("failed_calls"),
        count_if(~has_verdict & ~col("failed")).alias("unreadable_calls"),
    )
    return resolved_df.select(*_CASE_KEY, "first.*", "disputed", *_CALL_COUNT_COLUMNS)


def reconcile_case_verdicts(cases: DataFrame, calls: DataFrame) -> DataFrame:
    """Full outer join the expected ``(span_id, scorer, run_date)`` cases with resolved verdicts.

    ``status`` is ``judged``, ``unjudged`` if no call gave a verdict, ``not_asked`` if there was no
    call, or ``stray`` for calls that match no expected case.
    """
    expected_df = cases.select(
        *_CASE_KEY, "run_date", lit(True).alias("due")
    ).distinct()
    status = (
        when(isnull("due"), "stray")
        .when(isnull("calls"), "not_asked")
        .when(isnull("passed"), "unjudged")
        .otherwise("judged")
    )
    joined_df = (
        expected_df.join(resolve_verdicts(calls), _CASE_KEY, "full")
        .withColumn("status", status)
        .drop("due")
    )
    return joined_df.fillna(dict.fromkeys(_CALL_COUNT_COLUMNS, 0) | {"disputed": False})


def compute_daily_coverage(verdicts: DataFrame) -> DataFrame:
    """Aggregate ``reconcile_case_verdicts`` output per day and scorer, excluding ``stray`` rows.

    ``pass_rate`` covers judged answers only, so an outage lowers ``coverage`` and not the rate.
    """
    answer_count = count("*")
    judged_count = count("passed")
    pass_count = count_if("passed")
    grouped = verdicts.filter("status != 'stray'").groupBy("run_date", "scorer")
    return grouped.agg(
        answer_count.alias("answers"),
        judged_count.alias("judged"),
        (judged_count / answer_count).alias("coverage"),
        pass_count.alias("passed"),
        try_divide(pass_count, judged_count).alias("pass_rate"),
        count_if("disputed").alias("disputed"),
        *(F.sum(column).alias(column) for column in _CALL_COUNT_COLUMNS),
    )
