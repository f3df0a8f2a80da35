"""Audit records, reports and samples from the spans of traced assistant runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    lit,
    map_from_arrays,
    max_by,
    struct,
    to_date,
    upper,
    when,
    xxhash64,
)

from fleetmeter.functions.draws import is_sampled
from fleetmeter.functions.text import or_default, strip
from fleetmeter.functions.times import micros_between
from fleetmeter.operators.assistant.answering import NO_SQL, QUESTION_TABLES
from fleetmeter.operators.ranking import last_non_null

_MICROS_PER_SECOND = 1_000_000


def build_spans(answers: DataFrame, model_name: str) -> DataFrame:
    """Build spans for answers traced by ``answer_by_route``, using the question id as trace id.

    The query service's span lasts until its result has been turned into an answer.
    """
    classify_step, query_step, answer_step = map(
        col, ("classify_step", "query_step", "answer_step")
    )
    was_queried = col("source") != "model"
    is_from_service = col("source") == "service"
    question = col("question")
    answer = col("answer")
    model = lit(model_name)

    def make_span_id(step: str) -> Column:
        return xxhash64("question_id", lit(step))

    def make_span(
        step, parent_id, name, span_type, timing: Column, output: Column, **metadata
    ) -> Column:
        return struct(
            make_span_id(step).alias("span_id"),
            col("question_id").alias("trace_id"),
            lit(parent_id).cast("bigint").alias("parent_span_id"),
            lit(name).alias("span_name"),
            lit(span_type).alias("span_type"),
            *(timing[field].alias(field) for field in ("started_at", "ended_at")),
            when(timing["error"].isNull(), "OK")
            .otherwise("ERROR")
            .alias("span_status"),
            question.alias("input_text"),
            output.alias("output_text"),
            map_from_arrays(lit(list(metadata)), array(*metadata.values())).alias(
                "metadata"
            ),
        )

    root_timing = answer_step.withField("started_at", classify_step["started_at"])
    root_timing = root_timing.withField(
        "error", coalesce(answer_step["error"], classify_step["error"])
    )
    response_seconds = (
        micros_between(classify_step["started_at"], answer_step["ended_at"])
        / _MICROS_PER_SECOND
    )
    root_metadata = {
        "user": "user_id",
        "session": "session_id",
        "route": "route",
        "source": "source",
    }
    root_metadata["response_sec"] = format_string("%.2f", response_seconds)
    root_metadata["source_tables"] = lit(",".join(QUESTION_TABLES))
    root_id = make_span_id("agent")
    query_timing = query_step.withField("ended_at", answer_step["ended_at"])
    answer_parent_id = when(was_queried, make_span_id("query")).otherwise(root_id)
    answer_span_name = when(is_from_service, "summarize").otherwise("plain_answer")
    spans = array(
        make_span(
            "agent", None, "agent", "CHAIN", root_timing, answer, **root_metadata
        ),
        make_span(
            "classify",
            root_id,
            "classify",
            "LLM",
            classify_step,
            col("route"),
            model=model,
        ),
        when(
            was_queried,
            make_span(
                "query",
                root_id,
                "query_service",
                "TOOL",
                query_timing,
                answer,
                sql="sql_text",
            ),
        ),
        make_span(
            "answer",
            answer_parent_id,
            answer_span_name,
            "LLM",
            answer_step,
            answer,
            model=model,
        ),
    )
    return answers.select(inline(array_compact(spans)))


def sample_traces(spans: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Return the spans of about ``rate`` of the traces, sampled deterministically by trace id."""
    return spans.filter(is_sampled(col("trace_id"), rate, seed))


def get_finished_runs(spans: DataFrame) -> DataFrame:
    """Return the ``question`` and ``answer`` of each finished root span, including duplicates."""
    return spans.filter("parent_span_id IS NULL AND ended_at IS NOT NULL").selectExpr(
        "span_id",
        "trace_id",
        "to_date(started_at) AS run_date",
        "unix_millis(started_at) AS started_ms",
        "input_text AS question",
        "output_text AS answer",
    )


def build_audit_records(spans: DataFrame) -> DataFrame:
    """Build one record per trace with its user, route, source, duration, SQL, model and tables.

    Each field comes from the latest span that has a value for it.
    """
    sort_key = struct("started_at", "span_id")

    def get_latest_metadata(key: str) -> Column:
        return last_non_null(col("metadata")[key], sort_key)

    raw_route = max_by("output_text", when(col("span_name") == "classify", sort_key))
    response_micros = max_by(
        _duration_micros(), when(col("parent_span_id").isNull(), sort_key)
    )
    records_df = spans.groupBy("trace_id").agg(
        get_latest_metadata("user").alias("user_id"),
        get_latest_metadata("session").alias("session_id"),
        upper(strip(raw_route)).alias("route"),
        get_latest_metadata("source").alias("source"),
        F.round(response_micros / _MICROS_PER_SECOND, 2).alias("response_sec"),
        or_default(get_latest_metadata("sql"), NO_SQL).alias("sql_text"),
        get_latest_metadata("model").alias("model"),
        get_latest_metadata("source_tables").alias("source_tables"),
    )
    # Aggregate separately so that only the ids go through the distinct count's extra shuffle.
    span_counts_df = spans.groupBy("trace_id").agg(
        count_distinct("span_id").alias("span_count")
    )
    return records_df.join(span_counts_df, "trace_id")


def build_daily_report(spans: DataFrame) -> DataFrame:
    """Aggregate runs, errors, distinct users and mean response time per UTC date and source."""
    runs_df = spans.filter("parent_span_id IS NULL").select(
        "span_id",
        to_date("started_at").alias("run_date"),
        col("metadata")["source"].alias("source"),
        col("metadata")["user"].alias("user_id"),
        (col("span_status") == "ERROR").alias("failed"),
        _duration_micros().alias("micros"),
    )
    return (
        runs_df.distinct()
        .groupBy("run_date", "source")
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("errors"),
            count_distinct("user_id").alias("users"),
            (avg("micros") / _MICROS_PER_SECOND).alias("avg_response_sec"),
        )
    )


def _duration_micros() -> Column:
    return micros_between(col("started_at"), col("ended_at"))
