"""Two strategies for answering a DataFrame of questions: routing and a fallback chain.

Both make a single pass over the questions. Each service is called only for the rows routed to it.
A failed call records its message in ``error``, and the question falls through to the next option.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    least,
    lit,
    struct,
    upper,
    when,
)

from fleetmeter.functions.records import CONTEXT_ROWS, to_json_lines
from fleetmeter.functions.text import (
    WHITE_SPACE,
    has_text,
    non_empty,
    or_default,
    format_prompt_sections,
    strip,
    strip_code_fence,
)
from fleetmeter.operators.inference import Model, ask, paced, timed
from fleetmeter.operators.offline_models import replay_model
from fleetmeter.sources.schemas import TABLES, to_ddl

NO_SQL = "N/A"
NO_ANSWER = "no answer"

# Maximum number of characters of the service's result used as the answer if the summary is empty.
CONTEXT_AS_ANSWER_CHARS = 300

# Reply schema of a text-to-SQL service or a SQL runner; pass it to ``PythonModel`` as ``reply``.
SERVICE_REPLY_SCHEMA = "text string, sql string, columns array<string>, rows array<array<string>>, error string"

QUESTION_TABLES = ("vehicles", "trip_logs")

CLASSIFY_INSTRUCTION = (
    "Reply with one word. DATA: the fleet's vehicle and trip records can settle the question. "
    "GENERAL: it asks for background, an explanation or advice."
)
SUMMARY_INSTRUCTION = "Answer from the data alone, in the language of the question. Quote figures unchanged."
PLAIN_INSTRUCTION = (
    "You help the operators of an electric fleet. Use the question's language."
)
SQL_INSTRUCTION = (
    "Reply with nothing but one Spark SQL query that begins with SELECT. "
    "Efficiency means energy_kwh / distance_km. The tables are "
    + " and ".join(f"{table} ({to_ddl(TABLES[table])})" for table in QUESTION_TABLES)
)


def recorded_query_service(request: Column) -> Column:
    """Replay the text-to-SQL service results recorded in each question's row."""
    fields = ("text", "sql", "columns", "rows", "error")
    return struct(*(col(f"service_{field}").alias(field) for field in fields))


def recorded_sql_runner(request: Column) -> Column:
    """Replay the pre-rendered SQL result recorded in each question's row."""
    empty_reply = from_json(lit("{}"), SERVICE_REPLY_SCHEMA)
    return empty_reply.withField("text", col("sql_output"))


class AssistantServices(NamedTuple):
    """The external services the assistant calls. By default each replays its recorded replies.

    ``query_service`` translates a question to SQL and runs it, and may be None if there is no such
    service. ``sql_runner`` receives SQL as its prompt and returns either ``columns`` and ``rows``,
    of which the first ten are shown, or a ``text`` that is shown verbatim.
    """

    classifier: Model = replay_model("classifier_reply")
    query_service: Model | None = recorded_query_service
    sql_writer: Model = replay_model("sql_reply")
    sql_runner: Model = recorded_sql_runner
    summarizer: Model = replay_model("summary_reply")
    plain_model: Model = replay_model("plain_reply")


def is_data_route(label: Column) -> Column:
    """Check whether a classifier label contains DATA, case-insensitively. Never null."""
    return or_default(label).rlike("(?i)data")


def is_select(sql: Column) -> Column:
    """Check whether text starts with SELECT, ignoring case. A reply filter, not a security check."""
    return sql.rlike(r"(?iu)\Aselect")


def summarize(model: Model, context: Column, only_if: Column) -> Column:
    """Ask the model to answer each row's ``question`` from its context."""
    prompt = format_prompt_sections(Question=col("question"), Data=context)
    return ask(model, prompt, system=SUMMARY_INSTRUCTION, only_if=only_if)


def classify(
    questions: DataFrame,
    services: AssistantServices = AssistantServices(),
    traced: bool = False,
) -> DataFrame:
    """Add the normalized classifier label as ``route``, plus ``route_error`` and ``data_route``."""
    reply = ask(
        services.classifier, col("question"), system=CLASSIFY_INSTRUCTION, max_tokens=10
    )
    route = upper(strip(or_default(col("_label.text"))))
    data_route = is_data_route(route) & lit(services.query_service is not None)
    new_columns = {
        "route": route,
        "route_error": col("_label.error"),
        "data_route": data_route,
    }
    if traced:
        new_columns["classify_step"] = struct(
            "_label.started_at", "_label.ended_at", "_label.error"
        )
    return questions.withColumn("_label", reply).withColumns(new_columns).drop("_label")


def write_sql(
    questions: DataFrame,
    model: Model,
    only_if: Column | None = None,
    blanks: str = WHITE_SPACE,
) -> DataFrame:
    """Add the generated SQL as ``sql_text`` (code fence stripped), ``accepted`` and ``sql_error``."""
    reply = ask(
        model, col("question"), system=SQL_INSTRUCTION, max_tokens=300, only_if=only_if
    )
    return (
        questions.withColumn("_written", reply)
        .withColumn("sql_text", strip_code_fence(col("_written.text"), blanks))
        .withColumn("accepted", is_select(col("sql_text")))
        .withColumn("sql_error", col("_written.error"))
        .drop("_written")
    )


def build_result_contexts(questions: DataFrame, limit: int = CONTEXT_ROWS) -> DataFrame:
    """Render the first ``limit`` recorded result rows as JSON lines, for questions that have any."""
    rows = col("service_rows")
    return questions.filter(array_size(rows) > 0).select(
        "question_id",
        least(array_size(rows), lit(limit)).alias("rows_used"),
        to_json_lines(col("service_columns"), rows, limit).alias("context"),
    )


def answer_by_route(
    questions: DataFrame,
    services: AssistantServices = AssistantServices(),
    traced: bool = False,
) -> DataFrame:
    """Classify each question, then answer it from fleet data or with the plain model.

    Adds ``route``, ``source``, ``context_kind``, ``answer``, ``sql_text`` and ``error``. The
    source is ``service`` if the query service returned text, rows or SQL to run, ``fallback`` if
    it returned none of these, and ``model`` for questions not routed to data. ``answered`` is false
    if the classifier or the answering model failed. If ``traced``, each step's timestamps and error
    are recorded in ``classify_step``, ``query_step`` and ``answer_step``.
    """
    _validate_sql_runner(
        services, live_sql=services.query_service not in (None, recorded_query_service)
    )
    if traced:
        services = AssistantServices(
            *(service and timed(service) for service in services)
        )
    sql = col("_service.sql")
    context_kind = col("context_kind")
    has_context = context_kind.isNotNull()
    first_available_kind = (
        when(has_text(col("_service.text")), "text")
        .when(array_size("_service.rows") > 0, "rows")
        .when(has_text(sql), "sql")
    )
    context = coalesce(
        _reply_context("_service"), col("_run.error"), _reply_context("_run")
    )
    replies_df = (
        paced(questions, ["question_id"], services)
        .transform(classify, services, traced)
        .withColumn(
            "_service", _call_query_service(services, only_if=col("data_route"))
        )
        .withColumn("context_kind", first_available_kind)
        .withColumn(
            "_run", ask(services.sql_runner, sql, only_if=context_kind == "sql")
        )
        .withColumn(
            "_summary", summarize(services.summarizer, context, only_if=has_context)
        )
        .withColumn("_plain", _call_plain_model(services, only_if=~has_context))
    )
    source = (
        when(has_context, "service")
        .when(col("data_route"), "fallback")
        .otherwise("model")
    )
    error_columns = (
        "_summary.error",
        "_plain.error",
        "_run.error",
        "_service.error",
        "route_error",
    )
    return replies_df.select(
        *questions.columns,
        "route",
        source.alias("source"),
        "context_kind",
        coalesce("_summary.text", "_plain.text").alias("answer"),
        or_default(when(has_context, sql), NO_SQL).alias("sql_text"),
        coalesce(*error_columns).alias("error"),
        coalesce("_summary.error", "_plain.error", "route_error")
        .isNull()
        .alias("answered"),
        *(_trace_step_columns() if traced else ()),
    )


def answer_by_fallback(
    questions: DataFrame, services: AssistantServices = AssistantServices()
) -> DataFrame:
    """Answer without classifying: try the query service, then generated SQL, then the plain model.

    Adds ``source`` (``service``, ``direct_sql`` or ``model``), ``answer``, ``sql_text``, ``error``
    and ``answered``, which is false if the answering model failed. If the summary is empty, the
    query result is used as the answer.
    """
    _validate_sql_runner(
        services, live_sql=services.sql_writer is not AssistantServices().sql_writer
    )
    use_service = col("_by_service")
    use_sql = has_text(col("_result"))
    has_result = has_text(col("_service.text")) | (array_size("_service.rows") > 0)
    service_succeeded = coalesce(
        has_result & ~has_text(col("_service.error")), lit(False)
    )
    context = when(use_service, _reply_context("_service")).otherwise(col("_result"))
    replies_df = (
        paced(questions, ["question_id"], services)
        .withColumn("_service", _call_query_service(services))
        .withColumn("_by_service", service_succeeded)
        .transform(write_sql, services.sql_writer, only_if=~use_service)
        .withColumn(
            "_run", ask(services.sql_runner, col("sql_text"), only_if=col("accepted"))
        )
        .withColumn("_result", _reply_context("_run"))
        .withColumn(
            "_summary", summarize(services.summarizer, context, use_service | use_sql)
        )
        .withColumn(
            "_plain", _call_plain_model(services, only_if=~use_service & ~use_sql)
        )
    )

    def choose_by_source(service, direct_sql, model) -> Column:
        return when(use_service, service).when(use_sql, direct_sql).otherwise(model)

    reply = non_empty(coalesce("_summary.text", "_plain.text"))
    default_answer = choose_by_source(
        context.substr(1, CONTEXT_AS_ANSWER_CHARS), col("_result"), NO_ANSWER
    )
    error_columns = (
        "_summary.error",
        "_plain.error",
        "_run.error",
        "sql_error",
        "_service.error",
    )
    return replies_df.select(
        *questions.columns,
        choose_by_source("service", "direct_sql", "model").alias("source"),
        coalesce(reply, default_answer).alias("answer"),
        choose_by_source(col("_service.sql"), col("sql_text"), None).alias("sql_text"),
        coalesce(*error_columns).alias("error"),
        coalesce("_summary.error", "_plain.error").isNull().alias("answered"),
    )


def _call_query_service(
    services: AssistantServices, only_if: Column | None = None
) -> Column:
    if services.query_service is None:
        return lit(None).cast(
            f"struct<{SERVICE_REPLY_SCHEMA}, started_at timestamp, ended_at timestamp>"
        )
    return ask(services.query_service, col("question"), only_if=only_if)


def _call_plain_model(services: AssistantServices, only_if: Column) -> Column:
    return ask(
        services.plain_model, col("question"), system=PLAIN_INSTRUCTION, only_if=only_if
    )


def _reply_context(reply_col: str) -> Column:
    rendered = to_json_lines(col(f"{reply_col}.columns"), col(f"{reply_col}.rows"))
    has_rows = array_size(f"{reply_col}.rows") > 0
    return coalesce(non_empty(col(f"{reply_col}.text")), when(has_rows, rendered))


def _trace_step_columns() -> list[Column]:
    def build_step(*reply_cols: str) -> Column:
        fields = ("started_at", "ended_at", "error")
        return struct(
            *(
                coalesce(*(f"{c}.{name}" for c in reply_cols)).alias(name)
                for name in fields
            )
        )

    return [
        col("classify_step"),
        build_step("_service", "_run").alias("query_step"),
        build_step("_summary", "_plain").alias("answer_step"),
    ]


def _validate_sql_runner(services: AssistantServices, live_sql: bool) -> None:
    if live_sql and services.sql_runner is recorded_sql_runner:
        raise ValueError(
            "live SQL needs a live sql_runner: the recorded results are of other SQL"
        )
