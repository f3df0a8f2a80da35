"""Batch question-answering jobs, plus standalone jobs for the individual pipeline steps.

Answers are persisted by question ID. A rerun with the same ``work_dir`` processes only unanswered
questions, including those whose model call failed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.text import SEPARATORS, WHITE_SPACE
from fleetmeter.operators.assistant import answering, generated_sql
from fleetmeter.operators.assistant.answering import AssistantServices
from fleetmeter.operators.inference import Model, paced
from fleetmeter.plans.resumable import compute_once
from fleetmeter.sources.stored import StoredTable
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.workspace import resolve_work_dir

_QUESTION_KEY = ["question_id"]


def answer_incrementally(
    questions: DataFrame,
    work_dir: str,
    name: str,
    answer: Callable[[DataFrame], DataFrame],
    finished: str = "answered",
) -> DataFrame:
    """Answer the questions not yet answered in table ``name`` and return the full table.

    The table stores the question, user and session columns, plus every column ``answer`` adds.
    """
    question_columns = [*_QUESTION_KEY, "user_id", "session_id", "question"]
    extra_columns = [
        column for column in questions.columns if column not in question_columns
    ]
    return compute_once(
        questions,
        _QUESTION_KEY,
        lambda pending_df: answer(pending_df).drop(*extra_columns),
        work_dir,
        name,
        finished,
    )


def agent_answer_batch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: AssistantServices = AssistantServices(),
) -> DataFrame:
    """Classify each question, answer it from fleet data or the fallback model, and audit it.

    Writes one ``agent_audit`` record per question, with its user, session, route, source and SQL.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    answers = update_routed_answers(
        _read_questions(spark, data_dir), output_dir, services
    )

    audit_records = answers.select(
        *_QUESTION_KEY, "user_id", "session_id", "route", "source", "sql_text"
    )
    audit_table = StoredTable(
        spark, output_dir, "agent_audit", dict(audit_records.dtypes)
    )
    audit_table.append(audit_table.missing(audit_records, _QUESTION_KEY))
    return answers.select(
        *_QUESTION_KEY, "route", "source", "context_kind", "answer", "sql_text"
    )


def update_routed_answers(
    questions: DataFrame, work_dir: str, services: AssistantServices
) -> DataFrame:
    """Answer pending questions with the routing assistant and return all stored answers."""
    answer_fn = partial(answering.answer_by_route, services=services)
    return answer_incrementally(questions, work_dir, "agent_answers", answer_fn)


def app_answer_batch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: AssistantServices = AssistantServices(),
) -> DataFrame:
    """Answer chat questions by trying the query service, generated SQL, then the fallback model."""
    answer_fn = partial(answering.answer_by_fallback, services=services)
    output_dir = resolve_work_dir(spark, work_dir)
    answers = answer_incrementally(
        _read_questions(spark, data_dir), output_dir, "chat_answers", answer_fn
    )
    return answers.select(*_QUESTION_KEY, "source", "answer", "sql_text")


def text_to_sql_answers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sql_writer: Model = AssistantServices().sql_writer,
    summarizer: Model = generated_sql.first_row_model,
    timeout_seconds: float = generated_sql.TIMEOUT_SECONDS,
) -> DataFrame:
    """Generate SQL for each question, run it on the fleet tables and summarize the results.

    ``status`` is ``answered``, ``no_rows``, ``refused`` or ``failed``; ``error`` gives the reason.
    Queries are cancelled after ``timeout_seconds``, and completed queries are never rerun.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    questions = _read_questions(spark, data_dir)

    def generate_sql(pending_df: DataFrame) -> DataFrame:
        return answering.write_sql(
            paced(pending_df, _QUESTION_KEY, [sql_writer]), sql_writer
        )

    queries = answer_incrementally(
        questions, output_dir, "written_sql", generate_sql, "sql_error IS NULL"
    )
    tables = answering.QUESTION_TABLES
    sandbox = generated_sql.SqlSandbox(
        spark, data_dir, tables, output_dir, timeout_seconds
    )
    answer_fn = partial(generated_sql.answer, sandbox=sandbox, summarizer=summarizer)
    answers = compute_once(
        queries.drop("is_final"),
        _QUESTION_KEY,
        answer_fn,
        output_dir,
        "sql_answers",
        "answered",
    )
    return answers.select(
        *_QUESTION_KEY, "status", "sql_text", "context", "answer", "error"
    )


def question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each question's recorded label and flag whether it takes the data route."""
    return answering.classify(_read_questions(spark, data_dir)).select(
        *_QUESTION_KEY, "route", "data_route"
    )


def screen_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code fences from the recorded generated SQL and flag whether it starts with SELECT."""
    questions = _read_questions(spark, data_dir)
    trim_chars = WHITE_SPACE + SEPARATORS
    queries = answering.write_sql(
        questions, AssistantServices().sql_writer, blanks=trim_chars
    )
    return queries.select(*_QUESTION_KEY, "sql_text", "accepted")


def result_context_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's first ten result rows as JSON lines for the summarizer."""
    return answering.build_result_contexts(_read_questions(spark, data_dir))


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_questions")
