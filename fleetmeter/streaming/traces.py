"""Streaming jobs for monitoring the assistant in production."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from fleetmeter.operators.assistant import answering, evaluation, span_trees, traces
from fleetmeter.operators.assistant.answering import AssistantServices
from fleetmeter.operators.assistant.evaluation import SCORERS, Judge, Scorer
from fleetmeter.plans.assistant.answers import answer_incrementally
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import read_table, stream_table
from fleetmeter.sources.workspace import materialize, resolve_work_dir
from fleetmeter.streaming.runner import StreamRunner

_ASSESSMENT_KEY = ["span_id", "scorer"]
_ASSESSMENT_COLUMNS = {
    "span_id": "bigint",
    "scorer": "string",
    "trace_id": "bigint",
    "passed": "boolean",
    "rationale": "string",
    "started_ms": "bigint",
    "run_date": "date",
}
_PENDING_ASSESSMENT_COLUMNS = _ASSESSMENT_COLUMNS | dict.fromkeys(
    ["guidelines", "question", "answer"], "string"
)


def trace_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scorers: Sequence[Scorer] = SCORERS,
    judge: Judge = evaluation.rule_judge,
    sample_rate: float = 1.0,
    every: str | None = None,
) -> DataFrame:
    """Score the finished runs of sampled traces as they arrive, and append the assessments.

    Runs that are already scored are filtered out before calling the judge, which may be a paid
    model. Cases with no verdict are stored in ``unjudged_cases`` and retried each time the job
    starts. Their ``passed`` is null until a retry succeeds.
    """
    spans = traces.sample_traces(
        stream_table(spark, data_dir, "agent_spans"), sample_rate
    )
    output_dir = resolve_work_dir(spark, work_dir)
    assessments = StoredTable(
        spark, output_dir, "assessments", _ASSESSMENT_COLUMNS, "run_date", "started_ms"
    )
    retry_table = StoredTable(
        spark, output_dir, "unjudged_cases", _PENDING_ASSESSMENT_COLUMNS
    )

    def score_cases(cases: DataFrame) -> None:
        verdicts = materialize(judge(cases))
        assessments.append(verdicts.filter("passed IS NOT NULL"))
        if not (unscored_df := verdicts.filter("passed IS NULL")).isEmpty():
            retry_table.append(unscored_df)

    def score_new_runs(runs: DataFrame, _: int) -> None:
        score_cases(
            assessments.missing(
                evaluation.build_eval_cases(runs.distinct(), scorers), _ASSESSMENT_KEY
            )
        )

    if retry_table.exists():
        score_cases(
            assessments.missing(
                retry_table.read().drop("passed", "rationale"),
                _ASSESSMENT_KEY,
                repeats=True,
            )
        )
    with StreamRunner(output_dir, every) as runner:
        runner.each_batch(
            assessments.name, traces.get_finished_runs(spans), score_new_runs
        )
    output_columns = [*_ASSESSMENT_KEY, "trace_id", "passed"]
    scored_df = assessments.read().select(*output_columns)
    if not retry_table.exists():
        return scored_df
    return scored_df.union(
        assessments.missing(retry_table.read(), _ASSESSMENT_KEY, repeats=True).select(
            *output_columns
        )
    )


def traced_assistant_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: AssistantServices = AssistantServices(),
    model_name: str = "recorded",
    scorers: Sequence[Scorer] = SCORERS,
    judge: Judge = evaluation.rule_judge,
) -> DataFrame:
    """Answer the questions with tracing, then audit, report on and score the stored traces.

    Spans are written to ``agent_spans.parquet``, so the work directory can be used as the data
    directory of any other trace job. Traces of questions with a failed model call are provisional:
    they stay in ``failed_spans``, unscored, until a later run answers those questions.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    span_schema = TABLES["agent_spans"]
    questions = read_table(spark, data_dir, "agent_questions")
    answer_fn = partial(answering.answer_by_route, services=services, traced=True)
    answers = answer_incrementally(questions, output_dir, "traced_answers", answer_fn)

    spans_table = StoredTable(spark, output_dir, "agent_spans.parquet", span_schema)
    spans_table.append(
        spans_table.missing(
            traces.build_spans(answers.filter("answered"), model_name), ["span_id"]
        )
    )
    failed_spans = traces.build_spans(answers.filter("NOT answered"), model_name)
    spans = spans_table.read().unionByName(
        overwrite_table(failed_spans, output_dir, "failed_spans")
    )

    audit_df = overwrite_table(
        traces.build_audit_records(spans), output_dir, "trace_audit"
    )
    overwrite_table(traces.build_daily_report(spans), output_dir, "daily_report")
    scores = trace_scoring_stream(
        spark, output_dir, output_dir, scorers, judge
    ).groupBy("trace_id")
    scores = scores.pivot("scorer", [scorer.name for scorer in scorers]).agg(
        F.max("passed")
    )
    paths = span_trees.resolve_span_paths(spans).filter(
        "depth > 0 AND path != 'agent/classify'"
    )
    paths = paths.groupBy("trace_id").agg(max_by("path", "depth").alias("answer_path"))
    audit_records = audit_df.select(
        "trace_id", "user_id", "session_id", "route", "source", "sql_text", "span_count"
    )
    joined_df = audit_records.join(paths, "trace_id").join(scores, "trace_id", "left")
    return joined_df.withColumnRenamed("trace_id", "question_id")
