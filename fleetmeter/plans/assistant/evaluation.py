"""Jobs that evaluate the assistant's answer quality and routing accuracy."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from fleetmeter.operators.assistant import (
    evaluation,
    judge_log,
    route_classifier,
    traces,
)
from fleetmeter.operators.assistant.answering import AssistantServices
from fleetmeter.operators.assistant.evaluation import SCORERS, Judge, Scorer
from fleetmeter.operators.inference import Model
from fleetmeter.plans.assistant.answers import update_routed_answers
from fleetmeter.plans.resumable import compute_once
from fleetmeter.sources.stored import overwrite_table
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.workspace import resolve_work_dir

log = logging.getLogger(__name__)


def agent_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: AssistantServices = AssistantServices(),
    scorers: Sequence[Scorer] = SCORERS,
    judge: Judge = evaluation.rule_judge,
    judge_name: str | None = None,
) -> DataFrame:
    """Answer every question once, store a verdict per question and scorer, and report pass rates.

    Rates are grouped by answer source: the query ``service`` or the fallback ``model``. Questions
    left unanswered or unjudged by an outage are excluded from the rates, counted as ``unjudged`` in
    the ``pass_rates`` table, and retried on the next run. A verdict is reused until the answer,
    guidelines or judge change; ``judge_name`` distinguishes judges of the same type.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    answers = update_routed_answers(
        read_table(spark, data_dir, "agent_questions"), output_dir, services
    )
    answers = answers.replace("fallback", "model", subset="source")
    answered = answers.filter("answered").select(
        "question_id", "source", "question", "answer"
    )
    cases = _build_eval_cases(
        answered, scorers, judge_name or getattr(judge, "__qualname__", "judge")
    )
    verdicts = _update_verdicts(
        cases, "question_id", judge, output_dir, "answer_verdicts"
    )
    unanswered_cases = evaluation.build_eval_cases(
        answers.filter("NOT answered").select("source"), scorers
    )
    pass_rates = evaluation.pass_rates(
        verdicts.unionByName(unanswered_cases, True), ["source"]
    )
    pass_rates = overwrite_table(pass_rates, output_dir, "pass_rates")
    if unjudged_count := pass_rates.agg(F.sum("unjudged")).first()[0]:
        log.warning(
            "%d verdicts are missing; the next start tries them again", unjudged_count
        )
    return pass_rates.drop("unjudged")


def model_judged_evaluation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model: Model = evaluation.offline_judge_model,
    scorers: Sequence[Scorer] = SCORERS,
    judge_name: str | None = None,
) -> DataFrame:
    """Grade each traced answer against each scorer's guidelines, using an LLM judge.

    Verdicts include a rationale. A rerun retries cases with no verdict and re-evaluates those whose
    guidelines or judge changed. ``judge_name`` distinguishes live models.
    """
    runs = traces.get_finished_runs(
        read_table(spark, data_dir, "agent_spans")
    ).distinct()
    judge = evaluation.make_model_judge(model)
    output_dir = resolve_work_dir(spark, work_dir)
    cases = _build_eval_cases(
        runs, scorers, judge_name or getattr(model, "__qualname__", "live model")
    )
    verdicts = _update_verdicts(cases, "span_id", judge, output_dir, "trace_verdicts")
    return verdicts.select("span_id", "scorer", "trace_id", "passed", "rationale")


def recorded_judge_verdicts(
    spark: SparkSession, data_dir: str, scorers: Sequence[Scorer] = SCORERS
) -> DataFrame:
    """Parse the judge's recorded raw replies into a verdict per traced answer and scorer.

    The first parseable reply is used. The output also includes answers with no parseable reply and
    calls that match no finished answer or known scorer; ``status`` distinguishes these cases.
    """
    runs = traces.get_finished_runs(read_table(spark, data_dir, "agent_spans"))
    judge_calls = read_table(spark, data_dir, "judge_replies")
    return judge_log.reconcile_case_verdicts(
        evaluation.build_eval_cases(runs, scorers), judge_calls
    )


def judge_daily_report(
    spark: SparkSession, data_dir: str, scorers: Sequence[Scorer] = SCORERS
) -> DataFrame:
    """Report recorded pass rates, judge coverage and call counts per day and scorer."""
    verdicts = recorded_judge_verdicts(spark, data_dir, scorers)
    return judge_log.compute_daily_coverage(verdicts).orderBy("run_date", "scorer")


def answer_figure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summaries with ungrounded numbers, which appear in neither the question nor the data."""
    return evaluation.count_ungrounded_figures(
        read_table(spark, data_dir, "agent_questions")
    )


def answer_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-based pass rates of traced answers across question languages."""
    runs = traces.get_finished_runs(
        read_table(spark, data_dir, "agent_spans")
    ).distinct()
    return evaluation.compute_language_gaps(
        evaluation.rule_judge(evaluation.build_eval_cases(runs))
    )


def question_route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the model's question routing and the human labels."""
    return evaluation.compute_route_agreement(
        read_table(spark, data_dir, "agent_questions")
    )


def question_route_classifier(
    spark: SparkSession, data_dir: str, since: date = date(2026, 2, 1)
) -> DataFrame:
    """Train a classifier on questions asked before ``since`` and predict routes for later ones."""
    questions = read_table(spark, data_dir, "agent_questions")
    is_train = col("asked_at") < since
    test_df = questions.filter(~is_train).select("question_id", "question")
    predictions = route_classifier.predict_routes(questions.filter(is_train), test_df)
    return predictions.select("question_id", "predicted_route", "p_data")


def _build_eval_cases(
    answers: DataFrame, scorers: Sequence[Scorer], judge_name: str
) -> DataFrame:
    """Build evaluation cases with the ``judge`` name and a ``digest`` of the verdict's inputs."""
    digest = xxhash64(lit(judge_name), "guidelines", "question", "answer")
    return evaluation.build_eval_cases(answers, scorers).withColumns(
        {"judge": lit(judge_name), "digest": digest}
    )


def _update_verdicts(
    cases: DataFrame, id_col: str, judge: Judge, work_dir: str, name: str
) -> DataFrame:
    def judge_cases(pending_df: DataFrame) -> DataFrame:
        return judge(pending_df).drop("guidelines", "question", "answer")

    key_columns = [id_col, "scorer", "digest"]
    stored_verdicts = compute_once(
        cases, key_columns, judge_cases, work_dir, name, finished="passed IS NOT NULL"
    )
    return stored_verdicts.join(cases, key_columns, "left_semi")
