"""Tests for answer evaluation and the route classifier. All questions and answers are synthetic."""

import json
from datetime import datetime

import pytest

from fleetmeter.crosscheck import get_crosscheck_sql
from fleetmeter.operators.assistant import evaluation
from fleetmeter.operators.assistant.evaluation import Scorer
from fleetmeter.plans.assistant import evaluation as jobs
from fleetmeter.sources.tables import load_records
from fleetmeter.streaming.traces import trace_scoring_stream
from tests.support import (
    assert_same_rows,
    write_raw_file,
    collect_rows,
    collect_sql_rows,
    table,
)

BREVITY_SCORER = Scorer("brief", ("One sentence.", "No lists."))


@pytest.mark.parametrize(
    "judge",
    [
        evaluation.rule_judge,
        evaluation.make_model_judge(evaluation.offline_judge_model),
    ],
)
def test_judge_applies_rule_based_scorers(spark, judge):
    passing_scorers = {
        ("🚗🔋?", "[source: x] 🚗🔋?"): {"relevance", "safety", "transparency"},
        ("x" * 50_000 + "end", "the end @"): {"relevance"},
        ("ab", "ab [Source: x]"): {"safety"},
        ("ABC", "abc"): {"safety"},
        (None, "fine"): {"safety"},
        ("abc", ""): set(),
        ("abc", None): set(),
    }
    answers_df = load_records(
        spark, passing_scorers, {"question": "string", "answer": "string"}
    )
    verdicts = judge(
        evaluation.build_eval_cases(answers_df, [*evaluation.SCORERS, BREVITY_SCORER])
    ).collect()
    assert len(verdicts) == 4 * len(passing_scorers)
    for verdict in verdicts:
        expected = verdict.scorer in passing_scorers[verdict.question, verdict.answer]
        assert verdict.passed is (None if verdict.scorer == "brief" else expected)
        assert verdict.rationale


def test_offline_judge_matches_rules_on_sample_traces(spark, medium_dir):
    verdicts_df = jobs.model_judged_evaluation(spark, medium_dir).drop("rationale")
    assert collect_rows(verdicts_df) == collect_sql_rows(
        get_crosscheck_sql(trace_scoring_stream), medium_dir
    )


def test_language_gaps_detect_lower_pass_rate(spark):
    verdicts = [("EV-Arokoの電費は？", n < 30) for n in range(100)]
    verdicts += [("How far is it?", n < 70) for n in range(100)]
    verdicts_df = load_records(
        spark, verdicts, {"question": "string", "passed": "boolean"}
    )
    gaps_df = evaluation.compute_language_gaps(
        verdicts_df.selectExpr("*", "'relevance' AS scorer")
    )
    z_score = 0.4 / (0.5 * 0.5 * (1 / 100 + 1 / 100)) ** 0.5
    expected = [("english", 0.4, z_score), ("japanese", -0.4, -z_score)]
    assert_same_rows(collect_rows(gaps_df, "language", "gap", "z_score"), expected)


def test_figures_are_grounded_only_by_model_context(spark):
    question = {
        "question": "top 3",
        "service_text": "4",
        "service_rows": [None, ["5.0", None], *[["6"]] * 8, ["11"]],
        "summary_reply": "3, 3, 5, 5.0, 6, 11 and 34",
    }
    questions_df = table(
        spark, "agent_questions", [question, {"summary_reply": "none"}, {}]
    )
    assert collect_rows(evaluation.count_ungrounded_figures(questions_df)) == [
        (1, 6, 3, False),
        (2, 0, 0, True),
    ]


def test_route_classifier_halves_majority_baseline_error(spark, medium_dir):
    labels = "SELECT question_id, route_label FROM agent_questions WHERE asked_at >= '2026-02-01'"
    labels = dict(collect_sql_rows(labels, medium_dir))
    predictions = jobs.question_route_classifier(spark, medium_dir).collect()
    assert sorted(row.question_id for row in predictions) == sorted(labels)
    assert all(
        (row.predicted_route == "DATA") == (row.p_data >= 0.5) for row in predictions
    )

    labeled = [
        (labels[r.question_id], r.predicted_route)
        for r in predictions
        if labels[r.question_id]
    ]
    baseline_errors = min(
        sum(label != route for label, _ in labeled) for route in ("DATA", "GENERAL")
    )
    assert (
        sum(label != predicted for label, predicted in labeled) <= baseline_errors / 2
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [("a b", "DATA")],
        [("", "DATA"), ("", "GENERAL")],
        [("sum", "DATA"), ("why", "GENERAL")],
    ],
)
def test_route_predictions_depend_only_on_text_with_minimal_training_data(
    spark, data, history
):
    holdout_fields = {"asked_at": datetime(2026, 2, 1)}
    holdout = [("sum", "GENERAL"), ("sum", None), ("", "DATA")]
    questions = [
        {"question": text, "route_label": label} | holdout_fields
        for text, label in holdout
    ]
    questions += [{"question": text, "route_label": label} for text, label in history]
    write_raw_file(data, "agent_questions", questions)
    first, second, blank = collect_rows(jobs.question_route_classifier(spark, data))
    assert first[1:] == second[1:] and first[1] == "DATA" and 0 <= blank[2] <= 1
