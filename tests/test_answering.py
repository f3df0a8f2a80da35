"""Tests for the assistant with live services. All questions and replies are synthetic."""

import time

import pytest

from fleetmeter.operators.assistant import answering
from fleetmeter.operators.assistant.answering import AssistantServices
from fleetmeter.plans.assistant import answers
from fleetmeter.plans.assistant.traces import trace_audit_records
from fleetmeter.streaming.traces import traced_assistant_run
from tests.support import write_raw_file, collect_rows, table

QUESTIONS = [{"question": text} for text in ("text", "rows", "sql", "unknown", "chat")]


def test_data_route_is_skipped_without_query_service(spark):
    recorded_replies = {
        "classifier_reply": "DATA",
        "service_text": "42",
        "plain_reply": "",
    }
    questions = table(spark, "agent_questions", [recorded_replies])
    services = AssistantServices(query_service=None)
    routed_df = answering.answer_by_route(questions, services)
    assert collect_rows(routed_df, "source", "answer") == [("model", "")]
    fallback_df = answering.answer_by_fallback(questions, services)
    assert collect_rows(fallback_df, "source", "answer") == [("model", "no answer")]


def test_labels_containing_data_select_data_route(spark):
    labels = {
        "data": True,
        "NO DATA": True,
        "GENERAL": False,
        "ＤＡＴＡ": False,
        None: False,
    }
    questions = table(
        spark, "agent_questions", [{"classifier_reply": label} for label in labels]
    )
    assert (
        dict(
            collect_rows(
                answering.classify(questions), "classifier_reply", "data_route"
            )
        )
        == labels
    )


def test_sql_validation_checks_only_select_prefix(spark):
    replies = {
        "```\nselect 1\n```": True,
        "Selecting": True,
        "SELECT 1; DROP TABLE t": True,
    }
    replies |= dict.fromkeys(
        ["WITH t AS (SELECT 1)", "-- x\nSELECT 1", "```SELECT 1```"], False
    )
    questions = table(
        spark, "agent_questions", [{"sql_reply": reply} for reply in replies]
    )
    generated_df = answering.write_sql(questions, AssistantServices().sql_writer)
    assert dict(collect_rows(generated_df, "sql_reply", "accepted")) == replies


def test_sql_validation_strips_separator_characters(spark, data):
    write_raw_file(
        data, "agent_questions", [{"sql_reply": "\x1c ```\n\x1fselect 1\x1d```"}]
    )
    assert collect_rows(answers.screen_generated_sql(spark, data)) == [
        (1, "select 1", True)
    ]
