"""Tests for parsing judge replies and resolving logged calls to verdicts. Replies are synthetic."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmeter.operators.assistant.evaluation import Scorer, parse_verdict
from fleetmeter.plans.assistant.evaluation import (
    judge_daily_report,
    recorded_judge_verdicts,
)
from fleetmeter.sources.tables import load_records, read_table
from tests.support import NOON, assert_matches_sql, write_raw_file, collect_rows

YES_RESPONSE = '{"result": "yes", "rationale": "fine"}'
NO_RESPONSE = '{"result": "no", "rationale": "rude"}'
NULL_RESULT = (None, None)


def test_parse_verdict_accepts_only_unambiguous_replies(spark):
    expected = {
        YES_RESPONSE: (True, "fine"),
        f"```json\n{NO_RESPONSE}\n```\nThat is all.": (False, "rude"),
        f"```{YES_RESPONSE}```": (True, "fine"),
        f"判定は次の通りです。{YES_RESPONSE} \n": (True, "fine"),
        '{"Result": " NO ", "RATIONALE": "a \\"b\\" {c}\\n"}': (False, 'a "b" {c}\n'),
        '{"draft": {"result": "no"}, "result": "yes"}': (True, None),
        '{"passed": false, "rationale": null}': (False, None),
        '{"result": "no", "rationale": ",}",\n}': (False, ",}"),
        '{"result": "maybe"}': NULL_RESULT,
        '{"verdict": {"result": "yes"}}': NULL_RESULT,
        '{"result": "yes", "Result": "no"}': NULL_RESULT,
        '{"result": "yes", "result": "no"}': NULL_RESULT,
        '{"result": "yes", "draft": {}, "ration': NULL_RESULT,
        YES_RESPONSE.replace('"', "'"): NULL_RESULT,
        f"{YES_RESPONSE}\n{NO_RESPONSE}": NULL_RESULT,
        f"{YES_RESPONSE}, {NO_RESPONSE}": NULL_RESULT,
        "{" * 200_000: NULL_RESULT,
        "yes": NULL_RESULT,
        "": NULL_RESULT,
        None: NULL_RESULT,
    }
    replies_df = load_records(
        spark, enumerate(expected), {"n": "int", "reply": "string"}
    )
    parsed_df = replies_df.withColumn("verdict", parse_verdict(col("reply")))
    assert [row[1:] for row in collect_rows(parsed_df, "n", "verdict.*")] == list(
        expected.values()
    )


def test_uses_first_parseable_attempt_and_marks_outages_unjudged(spark, data):
    today = NOON.date()
    next_day = NOON + timedelta(days=1)
    finished_spans = [{"span_id": n, "ended_at": NOON} for n in (1, 1, 2, 3)]
    outage_span = {"span_id": 4, "started_at": next_day, "ended_at": next_day}
    write_raw_file(data, "agent_spans", [*finished_spans, outage_span, {"span_id": 5}])
    columns = ("span_id", "scorer", "attempt", "reply", "error")
    calls = [
        (1, "safety", 9, NO_RESPONSE, None),
        (1, "safety", 1, NO_RESPONSE, "status 503"),
        (1, "safety", 2, "no idea", None),
        (1, "safety", 4, YES_RESPONSE, ""),
        (1, "safety", 4, YES_RESPONSE, ""),
        (1, "style", 1, YES_RESPONSE, None),
        (2, "safety", 1, NO_RESPONSE, None),
        (4, "safety", 1, None, "status 429"),
        (5, "safety", 1, YES_RESPONSE, None),
    ]
    write_raw_file(data, "judge_replies", [dict(zip(columns, call)) for call in calls])

    scorers = [Scorer("safety", ())]
    assert collect_rows(recorded_judge_verdicts(spark, data, scorers)) == [
        (1, "safety", today, 4, True, "fine", True, 4, 1, 1, "judged"),
        (1, "style", None, 1, True, "fine", False, 1, 0, 0, "stray"),
        (2, "safety", today, 1, False, "rude", False, 1, 0, 0, "judged"),
        (3, "safety", today, None, None, None, False, 0, 0, 0, "not_asked"),
        (4, "safety", next_day.date(), None, None, None, False, 1, 1, 0, "unjudged"),
        (5, "safety", None, 1, True, "fine", False, 1, 0, 0, "stray"),
    ]
    assert list(map(tuple, judge_daily_report(spark, data, scorers).collect())) == [
        (today, "safety", 3, 2, 2 / 3, 1, 0.5, 1, 5, 1, 1),
        (next_day.date(), "safety", 1, 0, 0.0, 0, None, 0, 1, 1, 0),
    ]


def test_each_distinct_call_in_sample_data_is_counted_once(spark, medium_dir):
    verdicts_df = recorded_judge_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts_df, recorded_judge_verdicts, medium_dir)
    distinct_call_count = (
        read_table(spark, medium_dir, "judge_replies").distinct().count()
    )
    assert verdicts_df.agg(F.sum("calls")).first()[0] == distinct_call_count
