"""Tests for audit records, span trees and trace sampling."""

import math
import random
from datetime import timedelta

import pytest

from fleetmeter.operators.assistant import span_trees, traces
from fleetmeter.plans.assistant.traces import trace_sample
from tests.support import NOON, assert_same_rows, collect_rows, collect_sql_rows, table


def generate_edge_case_spans():
    """Yield random span forests with orphans, cycles and cross-trace links, plus one deep chain."""
    rng = random.Random(9)
    for span_id in range(600):
        first_span_id = span_id - span_id % 12
        parent_id = (
            None
            if rng.random() < 0.2
            else rng.randint(first_span_id - 1, first_span_id + 12)
        )
        yield span_id, span_id // 12, parent_id, rng.choice(
            ["agent", "retry", "a/b", ""]
        )
    for span_id in range(1000, 1300):
        yield span_id, -1, span_id - 1 if span_id > 1000 else None, str(span_id % 7)


def resolve_span_ancestry(span_id, spans):
    trace_id = spans[span_id][0]
    names = []
    current_id = span_id
    while (
        current_id in spans
        and spans[current_id][0] == trace_id
        and len(names) <= len(spans)
    ):
        _, parent_id, name = spans[current_id]
        names.insert(0, name)
        if parent_id is None:
            return span_id, trace_id, current_id, len(names) - 1, "/".join(names)
        current_id = parent_id
    return span_id, trace_id, None, None, None


@pytest.mark.parametrize("small_trace_spans", [1, 64, 10**9])
def test_span_paths_match_parent_traversal(spark, small_trace_spans):
    spans = {span_id: fields for span_id, *fields in generate_edge_case_spans()}
    columns = ("span_id", "trace_id", "parent_span_id", "span_name")
    records = [dict(zip(columns, span)) for span in generate_edge_case_spans()]
    paths_df = span_trees.resolve_span_paths(
        table(spark, "agent_spans", records * 2), small_trace_spans
    )
    assert_same_rows(
        collect_rows(paths_df),
        (resolve_span_ancestry(span_id, spans) for span_id in spans),
    )


def test_audit_fields_come_from_latest_span_that_sets_them(spark):
    def make_child_span(name, output_text, **metadata):
        return {
            "parent_span_id": 1,
            "span_name": name,
            "output_text": output_text,
            "metadata": metadata,
        }

    spans = [
        {
            "ended_at": NOON + timedelta(microseconds=1_005_000),
            "metadata": {"user": "u"},
        },
        make_child_span("classify", "general", model="old", sql="SELECT 1"),
        make_child_span("classify", "\N{IDEOGRAPHIC SPACE}data\n", model="new"),
        make_child_span("query_service", "ignored", model=None, sql="", User="other"),
        make_child_span("classify", "data") | {"trace_id": 2},
        make_child_span("classify", None) | {"trace_id": 2},
    ]
    assert collect_rows(
        traces.build_audit_records(table(spark, "agent_spans", spans))
    ) == [
        (1, "u", None, "DATA", None, 1.01, "N/A", "new", None, 4),
        (2, None, None, None, None, None, "N/A", None, None, 2),
    ]


def test_sample_keeps_ten_percent_of_traces_with_all_their_spans(spark, medium_dir):
    spans = "SELECT DISTINCT span_id, trace_id, span_name, span_type FROM agent_spans"
    spans, sample = collect_sql_rows(spans, medium_dir), collect_rows(
        trace_sample(spark, medium_dir)
    )
    sampled_ids = {span[1] for span in sample}
    trace_count = len({span[1] for span in spans})
    assert abs(len(sampled_ids) - trace_count / 10) <= 1.5 * math.sqrt(trace_count) + 1
    assert sample == [span for span in spans if span[1] in sampled_ids]


def test_sampling_depends_only_on_trace_id_and_rate(spark):
    def sample_ids(num_traces, num_partitions, rate):
        ids_df = spark.range(0, num_traces, numPartitions=num_partitions).toDF(
            "trace_id"
        )
        return {
            trace_id for (trace_id,) in traces.sample_traces(ids_df, rate).collect()
        }

    assert sample_ids(500, 1, 0.1) == {
        trace_id for trace_id in sample_ids(2000, 7, 0.1) if trace_id < 500
    }
    assert (
        set()
        == sample_ids(500, 1, 0)
        < sample_ids(500, 1, 0.1)
        < sample_ids(500, 1, 0.2)
    )
    assert sample_ids(500, 1, 1) == set(range(500))
