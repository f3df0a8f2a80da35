"""Tests for source mixing and the prefix sums it relies on."""

from collections import Counter

import pytest

from fleetmeter.llm.mixing import mix_corpus, plan_mix, assign_cyclic_weights
from fleetmeter.llm.prefix_sums import with_prefix_sums
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_rows

SOURCES = ["hot"] * 6 + ["B", "a", "é", "z", None, "src10", "src2"]


def make_weights(spark, weights):
    return load_records(
        spark, weights.items(), {"source": "string", "weight": "double"}
    )


def redistribute_budget(sizes, weights, budget):
    """Compute per-source targets, redistributing the excess until none exceeds twice its source size."""
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (budget - sum(targets.values())) / sum(weights[s] for s in uncapped)
        if not (capped := {s for s in uncapped if scale * weights[s] > 2 * sizes[s]}):
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped -= capped


@pytest.fixture(scope="module")
def records():
    texts = (
        [generate_text(seed, seed * 7 % 90) for seed in range(300)]
        + EDGE_CASE_TEXTS
        + [generate_text(0, 5000)]
    )
    base_records = [
        (n, text, None, SOURCES[n % len(SOURCES)]) for n, text in enumerate(texts)
    ]
    duplicates = [(1000, "one row many times", None, "same")] * 400
    return [
        *base_records,
        *duplicates,
        (None, "no id", None, "a"),
        (1001, None, None, "wordless"),
    ]


def test_each_source_meets_its_exact_target(spark, records):
    docs = with_colliding_columns(make_documents(spark, records))
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1]), share=1.5)
    assert "Python" not in get_physical_plan(plan_df)
    plan_rows, sizes = plan_df.collect(), Counter()
    for _, text, _, source in records:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 9)), 1.5 * sizes.total()
    )

    assert Counter((r.doc_id, r.size) for r in plan_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in records
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.source_size == sizes[source] and 0 <= row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, records):
    weights = make_weights(
        spark, {"hot": 3.0, None: 1.0, "same": 0.37, "a": 0.2, "z": 0.0}
    )
    planned_counts = Counter()
    for row in plan_mix(
        make_documents(spark, records[::-1], 5), weights, 0.7
    ).collect():
        planned_counts[row.doc_id] += row.taken
    docs = with_colliding_columns(make_documents(spark, records))
    mixed_df = mix_corpus(docs, weights, 0.7)
    actual_counts = Counter()
    assert mixed_df.columns == docs.columns
    text_by_id = {record[0]: record[1] for record in records}
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row.source in (
            "hot",
            None,
            "same",
            "a",
        )
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == +planned_counts


def test_plan_mix_handles_empty_input_and_null_text(spark):
    for records, expected in ([], []), ([(1, None)], [(1, 0, 0.0, 0)]):
        docs = make_documents(spark, records)
        plan_df = plan_mix(docs, assign_cyclic_weights(docs, [1]))
        assert collect_rows(plan_df, "doc_id", "size", "target", "taken") == expected


def test_prefix_sums_carry_across_partitions_of_large_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'few', NULL) AS kind", "2L AS size"
    )
    actual = collect_rows(
        with_prefix_sums(df, "kind", ["id"], ["size"]), "id", "size_before"
    )
    assert actual == [
        (n, 2 * (n // 3 if n % 3 == 0 else n - 1 - n // 3)) for n in range(3000)
    ]
