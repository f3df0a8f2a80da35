"""Tests for the Jaccard join and connected components against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import lower

from fleetmeter.llm.components import find_component_roots
from fleetmeter.llm.jaccard import drop_near_duplicates, jaccard_join
from fleetmeter.llm.jobs import jaccard_groups
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    brute_force_components,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    count = max(len(words) - width + 1, min(len(words), 1))
    return {tuple(words[start : start + width]) for start in range(count)}


def brute_force_clusters(records, percent=80, width=5):
    ids = [record[0] for record in records]
    shingle_sets = [shingles(record[1], width) for record in records]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return [
        (i, len(s), *component)
        for i, s, component in zip(
            ids, shingle_sets, brute_force_components(ids, is_similar)
        )
    ]


@pytest.fixture(scope="module")
def records():
    original = generate_text(1, 150)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 40_000)
    texts = [original] * 5 + [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(90)
    ]
    texts += [f"{passage} {generate_text(seed, seed % 12)}" for seed in range(100, 140)]
    texts += [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [generate_text(seed, seed % 30) for seed in range(200, 240)]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 300),
        original.upper(),
        "Ä b",
        "ä b",
        "a\tB",
        "A\nb",
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = random.Random(0).sample(range(-50, 5000), len(texts))
    id_edge_cases = [
        (None, original),
        (None, "only nulls"),
        (None, "only nulls"),
        (7, "one"),
        (7, "two"),
    ]
    return [*zip(ids, texts), *id_edge_cases, (9000, "twice"), (9000, "twice")]


@pytest.mark.parametrize(
    "percent, width, plan",
    [
        (80, 5, {}),
        (80, 5, {"pack_sets": 7, "common_sets": 10}),
        (50, 2, {"max_matches": 30}),
        (80, 5, {"count_passes": 3, "common_sets": 10}),
    ],
)
def test_links_and_components_match_brute_force(spark, records, percent, width, plan):
    actual = jaccard_join(
        with_colliding_columns(make_documents(spark, records)),
        percent / 100,
        width,
        **plan,
    )
    actual = collect_rows(actual, "doc_id", "n_shingles", "n_links", "component_id")
    assert_same_rows(actual, brute_force_clusters(records, percent, width))


def test_components_are_unchanged_without_link_counting(spark, records):
    actual = jaccard_join(
        make_documents(spark, records), count_links=False, pack_sets=7
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, _, component_id in brute_force_clusters(records)
    ]
    assert_same_rows(collect_rows(actual, "doc_id", "component_id"), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))]
    actual = collect_rows(
        jaccard_join(make_documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [(1, 10, 1), (2, 8, 1), (3, 7, 3)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    records = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (3, replace_random_words(text, 0, 1)),
    ]
    records += [
        (5, "shares an id"),
        (None, "no id"),
        (None, "NO ID"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    docs = with_colliding_columns(make_documents(spark, records))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df.select("doc_id", lower("text"))) == [
        (None, "no id"),
        (3, replace_random_words(text, 0, 1)),
        (5, "shares an id"),
        *records[-3:],
    ]


def test_empty_input_has_no_components(spark):
    assert jaccard_join(make_documents(spark, [])).count() == 0


def test_long_chains_and_hubs_resolve_to_minimum_node(spark):
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(2000, 2200)),
        (-1, -1),
    ]
    roots = find_component_roots(
        load_records(spark, edges, {"one": "bigint", "other": "bigint"})
    )
    expected = [(node, min(chain)) for node in sorted(chain)[1:]]
    assert collect_rows(roots) == expected + [
        (node, 2000) for node in [*range(2001, 2200), 9999]
    ]


def test_jaccard_groups_matches_crosscheck_sql(spark, medium_dir):
    assert_matches_sql(jaccard_groups(spark, medium_dir), jaccard_groups, medium_dir)
