"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import get_file_mtimes, collect_rows

BENCHMARK_ITEM = generate_text(777, 30)


def write_documents(spark, data_dir, records):
    docs = with_colliding_columns(
        make_documents(spark, records).selectExpr("*", "bigint(length(text)) n_chars")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = load_records(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs


def test_stages_filter_expected_rows_and_rerun_skips_completed_stages(
    spark, data, work
):
    clean = [
        (n, generate_text(n, 150), "aa", ["a", "b", None][n % 3]) for n in range(60)
    ]
    clean += [
        (None, generate_text(60, 80), None, "a"),
        (61, generate_text(61, 20_000), "aa", "b"),
    ]
    language_rejects = [
        (100, None, "aa"),
        (101, "", "aa"),
        (102, "1 2 3"),
        (103, "съешь же ещё булок " * 9),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1], "aa", "a"),
        (201, replace_random_words(clean[2][1], 0, 1), "aa", "b"),
    ]
    contaminated = [(300, f"{generate_text(300, 99)} {BENCHMARK_ITEM}", "aa", "a")]
    docs = write_documents(
        spark, data, clean + language_rejects + duplicates + contaminated
    )
    result = corpus_pipeline.run(spark, str(data), str(work))

    stages = [
        spark.read.parquet(str(work / name / "1")) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    for stage, expected in zip(
        stages, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert Counter(collect_rows(stage, "doc_id", "text")) == Counter(
            record[:2] for record in expected
        )
    mixed_rows = collect_rows(stages[3], "doc_id", "text", "n_chars")
    word_count = sum(len(split_words(record[1])) for record in clean)
    assert sum(len(split_words(text)) for _, text, _ in mixed_rows) == pytest.approx(
        1.5 * word_count, abs=2
    )
    assert all(len(text) == n_chars for _, text, n_chars in mixed_rows)
    assert collect_rows(result, "doc_id", "text", "n_chars") == mixed_rows
    assert len(set(collect_rows(result, "shard", "slot"))) == len(mixed_rows)

    mtimes_before = get_file_mtimes(work)
    assert corpus_pipeline.run(spark, str(data), str(work)).count() == len(mixed_rows)
    assert get_file_mtimes(work) == mtimes_before


def test_empty_corpus_produces_empty_output(spark, data):
    write_documents(spark, data, [])
    assert corpus_pipeline.run(spark, str(data)).count() == 0
