"""Tests for jump consistent hashing against a pure-Python version of the published algorithm."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fleetmeter.llm.jobs import shard_assignment
from fleetmeter.llm.sharding import assign_shards, jump_hash, shard_for_key
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import write_raw_file, get_physical_plan, collect_rows


def jump(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(500)]
    keys_df = load_records(spark, [(key,) for key in keys], {"key": "bigint"})
    actual = collect_rows(keys_df.select("key", jump_hash(col("key"), shards)))
    assert actual == [(key, jump(key, shards)) for key in sorted(keys)]


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    assignments = spark.range(18_000).select(
        *(shard_for_key(col("id"), n).alias(f"of{n}") for n in (8, 9))
    )
    assignments = collect_rows(assignments)
    assert all(after in (before, 8) for before, after in assignments)
    assert all(
        1850 < size < 2150
        for size in Counter(after for _, after in assignments).values()
    )


def test_slots_are_contiguous_and_columns_are_preserved(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        *[(7, "same")] * 60,
        (None, "a"),
        (None, generate_text(0, 50_000)),
    ]
    docs = with_colliding_columns(make_documents(spark, records))
    sharded_df = assign_shards(docs, 4)
    assert sorted(sharded_df.columns) == sorted(
        docs.columns
    ) and "Python" not in get_physical_plan(sharded_df)
    rows = collect_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert Counter(row[2:] for row in rows) == Counter(records)
    assert len({(row[0], row[2]) for row in rows}) == len(
        {record[0] for record in records}
    )
    for shard, size in Counter(row[0] for row in rows).items():
        assert [row[1] for row in rows if row[0] == shard] == list(range(size))
    assert assign_shards(make_documents(spark, []), 4).count() == 0


def test_shard_assignment_reports_sizes_and_checksums(spark, data):
    write_raw_file(data, "documents", [{"text": "日本"}, {"text": None}])
    actual = collect_rows(
        shard_assignment(spark, str(data)), "doc_id", "size", "text_crc32", "law"
    )
    assert actual == [(1, 7, zlib.crc32("日本".encode()), "key"), (2, 1, 0, "key")]
