"""Tests for token counts and token files against the tokenizer library run on unsplit texts."""

import io
import json
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetmeter.llm.jobs import token_counts, token_files
from fleetmeter.llm.plane_file import PlaneReader, PlaneWriter
from fleetmeter.llm.token_counts import count_tokens, find_single_token_pieces
from fleetmeter.llm.token_store import read_token_store, write_token_store
from fleetmeter.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def encode(path, texts):
    encodings = (
        TokenizerFile(path)
        .load()
        .encode_batch([t or "" for t in texts], add_special_tokens=False)
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def records():
    # Fuzz with random combinations of everything that can occur at a pre-tokenization boundary.
    fragments = [
        *"ab Z  sé\n\t\r.,!'-1²_Σİ\x1c\x85\xa0 　̸́日<>|",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, generate_text(0, 60_000), "y" * 20_000]
    return [*enumerate(texts), (None, "no id"), (3, "x"), (-5, "first")]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_token_counts_match_tokenizer_library(spark, records, path):
    counts_df = count_tokens(
        with_colliding_columns(make_documents(spark, records)), path
    )
    ids = encode(path, [text for _, text in records])
    expected = [
        (i, len((text or "").encode()), len(token_ids))
        for (i, text), token_ids in zip(records, ids)
    ]
    assert_same_rows(collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, [("a", "b")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert find_single_token_pieces(tokenizer) == {"a", "b", "c", "ab"}
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert collect_rows(
        count_tokens(make_documents(spark, [(1, "ab abc c")]), path)
    ) == [(1, 8, 4, 2)]


def test_word_splitting_is_disabled_when_tokens_can_span_words(tmp_path):
    config = json.loads(TokenizerFile(BYTES).json)
    config["added_tokens"][0]["content"] = "end of text"
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    assert TokenizerFile(BYTES).cuts_at_words and TokenizerFile(WORDS).cuts_at_words
    assert not TokenizerFile(str(tmp_path / "spaced.json")).cuts_at_words


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_token_store_round_trips_ids_in_order(spark, records, work, path):
    write_token_store(
        with_colliding_columns(make_documents(spark, records)),
        str(work),
        path,
        7,
        block_ids=1000,
    )
    actual = collect_rows(read_token_store(spark, str(work)), "start", "doc_id", "ids")
    sorted_records = sorted(records, key=lambda record: (record[0] is None, record[0]))
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        sorted_records, encode(path, [text for _, text in sorted_records])
    ):
        expected.append((start, doc_id, np.array([*ids, 7], "<u4").tobytes()))
        start += len(ids) + 1
    assert actual == expected


def test_token_store_splits_large_partitions_and_supports_filtered_reads(spark, work):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "repeat(' telemetry', 10000) AS text"
    )
    write_token_store(docs, str(work), BYTES, 0, file_ids=1000)
    assert len(list((work / "ids").iterdir())) > 8
    (ids,) = encode(BYTES, [" telemetry" * 10000])
    expected_bytes = np.array([*ids, 0], "<u4").tobytes()
    filtered_df = read_token_store(spark, str(work), "doc_id % 50 = 49")
    assert collect_rows(filtered_df) == [
        (n, n * (len(ids) + 1), expected_bytes) for n in range(49, 600, 50)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(work), BYTES, 0)


def test_empty_tables(spark, work):
    assert count_tokens(make_documents(spark, []), WORDS).count() == 0
    write_token_store(make_documents(spark, []), str(work), BYTES, 0)
    assert read_token_store(spark, str(work)).count() == 0


@pytest.mark.parametrize("planes, count", [(1, 0), (2, 64), (3, 1000), (4, 129)])
def test_plane_file_supports_reads_from_any_offset(planes, count):
    ids = np.random.default_rng(0).integers(0, 256**planes, count)
    writer = PlaneWriter(file := io.BytesIO(), 64, planes)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    reader = PlaneReader(file)
    for start in range(count, -1, -37):
        assert reader.read(start, count - start).tolist() == ids[start:].tolist()


def test_plane_file_detects_corruption_and_out_of_range_ids():
    writer = PlaneWriter(file := io.BytesIO(), 64, 2)
    writer.append(np.arange(200))
    with pytest.raises(ValueError):
        writer.append(np.array([65536]))
    writer.finish()
    # Simulate two kinds of corruption: a truncated file and a single bit flip.
    with pytest.raises(ValueError):
        PlaneReader(io.BytesIO(file.getvalue()[:-3]))
    corrupted = bytearray(file.getvalue())
    corrupted[30] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(corrupted)).read(0, 200)


def test_token_jobs_on_sample_documents(spark, small_dir):
    documents = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    counts_df = token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    sizes = map(len, encode(WORDS, documents["text"]))
    expected = [
        (doc_id, size, size > 2048) for doc_id, size in zip(documents["doc_id"], sizes)
    ]
    assert collect_rows(counts_df, "doc_id", "n_tokens", "over_limit") == expected

    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in encode(BYTES, documents["text"])
    ]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = list(
        zip(documents["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids))
    )
    assert collect_rows(token_files(spark, small_dir)) == expected
