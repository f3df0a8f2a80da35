"""Tests for benchmark decontamination, SimHash and the Hamming index, against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetmeter.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    select_window_size,
)
from fleetmeter.llm.simhash import HammingIndex, window_fingerprints
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [
    generate_text(1000 + n, num_words, "cc")
    for n, num_words in enumerate([2, *range(10, 70, 3), 400])
]


def make_benchmark(spark, items):
    return load_records(spark, items, {"item_id": "bigint", "text": "string"})


def surround_with_text(passage, seed, prefix_words=40):
    return f"{generate_text(seed, prefix_words)} {passage} {generate_text(-seed, 25)}"


@pytest.mark.parametrize("sizes", [[1, 7, 255], [9, 301]])
def test_fingerprints_match_bitwise_majority_of_each_window(sizes):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    word_hashes[100:700] = 2**64 - 1
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    chunks = list(window_fingerprints(word_hashes, sizes))
    for size in sizes:
        bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
            axis=2
        )
        actual = np.concatenate(
            [
                fingerprints
                for window_size, _, fingerprints in chunks
                if window_size == size
            ]
        )
        assert np.array_equal(
            actual, np.packbits(2 * bit_counts > size).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 8, 10])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    kinds = np.arange(200) % 2 * 8
    queries = np.repeat(fingerprints, 20) ^ np.packbits(
        rng.random((4000, 64)) < rng.random((4000, 1)) / 4
    ).view(np.uint64)
    actual = set(zip(*HammingIndex(fingerprints, kinds, radius).search(queries, 8)))
    expected_mask = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        kinds == 8
    )
    assert actual == set(zip(*np.nonzero(expected_mask))) and actual


def test_window_size_is_close_to_item_length():
    assert all(
        0.7 * num_words < select_window_size(num_words) <= num_words
        for num_words in range(3, 3000)
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_words=500)]
)
def test_finds_all_exact_copies_without_false_positives(spark, search):
    contaminated_records = [
        (n, surround_with_text(item.upper().replace(" ", ",\n"), n, n * 500))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    halves = BENCHMARK_ITEMS[5].split()[:11], BENCHMARK_ITEMS[5].split()[11:]
    clean_texts = (
        [generate_text(n, 200, "cc") for n in range(30)]
        + EDGE_CASE_TEXTS
        + [" ".join(half) for half in halves]
    )
    clean_texts += [" ".join(BENCHMARK_ITEMS[9].split()[::-1])]
    records = [
        *contaminated_records,
        *enumerate(clean_texts, 100),
        contaminated_records[3],
        (None, BENCHMARK_ITEMS[4]),
    ]
    docs = with_colliding_columns(make_documents(spark, records))
    benchmark = with_colliding_columns(
        make_benchmark(
            spark,
            [
                *enumerate(BENCHMARK_ITEMS),
                (77, BENCHMARK_ITEMS[2]),
                (78, None),
                (79, "?!"),
            ],
        )
    )

    expected = [
        (n, True, 1, 1.0, n, n * 500) for n in [*range(len(BENCHMARK_ITEMS)), 3]
    ]
    expected += [(None, True, 1, 1.0, 4, 0)]
    expected += [(n, False, 0, 0.0, None, None) for n, _ in enumerate(clean_texts, 100)]
    assert_same_rows(collect_rows(find_leaks(docs, benchmark, search)), expected)
    clean_df = decontaminate(docs, benchmark, search)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == list(enumerate(clean_texts, 100))


def test_high_recall_on_lightly_edited_copies(spark):
    texts = [
        surround_with_text(replace_random_words(item, seed, 1), seed)
        for item in BENCHMARK_ITEMS[6:]
        for seed in range(10)
    ]
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    assert leaks_df.filter("contaminated AND similarity < 1").count() >= 0.95 * len(
        texts
    )


def brute_force_leaks(texts, items, config):
    """Yield the expected ``find_leaks`` rows by scoring every item at every word offset."""

    def get_shingles(words):
        width = min(config.shingle_words, len(words))
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    items = [item.split() for item in items]
    counts = Counter(shingle for item in items for shingle in get_shingles(item))
    weights = {
        s: math.log1p(len(items) / n) / math.log1p(len(items))
        for s, n in counts.items()
    }

    def score_passages(words, item_id):
        item_shingles = get_shingles(items[item_id])
        length = len(items[item_id])
        total_weight = math.fsum(map(weights.get, item_shingles))
        for start in range(len(words)):
            passage_shingles = get_shingles(words[start : start + length])
            shared_weight = math.fsum(
                map(weights.get, item_shingles & passage_shingles)
            )
            yield -shared_weight / (
                total_weight + len(passage_shingles - item_shingles)
            ), item_id, start

    for doc_id, text in enumerate(texts):
        best_matches = [
            min(score_passages(text.split(), item_id)) for item_id in range(len(items))
        ]
        leaks = [leak for leak in best_matches if -leak[0] >= config.threshold]
        score, item_id, start = min(leaks, default=(0.0, None, None))
        yield doc_id, bool(leaks), len(leaks), abs(score), item_id, start


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shingle_words=2, threshold=0.3)]
)
def test_leaks_in_truncated_and_edited_copies_match_brute_force(spark, search):
    # The benchmark items and their perturbed copies are synthetic.
    items = [
        generate_text(2000 + size, size, "cc")
        for size in (1, 2, 3, 5, 6, 8, 10, 15, 25, 40, 60)
    ]
    items += [
        f"{generate_text(5, 12, 'bb')} {generate_text(seed, 9, 'cc')}"
        for seed in range(3)
    ]
    items += [" ".join([generate_text(7, 4, "bb")] * 5)]
    rng, texts = random.Random(0), []
    for seed, item in enumerate(items):
        words = item.split()
        middle = len(words) // 2
        copies = [
            replace_random_words(item, seed, len(words) // words_per_edit)
            for words_per_edit in (5, 10)
        ]
        copies.append(" ".join([*words[:middle], "aside", *words[middle:]]))
        for length in (
            math.ceil(fraction * len(words)) for fraction in (0.6, 0.7, 0.8)
        ):
            copies += [" ".join(words[:length]), " ".join(words[-length:])]
        for copy in copies:
            prefix, suffix = (
                generate_text(seed + offset, rng.choice([0, 2, 20]))
                for offset in range(2)
            )
            texts += [
                surround_with_text(copy, seed),
                f"{prefix} {copy} {suffix}",
                f"{copy} {suffix} {copy}",
            ]

    expected = list(brute_force_leaks(texts, items, search))
    docs = make_documents(spark, enumerate(texts))
    benchmark = make_benchmark(spark, enumerate(items))
    assert_same_rows(collect_rows(find_leaks(docs, benchmark, search)), expected)
    clean_ids = [(doc_id,) for doc_id, contaminated, *_ in expected if not contaminated]
    assert collect_rows(decontaminate(docs, benchmark, search), "doc_id") == clean_ids


def test_boilerplate_shared_by_all_items_is_not_flagged(spark):
    preamble = generate_text(5, 45, "bb")
    items = [f"{preamble} {generate_text(seed, 8, 'cc')}" for seed in range(200)]
    texts = [
        surround_with_text(preamble, 1),
        surround_with_text(items[3], 2),
        "前置き。東京の電気自動車は何台ですか?答え",
    ]
    benchmark = make_benchmark(
        spark, [*enumerate(items), (None, "東京の電気自動車は何台ですか")]
    )
    actual = collect_rows(
        find_leaks(make_documents(spark, enumerate(texts)), benchmark),
        "doc_id",
        "contaminated",
        "item_id",
    )
    assert actual == [(0, False, None), (1, True, 3), (2, True, None)]


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).count()
        == 0
    )
    assert decontaminate(
        make_documents(spark, enumerate(BENCHMARK_ITEMS)), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
