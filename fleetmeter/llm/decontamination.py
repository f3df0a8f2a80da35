"""Benchmark decontamination: detect verbatim, truncated or edited benchmark items in documents.

A passage starts at any word and has the same length as the item, unless the document ends first.
It is a leak if its weighted Jaccard similarity over word shingles meets the threshold. Shingles
shared by many items are down-weighted. An index of the items' shingles finds every such passage.

Approximate search with SimHash is optional. It slides a window over the text for each item size
and verifies only the windows within a Hamming radius. Sizes are rounded down to geometric buckets
about 25% apart, and each item is indexed by all of its windows of that size, so a verbatim copy
always matches at distance 0. Other copies may be missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetmeter.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    concat_ranges,
    to_valid_utf8,
    iter_slices,
)
from fleetmeter.llm.passage_index import PassageIndex
from fleetmeter.llm.selection import join_decisions, row_key
from fleetmeter.llm.simhash import HammingIndex, window_fingerprints
from fleetmeter.llm.words import (
    build_alphabet,
    normalize_text,
    shingle_hashes,
    word_hashes,
)
from fleetmeter.operators.skew import measured
from fleetmeter.sources.workspace import materialize

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak matching criteria and the benchmark block size for each pass."""

    # Hamming radius for approximate search. None selects exact search.
    radius: int | None = None
    shingle_words: int = 3
    threshold: float = 0.5
    # Approximate words per block. The benchmark is collected and sent to tasks block by block.
    block_words: int = 100_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Check each ``(doc_id, text)`` row for matches against ``(item_id, text)`` benchmark items.

    Returns ``doc_id, contaminated, n_items``, plus the best match's ``similarity``, ``item_id`` and
    zero-based ``first_word`` offset. Ties are broken by smallest item id, then earliest word. Clean
    documents have similarity 0 and a null item.

    Words are sequences of letters and digits, or single Chinese and Japanese characters. Case and
    punctuation are ignored, and the full text is searched. Documents with null text or no words are
    clean, and such items never match. All other items are searched for, however short, and
    duplicate items count once. Each input row produces one output row, including duplicates and
    rows with a null id. If the benchmark is empty, all documents are clean.
    """
    load_first, *other_loaders = _build_block_loaders(benchmark, config)
    matches = docs.select(
        "doc_id", row_key().alias("row_key"), load_first().alias("leaks")
    )
    for load_block in other_loaders:
        block_matches = _find_contaminated_docs(docs, load_block()).withColumnRenamed(
            "leaks", "more"
        )
        matches = join_decisions(matches, col("row_key"), block_matches, "left")
        matches = matches.withColumn(
            "leaks", concat("leaks", coalesce("more", array()))
        )
        matches = materialize(matches.drop("more"))
    best_match = array_min(
        expr("transform(leaks, leak -> struct(-leak.similarity, leak))")
    ).leak
    return matches.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        coalesce(best_match.similarity, lit(0.0)).alias("similarity"),
        best_match.item_id.alias("item_id"),
        best_match.first_word.alias("first_word"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns.

    If the benchmark fits in one block, this is a simple filter with no shuffle.
    """
    load_first, *other_loaders = _build_block_loaders(benchmark, config)
    clean_docs = docs.filter(F.size(load_first()) == 0)
    contaminated_keys = docs.select(row_key()).limit(0)
    for load_block in other_loaders:
        contaminated_keys = contaminated_keys.union(
            materialize(_find_contaminated_docs(docs, load_block()).select("row_key"))
        )
    return (
        join_decisions(clean_docs, row_key(), contaminated_keys, "left_anti")
        if other_loaders
        else clean_docs
    )


def select_window_size(item_words: int) -> int:
    """Return the largest size bucket that fits an item. Odd sizes avoid tied SimHash bit votes."""
    size = 1
    while (next_size := (size + size // 4 + 1) | 1) <= item_words:
        size = next_size
    return size


def _find_contaminated_docs(docs: DataFrame, leaks: Column) -> DataFrame:
    matches = docs.select(row_key().alias("row_key"), leaks.alias("leaks"))
    return matches.filter("size(leaks) > 0").dropDuplicates(["row_key"])


def _build_block_loaders(
    benchmark: DataFrame, config: LeakSearchConfig
) -> list[Callable[[], Column]]:
    """Return one callable per benchmark block that loads it and returns its leaks column."""
    alphabet = build_alphabet(
        r"[\p{L}\p{M}\p{N}]", alone=r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    )
    items = materialize(
        _build_weighted_items(benchmark, alphabet, config.shingle_words)
    )
    num_blocks = (
        1 + (items.agg(F.sum(F.size("words"))).first()[0] or 0) // config.block_words
    )
    id_type = items.schema["item_id"].dataType.simpleString()

    def load_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("words"), lit(num_blocks)) == block
        ).toArrow()

        @arrow_udf(
            f"array<struct<similarity: double, item_id: {id_type}, first_word: bigint>>"
        )
        def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = _LeakFinder(block_items, config)
            for texts in batches:
                for rows in iter_slices(texts, _SLICE_BYTES):
                    yield finder.leaks(*_words(texts[rows], alphabet))

        # Mark the UDF nondeterministic, or Spark evaluates it for both a filter and the projection.
        return detect_leaks.asNondeterministic()(to_valid_utf8("text"))

    return [lambda block=block: load_block(block) for block in range(num_blocks)]


def _words(texts: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([normalize_text(text) for text in texts.to_pylist()], alphabet)


def _build_weighted_items(
    benchmark: DataFrame, alphabet: np.ndarray, shingle_words: int
) -> DataFrame:
    """Return distinct items with ``item_id, words``, sorted ``shingles`` and their ``weights``.

    Weights are inverse document frequencies, normalized so a shingle unique to one item weighs 1.
    """

    @arrow_udf("words array<bigint>, shingles array<bigint>")
    def hash_items(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts, alphabet)
        shingle_sets = [
            np.unique(shingle_hashes(words[a:b], shingle_words))
            for a, b in pairwise(offsets)
        ]
        shingles = to_list_array(
            np.concatenate(shingle_sets),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )
        columns = [to_list_array(words.view(np.int64), offsets), shingles]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    items = benchmark.select("item_id", hash_items(to_valid_utf8("text")).alias("item"))
    items = materialize(items.groupBy("item").agg(F.min("item_id").alias("item_id")))
    items = items.selectExpr("item_id", "item.*", "xxhash64(item.words) AS item")
    items = items.filter("size(words) > 0")
    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    num_items = items.count()
    weight = log1p(num_items / col("count")) / log1p(lit(num_items))
    by_item = item_shingles.join(
        measured(item_shingles.groupBy("shingle").count()), "shingle"
    ).groupBy("item")
    pairs = sort_array(collect_list(struct("shingle", weight.alias("weight"))))
    return items.join(by_item.agg(pairs.weight.alias("weights")), "item").drop("item")


class _LeakFinder:
    """Task-local search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        def split_by_item(col_name: str) -> list[np.ndarray]:
            values, lengths = flatten_list_array(items[col_name])
            return [
                values[start:stop]
                for start, stop in pairwise(lengths_to_offsets(lengths))
            ]

        self._search = config
        self._ids = items["item_id"].combine_chunks()
        self._words = [words.view(np.uint64) for words in split_by_item("words")]
        self._shingles = split_by_item("shingles")
        self._weights = split_by_item("weights")
        if not self._words:
            self._index = None
        elif config.radius is None:
            lengths = list(map(len, self._words))
            self._index = PassageIndex(
                lengths,
                self._shingles,
                self._weights,
                config.shingle_words,
                config.threshold,
            )
        else:
            self._index = _WindowIndex(self._words, config.radius)

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return, for each text, the best passage for every item that meets the threshold."""
        best_matches = {}
        for text_idx, item_idx, start in (
            sorted(self._index.search(words, offsets)) if self._index else ()
        ):
            best_similarity, _ = best_matches.get((text_idx, item_idx), (0.0, None))
            if best_similarity < 1:
                stop = min(start + len(self._words[item_idx]), offsets[text_idx + 1])
                similarity = self._similarity(item_idx, words[start:stop])
                if (
                    similarity > best_similarity
                    and similarity >= self._search.threshold
                ):
                    best_matches[text_idx, item_idx] = (
                        similarity,
                        start - offsets[text_idx],
                    )
        text_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        similarities, starts = (
            np.array(list(best_matches.values()), float).reshape(-1, 2).T
        )
        matches = pa.StructArray.from_arrays(
            [similarities, self._ids.take(item_indices), starts.astype(np.int64)],
            ["similarity", "item_id", "first_word"],
        )
        return to_list_array(
            matches, np.searchsorted(text_indices, np.arange(len(offsets)))
        )

    def _similarity(self, item_idx: int, passage: np.ndarray) -> float:
        """Compute weighted Jaccard similarity. Shingles found only in the passage have weight 1."""
        passage_shingles = set(
            shingle_hashes(passage, self._search.shingle_words).tolist()
        )
        is_shared = [
            shingle in passage_shingles for shingle in self._shingles[item_idx].tolist()
        ]
        weights = self._weights[item_idx]
        return weights[is_shared].sum() / (
            weights.sum() + (len(passage_shingles) - sum(is_shared))
        )


class _WindowIndex:
    """SimHash index over the sliding windows of one or more items."""

    def __init__(self, items: list[np.ndarray], radius: int):
        sizes = [select_window_size(len(words)) for words in items]
        self._sizes = sorted(set(sizes))
        item_chunks = (
            window_fingerprints(words, [size]) for words, size in zip(items, sizes)
        )
        fingerprints = np.concatenate(
            [fingerprints for chunks in item_chunks for _, _, fingerprints in chunks]
        )
        window_counts = np.array([len(words) for words in items]) - sizes + 1
        self._items = np.repeat(np.arange(len(sizes)), window_counts)
        self._shifts = concat_ranges(0, window_counts)
        size_buckets = np.searchsorted(self._sizes, sizes)[self._items]
        self._index = HammingIndex(fingerprints, size_buckets, radius)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return ``(text, item, start)`` candidates, inferring starts from the matching windows."""
        candidates = set()
        for size, chunk_start, fingerprints in window_fingerprints(words, self._sizes):
            positions, window_indices = self._index.search(
                fingerprints, self._sizes.index(size)
            )
            if len(positions):
                positions += chunk_start
                text_indices = np.searchsorted(offsets, positions, "right") - 1
                starts = np.maximum(
                    positions - self._shifts[window_indices], offsets[text_indices]
                )
                hits = np.column_stack(
                    [text_indices, self._items[window_indices], starts]
                )
                candidates.update(
                    map(
                        tuple,
                        hits[positions + size <= offsets[text_indices + 1]].tolist(),
                    )
                )
        return candidates
