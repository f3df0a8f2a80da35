"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits a few centroids per language, and a text is assigned the language of the centroid with
the highest cosine similarity. The prediction is rejected if that similarity is far below the
expected value for texts of that length, since short texts are far from every centroid even when
classified correctly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    row_number,
    xxhash64,
)

from fleetmeter.llm.batches import (
    ROW_BYTES,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    to_valid_utf8,
    iter_slices,
)
from fleetmeter.llm.words import build_alphabet, normalize_text, iter_code_chunks
from fleetmeter.operators.skew import measured, repartition_by_key
from fleetmeter.sources.workspace import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
# Limits the texts per slice so that a text index and a feature index fit in one 32-bit key.
_SLICE_BYTES = ROW_BYTES << 30 - _FEATURE_BITS
_KMEANS_ITERATIONS = 5
_MIN_TEXTS_PER_CENTROID = 20
_NUM_LENGTH_BUCKETS = 64
# Caps the model sent to every task. Higher cardinality means free text, not language labels.
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, each with a language and an expected cosine per log2 length bucket.

    Model size depends only on the number of languages, at half a megabyte per centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: np.ndarray

    def classify(self, min_score_ratio: float = 0.4) -> Column:
        """Return a ``lang_pred, score, rejected`` struct computed from each row's full ``text``.

        ``score`` is the cosine similarity to the nearest centroid, with ties broken by language
        name. A text is rejected if its score is below ``min_score_ratio`` times the expected
        cosine. Null texts and texts without letters are labeled ``und``, scored 0 and rejected. A
        model fitted on no data labels every text ``und`` but rejects only null or letterless ones.
        """
        alphabet = _build_letter_alphabet()

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in iter_slices(batch, _SLICE_BYTES):
                    texts = batch[rows].to_pylist()
                    vectors = _iter_tfidf_vectors(
                        *_count_ngrams(texts, alphabet), self.idf
                    )
                    predictions = zip(
                        *(self._judge(*x, min_score_ratio) for x in zip(texts, vectors))
                    )
                    yield pa.StructArray.from_arrays(
                        predictions, ["lang_pred", "score", "rejected"]
                    )

        return predict_udf(to_valid_utf8("text"))

    def _judge(
        self, text: str, vector: tuple, min_score_ratio: float
    ) -> tuple[str, float, bool]:
        features, weights = vector
        has_letter = any(map(str.isalpha, text))
        if not (has_letter and self.languages):
            return UNDETERMINED, 0.0, not has_letter
        cosines = weights @ self.centroids.take(features, axis=0)
        best = cosines.argmax()
        expected_cosine = self.usual_cosines[best, len(features).bit_length()]
        rejected = bool(cosines[best] < min_score_ratio * expected_cosine)
        return self.languages[best], min(float(cosines[best]), 1.0), rejected


def fit_language_model(
    labeled_docs: DataFrame,
    max_per_language: int = 2000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on at most ``max_per_language`` distinct texts per ``lang``.

    Texts are sampled by a hash of ``text``, so the model is independent of row order and
    duplicates count once. Rows with a null language or no letters are ignored.
    """
    alphabet = _build_letter_alphabet()

    @arrow_udf("features array<int>, counts array<bigint>")
    def count_ngrams_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, _SLICE_BYTES):
                *columns, offsets = _count_ngrams(texts[rows].to_pylist(), alphabet)
                list_arrays = [to_list_array(column, offsets) for column in columns]
                yield pa.StructArray.from_arrays(list_arrays, ["features", "counts"])

    sample = repartition_by_key(_sample_texts(labeled_docs, max_per_language), "draw")
    ngrams = sample.withColumn("grams", count_ngrams_udf(to_valid_utf8("text"))).select(
        "lang", "draw", "grams.*"
    )
    ngrams = materialize(ngrams)
    feature_counts = (
        ngrams.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    features, counts = map(np.asarray, feature_counts.toArrow().columns)
    doc_freqs = np.bincount(features, counts, _NUM_FEATURES)
    idf = (1 + np.log((1 + ngrams.count()) / (1 + doc_freqs))).astype(np.float32)

    clusters = ngrams.groupBy("lang").applyInArrow(
        lambda texts: _fit_centroids(
            texts.sort_by("draw"), idf, centroids_per_language
        ),
        "lang string, centroid array<float>, usual array<double>",
    )
    fitted = clusters.toArrow().sort_by("lang")
    centroids = (
        flatten_list_array(fitted["centroid"])[0].reshape(-1, _NUM_FEATURES).T.copy()
    )
    expected_cosines = flatten_list_array(fitted["usual"])[0].reshape(
        -1, _NUM_LENGTH_BUCKETS
    )
    return LanguageModel(idf, centroids, fitted["lang"].to_pylist(), expected_cosines)


def _build_letter_alphabet() -> np.ndarray:
    return build_alphabet(r"[\p{L}\p{M}]")


def _sample_texts(labeled_docs: DataFrame, max_texts: int) -> DataFrame:
    """Sample each language's lowest-hash texts, shuffling only about twice as many as needed."""
    rows = labeled_docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    hashed = rows.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("count")
    )
    lang_counts = measured(lang_counts)
    if lang_counts.count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    hashed = hashed.join(lang_counts, "lang")
    candidates = hashed.filter(
        (col("draw") <= 2 * max_texts / col("count")) & col("text").rlike(r"\p{L}")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.dropDuplicates(["lang", "draw"])
        .withColumn("place", rank)
        .filter(f"place <= {max_texts}")
    )


def _count_ngrams(texts: list[str], alphabet: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return hashed character n-grams (including word boundaries), counts and per-text offsets."""
    keys, counts = [], []
    for codes, text_indices in iter_code_chunks(
        [normalize_text(text) for text in texts], alphabet
    ):
        is_letter = codes != 0
        hashes, ngram_keys = np.zeros_like(codes), []
        for shift in range(min(_MAX_NGRAM_LENGTH, len(codes))):
            n_windows = len(codes) - shift
            hashes = (
                (hashes ^ hashes >> 15)[:n_windows] + codes[shift:] + 1
            ) * np.uint32(0x9E3779B1)
            if shift < 2:
                valid = is_letter[:n_windows] | is_letter[shift:]
            else:
                valid = valid[:n_windows] & is_letter[shift - 1 : -1]
            ngram_keys.append(
                (
                    text_indices[:n_windows] << _FEATURE_BITS
                    | hashes >> 32 - _FEATURE_BITS
                )[valid]
            )
        chunk_keys, chunk_counts = np.unique(
            np.concatenate(ngram_keys), return_counts=True
        )
        if keys and len(keys[-1]):
            # The last text of the previous chunk may continue in this one, so merge its counts.
            tail_start = np.searchsorted(keys[-1], text_indices[0] << _FEATURE_BITS)
            chunk_keys, chunk_counts = _merge_counts(
                (keys[-1][tail_start:], chunk_keys),
                (counts[-1][tail_start:], chunk_counts),
            )
            keys[-1], counts[-1] = (
                keys[-1][:tail_start].copy(),
                counts[-1][:tail_start].copy(),
            )
        keys.append(chunk_keys)
        counts.append(chunk_counts)
    keys = np.concatenate(keys)
    offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return (keys % _NUM_FEATURES).astype(np.int32), np.concatenate(counts), offsets


def _merge_counts(keys: tuple, counts: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted key arrays, summing the counts of duplicate keys."""
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _iter_tfidf_vectors(
    features: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's features and L2-normalized TF-IDF weights, using sublinear TF scaling."""
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    for start, stop in pairwise(offsets.tolist()):
        yield features[start:stop], weights[start:stop] / np.linalg.norm(
            weights[start:stop]
        )


def _fit_centroids(texts: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    """Fit one language's centroids by spherical k-means and estimate expected cosines by length."""
    (features, lengths), (counts, _) = flatten_list_array(
        texts["features"]
    ), flatten_list_array(texts["counts"])
    vectors = list(
        _iter_tfidf_vectors(features, counts, lengths_to_offsets(lengths), idf)
    )
    n_clusters = max(1, min(max_centroids, len(vectors) // _MIN_TEXTS_PER_CENTROID))
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _NUM_FEATURES), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors):
            sums[cluster, indices] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
        cosines = np.array(
            [centroids[:, indices] @ weights for indices, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)

    buckets = np.frexp(lengths)[1]
    seen_buckets = np.unique(buckets)
    all_buckets = np.arange(_NUM_LENGTH_BUCKETS)
    expected_cosines = np.interp(
        all_buckets,
        seen_buckets,
        [np.median(cosines.max(axis=1)[buckets == bucket]) for bucket in seen_buckets],
    )
    # Below the shortest observed length, scale the cosine by the square root of the length.
    expected_cosines *= np.sqrt(2.0 ** np.minimum(all_buckets - seen_buckets[0], 0))
    return pa.table(
        {
            "lang": texts["lang"][: len(centroids)],
            "centroid": list(centroids),
            "usual": [expected_cosines] * len(centroids),
        }
    )
