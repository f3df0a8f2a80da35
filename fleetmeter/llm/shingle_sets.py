"""Build each document's set of word shingles and count the distinct sets containing each shingle.

Texts are never shuffled. Shingles are shuffled as packed 64-bit hashes, and only those found in at
least two sets are joined back, since no others can contribute to an intersection. The hashes are
larger than the texts, so they are counted in passes, each releasing its shuffle before the next.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, pmod

from fleetmeter.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_valid_utf8,
    split_batches,
)
from fleetmeter.llm.selection import row_key
from fleetmeter.llm.words import (
    splitmix64,
    shingle_hashes,
    build_white_space_alphabet,
    word_hashes,
)
from fleetmeter.operators.skew import get_parallelism
from fleetmeter.sources.workspace import materialize, materialize_and_release

_BLOCK_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 1_000_000

# Very common shingles would skew their buckets, so they are pre-aggregated from the blocks in which
# they are frequent. The list is capped; shingles beyond the cap are counted in their buckets.
_MIN_BLOCK_FREQUENCY = 4
_MAX_COMMON_SHINGLES = 1_000_000

# A packed row holds several sets, each with one contiguous run of shingles.
_PACKED_SCHEMA = "bucket bigint, nodes binary, lengths binary, shingles binary"
_PACKED_DTYPES = {
    "nodes": np.int64,
    "lengths": np.int32,
    "shingles": np.int64,
    "sets": np.int32,
}

Shingler = Callable[[pa.Array], tuple[list[int | None], dict[int, np.ndarray]]]


def find_shared_shingles(
    docs: DataFrame, width: int, common_threshold: int, num_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document summaries and the shingles each distinct set shares with other sets.

    The first DataFrame has ``doc_id, row_key, n_shingles, node`` for every row, where ``node`` is
    the hash of its shingle set, or null if the set is empty. The second has ``node, size, copies``,
    the shared ``shingles`` in ascending order of frequency, and the number of ``sets`` containing
    each. That count is exact below ``common_threshold``; otherwise it may be a lower bound, which
    is consistent across rows. The texts are scanned once for the summaries and once per pass.
    """
    shingler = partial(_build_distinct_sets, build_white_space_alphabet(), width)
    texts = docs.select(row_key().alias("row_key"), to_valid_utf8("text"))
    schema = (
        f"row_key {texts.schema['row_key'].dataType.simpleString()}, n_shingles bigint, "
        "node bigint, recurring array<struct<shingle: bigint, sets: bigint>>"
    )
    summaries = materialize(
        texts.mapInArrow(partial(_summarize_documents, shingler), schema)
    )

    frequent = summaries.select(inline("recurring")).groupBy("shingle")
    frequent = frequent.agg(F.sum("sets").alias("sets")).filter(
        col("sets") >= common_threshold
    )
    top_shingles = (
        frequent.orderBy(desc("sets"), "shingle").limit(_MAX_COMMON_SHINGLES).toArrow()
    )
    common = np.array(top_shingles.sort_by("shingle").columns, np.int64)

    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(get_parallelism(docs), total_shingles // _SHINGLES_PER_BUCKET)

    def run_count_pass(pass_idx: int) -> DataFrame:
        bucket_range = range(
            buckets * pass_idx // num_passes, buckets * (pass_idx + 1) // num_passes
        )
        partition_fn = partial(
            _partition_shingles, shingler, common, buckets, bucket_range
        )
        by_bucket = (
            texts.select("text")
            .mapInArrow(partition_fn, _PACKED_SCHEMA)
            .groupBy("bucket")
        )
        return materialize_and_release(
            by_bucket.applyInArrow(
                lambda table: _count_bucket_shingles(common, buckets, table),
                f"{_PACKED_SCHEMA}, sets binary",
            )
        )

    shingle_counts = reduce(DataFrame.union, map(run_count_pass, range(num_passes)))
    sizes = summaries.filter("node IS NOT NULL").groupBy("node")
    sizes = sizes.agg(F.max("n_shingles").alias("size"), count("*").alias("copies"))
    sizes_by_bucket = sizes.withColumn("home", pmod("node", lit(buckets))).groupBy(
        "home"
    )
    shared_shingles = sizes_by_bucket.cogroup(
        shingle_counts.groupBy("bucket")
    ).applyInArrow(
        _collect_shared_shingles,
        "node bigint, size bigint, copies bigint, sets array<int>, shingles array<bigint>",
    )
    return (
        summaries.select("row_key.doc_id", "row_key", "n_shingles", "node"),
        shared_shingles,
    )


def _build_distinct_sets(alphabet: np.ndarray, width: int, texts: pa.Array):
    """Return each text's node (set hash) and a mapping from node to sorted, distinct shingles."""
    words, offsets = word_hashes(texts.to_pylist(), alphabet)
    nodes, shingle_sets = [], {}
    for start, stop in pairwise(offsets.tolist()):
        node = None
        if stop > start:
            shingles = np.sort(shingle_hashes(words[start:stop], width))
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            node = int(splitmix64(shingles.astype(np.uint64)).view(np.int64).sum())
            shingle_sets[node] = shingles
        nodes.append(node)
    return nodes, shingle_sets


def _concat_shingles(shingle_sets: dict[int, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *shingle_sets.values()])


def _summarize_documents(
    shingler: Shingler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document. Each block's first row also lists the block's frequent shingles."""
    for block in split_batches(batches, _BLOCK_BYTES):
        nodes, shingle_sets = shingler(block["text"])
        shingles, counts = np.unique(_concat_shingles(shingle_sets), return_counts=True)
        is_frequent = counts >= _MIN_BLOCK_FREQUENCY
        frequent = pa.StructArray.from_arrays(
            [shingles[is_frequent], counts[is_frequent]], ["shingle", "sets"]
        )
        yield pa.record_batch(
            {
                "row_key": block["row_key"],
                "n_shingles": pa.array(
                    [len(shingle_sets.get(node, ())) for node in nodes], pa.int64()
                ),
                "node": pa.array(nodes, pa.int64()),
                "recurring": to_list_array(
                    frequent, [0] + [len(frequent)] * len(nodes)
                ),
            }
        )


def _lookup_common_counts(common: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Look up each shingle's count in the sorted table of common shingles, or 0 if absent."""
    common_shingles, counts = common
    if not len(common_shingles):
        return np.zeros_like(shingles)
    indices = np.searchsorted(common_shingles[:-1], shingles)
    return np.where(common_shingles[indices] == shingles, counts[indices], 0)


def _pack_buckets(
    buckets: np.ndarray, nodes: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Pack entries into one row per bucket. Entries for the same node must be contiguous."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    blobs = {name: [] for name in ("nodes", "lengths", *values)}
    for indices in np.split(order, starts)[1:]:
        bucket_nodes = nodes[indices]
        run_starts = np.flatnonzero(
            np.append(True, bucket_nodes[1:] != bucket_nodes[:-1])
        )
        row = {
            "nodes": bucket_nodes[run_starts],
            "lengths": np.diff(run_starts, append=len(indices)),
        }
        for name, column in (
            row | {name: array[indices] for name, array in values.items()}
        ).items():
            blobs[name].append(
                column.astype(_PACKED_DTYPES[name], copy=False).tobytes()
            )
    columns = {name: pa.array(column, pa.binary()) for name, column in blobs.items()}
    return pa.table({"bucket": buckets[order[starts]]} | columns)


def _unpack_buckets(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(table[name].to_pylist()), _PACKED_DTYPES[name])
        for name in names
    ]


def _partition_shingles(
    shingler: Shingler,
    common: np.ndarray,
    buckets: int,
    share: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each set's shingles for counting, emitting only the buckets in ``share``."""
    for block in split_batches(batches, _BLOCK_BYTES):
        _, shingle_sets = shingler(block["text"])
        if shingle_sets:
            shingles = _concat_shingles(shingle_sets)
            nodes = np.repeat(
                np.fromiter(shingle_sets, np.int64),
                list(map(len, shingle_sets.values())),
            )
            # Common shingles are already counted, so they can be partitioned by node to avoid skew.
            bucket_ids = (
                np.where(_lookup_common_counts(common, shingles), nodes, shingles)
                % buckets
            )
            selected = np.flatnonzero(
                (bucket_ids >= share.start) & (bucket_ids < share.stop)
            )
            yield from _pack_buckets(
                bucket_ids[selected], nodes[selected], shingles=shingles[selected]
            ).to_batches()


def _count_bucket_shingles(
    common: np.ndarray, buckets: int, bucket: pa.Table
) -> pa.Table:
    """Count a bucket's shingles and repartition those found in at least two sets by node."""
    nodes, lengths, shingles = _unpack_buckets(bucket, "nodes", "lengths", "shingles")
    # Deduplicate by node: identical sets in different blocks each emit the same run.
    is_first = np.zeros(len(nodes), bool)
    is_first[np.unique(nodes, return_index=True)[1]] = True
    shingles = shingles[np.repeat(is_first, lengths)]

    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    common_counts = _lookup_common_counts(common, distinct).clip(max=2**31 - 1)
    set_counts = np.where(common_counts, common_counts, counts)[inverse]
    is_shared = set_counts > 1
    shared_nodes = np.repeat(nodes[is_first], lengths[is_first])[is_shared]
    return _pack_buckets(
        shared_nodes % buckets,
        shared_nodes,
        shingles=shingles[is_shared],
        sets=set_counts[is_shared],
    )


def _collect_shared_shingles(sizes: pa.Table, counted: pa.Table) -> pa.Table:
    """Attach each set's shared shingles, sorted by count then hash, and drop sets with none."""
    nodes, lengths, shingles, set_counts = _unpack_buckets(
        counted, "nodes", "lengths", "shingles", "sets"
    )
    sizes = sizes.drop_columns("home").sort_by("node")
    row_indices = np.repeat(np.searchsorted(sizes["node"].to_numpy(), nodes), lengths)
    order = np.lexsort((shingles, set_counts, row_indices))
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(sizes)))
    for name, values in ("sets", set_counts), ("shingles", shingles):
        sizes = sizes.append_column(name, to_list_array(values[order], offsets))
    return sizes.filter(np.diff(offsets) > 0)
