"""An exact Jaccard self-join on word shingles, by adaptive multi-match prefixes.

With all shingles ordered from rare to common, two sets that are similar enough share a shingle
within their *prefixes*, their first ``size - ceil(threshold * size) + 1`` shingles. Lengthening
both prefixes by ``k`` guarantees ``k`` more shared shingles (Wang, Li and Feng, 2012). Each set
takes the length with the lowest estimated cost, and a pair is verified only if its prefixes have
as many matches as the shorter extension guarantees.

No pair is ever a row. Sets that share a prefix shingle form *packs* of bounded size, a task
compares one pack with itself or with the part of another that it meets, and it reports one row per
set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fleetmeter.llm.batches import lengths_to_offsets, flatten_list_array, concat_ranges
from fleetmeter.llm.components import (
    TILE_LINKS_SCHEMA,
    summarize_tile_links,
    with_components,
)
from fleetmeter.llm.selection import join_decisions, row_key, unique_column_name
from fleetmeter.llm.shingle_sets import find_shared_shingles
from fleetmeter.operators.skew import fan_out_join, measured, repartition_by_key
from fleetmeter.sources.workspace import materialize, materialize_and_release

# Towards the size of a pack, a set counts as one for each so many shingles.
_SHINGLES_PER_PLACE = 1000
_MATRIX_COLUMNS = 8192
_NO_LEADER = 0


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    count_links: bool = True,
    max_matches: int = 8,
    pack_sets: int = 500,
    common_sets: int = 1000,
    count_passes: int = 2,
) -> DataFrame:
    """Link the rows of ``(doc_id, text)`` whose shingle sets reach the Jaccard ``threshold``.

    Returns for each row ``doc_id, row_key, n_shingles, node, n_links, component_id``: the number of
    other rows that it links with, and the smallest id that it reaches, its own included. ``node``
    names the component even if it has no id. Words stand between ASCII white space, with A to Z
    lowered. Shingles and sets are told apart by 64-bit hashes; nothing else is approximate.

    A text shorter than a shingle is one shingle. Null and blank texts have none and link with
    nothing. Repeated rows link like any copies, a shared id links nothing, and a null id is a
    component's only if it has no other. An empty table gives an empty result.

    Counting links takes work in proportion to their number. Without ``count_links`` there is no
    ``n_links``, and a crowd of near copies of one text takes work in proportion to its size.
    The other keyword arguments shape the plan and never the result. Each of the ``count_passes``
    reads the texts again and shuffles its share of the shingles, so more passes need less disk.
    """
    limit = Fraction(threshold).limit_denominator(10**6)
    if not 0 < limit <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if count_passes < 1:
        raise ValueError("count_passes must be at least 1")
    rows, shared = find_shared_shingles(docs, shingle_words, common_sets, count_passes)
    sets = materialize_and_release(_with_prefixes(shared, limit, max_matches))

    members = _assign_anchors(sets)
    followers = members.select("node", "leader").limit(0)
    if not count_links:
        followers = _find_followers(
            members.filter(col("crowd") > pack_sets), sets, limit
        )
    members = (
        members.drop("leader")
        .join(followers, "node", "left")
        .fillna({"leader": _NO_LEADER})
    )

    packed = sets.join(measured(_assign_packs(members, pack_sets)), "node")
    tiles = repartition_by_key(_assign_tiles(packed), "tile").groupBy("tile")
    links = tiles.applyInArrow(
        lambda tile: _compare_tile(limit, tile), TILE_LINKS_SCHEMA
    )
    follows = followers.selectExpr("explode(array(node, leader))", "leader", "1L")
    result = with_components(rows, "doc_id", links.union(follows))
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row of each component of ``jaccard_join``, with all its columns.

    That is the row with the smallest id, null last; of rows with the same id and text, any one.
    Texts without words link with nothing, so they all stay.
    """
    rows = jaccard_join(docs, threshold, shingle_words, count_links=False).filter(
        "n_shingles > 0"
    )
    keys = materialize(rows.groupBy("node", "row_key").count())
    rank = struct(isnull("row_key.doc_id"), "row_key")
    groups = keys.groupBy("node").agg(
        F.min(rank).row_key.alias("stays"), F.sum("count").alias("rows")
    )
    judged = materialize(keys.join(measured(groups.filter("rows > 1")), "node"))

    surplus = judged.filter("row_key != stays OR count > 1").select("row_key")
    kept = join_decisions(docs, row_key(), surplus, "left_anti")
    repeated = judged.filter("row_key = stays AND count > 1").select("row_key")
    if repeated.isEmpty():
        return kept
    key = unique_column_name(docs, "row_key")
    repeats = join_decisions(docs, row_key(), repeated, "left_semi").withColumn(
        key, row_key()
    )
    return kept.union(repeats.dropDuplicates([key]).drop(key))


def _meets_threshold(overlap, first_size, second_size, limit: Fraction):
    """The test of the threshold in integers, for columns and arrays alike."""
    return (
        overlap * limit.denominator
        >= (first_size + second_size - overlap) * limit.numerator
    )


def _prefix_shingles() -> Column:
    return F.slice("shingles", 1, col("prefix"))


def _with_prefixes(sets: DataFrame, limit: Fraction, max_matches: int) -> DataFrame:
    """The sets that can have a partner, with their ``prefix`` length and required ``matches``.

    Unshared shingles come first in the order and match nothing, so they only shorten the prefix.
    A prefix with ``m`` required matches costs its postings to read, and at most one in ``m`` of
    those can be a candidate, which costs the size of the set to verify.
    """
    needed = (
        f"(size * {limit.numerator} + {limit.denominator - 1}) div {limit.denominator}"
    )
    ordered = sets.selectExpr(
        "*", f"int({needed}) AS needed", "size(shingles) - needed AS spare"
    )
    ordered = ordered.filter("spare >= 0")

    def cost(matches: Column) -> Column:
        prefix = F.slice("sets", 1, col("spare") + matches)
        postings = aggregate(prefix, lit(0.0), lambda total, sets: total + sets - 1)
        return struct(postings * (1 + col("size") / matches), matches.alias("matches"))

    choices = sequence(lit(1), least("needed", lit(max_matches)))
    chosen = ordered.withColumn("matches", array_min(transform(choices, cost)).matches)
    return chosen.selectExpr(
        "node", "size", "copies", "shingles", "spare + matches AS prefix", "matches"
    )


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Each set's ``anchor``: the shingle of its prefix that is in the most prefixes, if in two.

    ``crowd`` is that number, and ``leader`` the most ordinary set there: the one with the largest
    share of shared shingles, which among near copies tends to be the original.
    """
    postings = sets.select(
        "node",
        (-size("shingles") / col("size")).alias("oddness"),
        (-col("copies")).alias("rarity"),
        ceil(size("shingles") / _SHINGLES_PER_PLACE).alias("places"),
        explode(_prefix_shingles()).alias("anchor"),
    )
    leader = min_by("node", struct("oddness", "rarity", "node")).alias("leader")
    lists = (
        postings.groupBy("anchor")
        .agg(count("*").alias("crowd"), leader)
        .filter("crowd > 1")
    )
    best = F.max(struct("crowd", "anchor", "leader")).alias("best")
    anchored = (
        postings.join(measured(lists), "anchor").groupBy("node", "places").agg(best)
    )
    return materialize_and_release(anchored.select("node", "places", "best.*"))


def _find_followers(members: DataFrame, sets: DataFrame, limit: Fraction) -> DataFrame:
    """``node, leader`` of those members that are verified to link with their leader.

    Two followers of one leader are connected through it, so they need not be compared.
    """
    crowded = members.select("node", "leader")
    leaders = sets.selectExpr(
        "node AS leader", "size AS led_size", "shingles AS led_shingles"
    )
    leaders = leaders.join(
        measured(crowded.select("leader").distinct()), "leader", "left_semi"
    )
    pairs = sets.join(measured(crowded), "node").join(leaders.hint("merge"), "leader")
    overlap = size(array_intersect("shingles", "led_shingles")).cast("long")
    following = pairs.filter(
        _meets_threshold(overlap, col("size"), col("led_size"), limit)
    )
    return measured(following.select("node", "leader"))


def _assign_packs(members: DataFrame, pack_sets: int) -> DataFrame:
    """``node, pack, leader``: the sets of one anchor and leader, cut into packs by hash."""
    sizes = members.groupBy("anchor", "leader").agg(
        ceil(F.sum("places") / pack_sets).alias("n")
    )
    split = members.join(measured(sizes.filter("n > 1")), ["anchor", "leader"], "left")
    return split.selectExpr(
        "node", "xxhash64(anchor, leader, pmod(node, n)) AS pack", "leader"
    )


def _assign_tiles(packed: DataFrame) -> DataFrame:
    """Each set in the ``tile`` of its pack, and in that with every pack that its prefix meets."""
    lists = packed.select(
        "pack", "leader", explode(_prefix_shingles()).alias("shingle")
    ).distinct()
    lists = materialize_and_release(lists)
    camps = lists.groupBy("shingle", col("leader").alias("sought"))
    camps = camps.agg(F.min("pack").alias("first"), F.max("pack").alias("last"))
    foreign = f"(leader = {_NO_LEADER} OR leader != sought) AND (pack != first OR pack != last)"
    seekers = materialize_and_release(lists.join(camps, "shingle").filter(foreign))

    seeking = seekers.selectExpr("xxhash64(shingle, sought) AS camp", "pack", "shingle")
    sought = seekers.selectExpr(
        "xxhash64(shingle, leader) AS camp", "pack AS other"
    ).distinct()
    meetings = fan_out_join(seeking, sought, "camp", ("pack", "other")).filter(
        "pack != other"
    )
    meetings = meetings.groupBy("pack", "other").agg(
        collect_list("shingle").alias("through")
    )

    away = packed.join(meetings, "pack").filter(
        arrays_overlap(_prefix_shingles(), "through")
    )
    visits = away.drop("through").unionByName(packed.withColumn("other", col("pack")))
    tile = xxhash64(least("pack", "other"), greatest("pack", "other"))
    return visits.withColumn("tile", tile).drop("leader")


def _compare_tile(limit: Fraction, tile: pa.Table) -> pa.Table:
    """Filter the pairs of a tile by size and prefix matches, and verify the rest."""
    pack = tile["pack"].to_numpy()
    other = tile["other"].to_numpy()
    left = tile.filter(pack <= other)
    right = tile.filter(pack >= other)

    def crossed(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[name].to_numpy()[:, None], right[name].to_numpy()[None, :]

    sizes = crossed("size")
    once = np.not_equal(*crossed("pack")) | np.less(*crossed("node"))
    candidates = once & _meets_threshold(np.minimum(*sizes), *sizes, limit)
    prefixes = left["prefix"].to_numpy(), right["prefix"].to_numpy()
    candidates &= _count_overlaps(left, right, *prefixes) >= np.minimum(
        *crossed("matches")
    )
    wholes = sizes[0][:, 0] * candidates.any(axis=1), sizes[1][0] * candidates.any(
        axis=0
    )
    linked = candidates & _meets_threshold(
        _count_overlaps(left, right, *wholes), *sizes, limit
    )
    return summarize_tile_links(linked, left, right)


def _count_overlaps(left: pa.Table, right: pa.Table, *taken: np.ndarray) -> np.ndarray:
    """How many shingles each pair has in common, among the first ``taken`` of each set."""
    sides = []
    for sets, most in zip((left, right), taken):
        shingles, lengths = flatten_list_array(sets["shingles"])
        used = np.minimum(lengths, most)
        shingles = shingles[concat_ranges(lengths_to_offsets(lengths)[:-1], used)]
        sides.append((shingles, np.repeat(np.arange(len(sets)), used)))

    overlaps = np.zeros((len(left), len(right)), np.int64)
    on_both = np.intersect1d(sides[0][0], sides[1][0])
    for start in range(0, len(on_both), _MATRIX_COLUMNS):
        columns = on_both[start : start + _MATRIX_COLUMNS]
        matrices = [
            np.zeros((rows, len(columns)), np.float32) for rows in overlaps.shape
        ]
        for matrix, (shingles, owners) in zip(matrices, sides):
            places = np.searchsorted(columns[:-1], shingles)
            held = columns[places] == shingles
            matrix[owners[held], places[held]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
