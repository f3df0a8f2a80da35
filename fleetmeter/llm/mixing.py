"""Mix sources to target weights under an exact word budget, in pure Spark SQL.

Each document gets a hash-based sampling key. A source is repeated for as many full epochs as its
target allows. The remaining budget is allocated to its documents in key order using a distributed
prefix sum, and the boundary document is truncated to the exact word count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from fleetmeter.llm.prefix_sums import with_prefix_sums
from fleetmeter.llm.selection import join_decisions, unique_column_name
from fleetmeter.sources.workspace import materialize

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling the pattern over sources by code point, nulls last."""
    sources_df = docs.select("source").distinct()
    flagged_df = sources_df.select(
        "source", isnull("source").alias("unnamed"), lit(1).alias("one")
    )
    indexed_df = with_prefix_sums(flagged_df, None, ["unnamed", "source"], ["one"])
    weights = lit([float(weight) for weight in pattern])
    pattern_index = (col("one_before") % len(pattern)).cast("int")
    return indexed_df.select("source", weights[pattern_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each ``(doc_id, text, source)`` row.

    The total budget, ``share`` times the corpus size, is split across sources by ``weights``, given
    as ``(source, weight)``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed. Returns ``doc_id, source, draw, size, source_size, target, taken``,
    where ``taken`` sums to each source's target, rounded to a whole word.

    Null text has size 0 and is never sampled. A null source is treated as a separate source, and a
    source without a positive weight has target 0. Duplicate rows are counted individually. The
    result depends on the rows and the seed, not on row order, and is empty for empty input.
    """
    word_count = coalesce(
        regexp_count("text", lit(f"{_WORD_CHARACTER}+")), lit(0)
    ).cast("long")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", _sampling_key(seed), word_count.alias("size"))
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = _compute_source_targets(source_sizes_df, weights, share, max_epochs)
    cumulative_df = with_prefix_sums(doc_sizes_df, "source", ["draw"], ["size"])

    max_budget = floor(col("source_size") * max_epochs)
    budgets_df = targets_df.withColumn(
        "budget", least(F.round("target").cast("long"), max_budget)
    )
    divisor = "greatest(source_size, 1)"
    return join_decisions(cumulative_df, col("source"), budgets_df, "inner").selectExpr(
        *doc_sizes_df.columns,
        "source_size",
        "target",
        f"""(budget div {divisor}) * size
            + least(size, greatest(budget % {divisor} - size_before, 0)) AS taken""",
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus described by ``plan_mix``, with one row per sampled copy of a document.

    All columns are preserved. At most one row per source has its ``text`` truncated to meet the
    budget, and documents without words are dropped. Only one cutoff key per source is joined back,
    which avoids shuffling the text.
    """
    cutoff_col = unique_column_name(docs, "cut")
    remaining_col = unique_column_name(docs, "left")
    cutoffs_df = _compute_epoch_cutoffs(
        plan_mix(docs, weights, share, max_epochs, seed)
    ).toDF("source", cutoff_col)
    joined_df = join_decisions(docs, col("source"), cutoffs_df, "inner")
    cutoff = col(cutoff_col)

    n_copies = cutoff.epochs + when(
        _sampling_key(seed) < cutoff.last.draw, 1
    ).otherwise(0)
    full_copies_df = joined_df.filter(col("text").rlike(_WORD_CHARACTER)).withColumn(
        remaining_col, explode(array_repeat(lit(0), n_copies.cast("int")))
    )
    # Duplicates of the boundary row share its sampling key, so keep one to represent them all.
    boundary_df = joined_df.filter(
        _sampling_key(seed) == cutoff.last.draw
    ).dropDuplicates(["source"])
    remainder_df = boundary_df.withColumn(
        remaining_col,
        explode(sequence(cutoff.last.words, lit(1), -cutoff.last["size"])),
    )
    truncated_text = when(
        col(remaining_col) < cutoff.last["size"],
        _first_words(col("text"), col(remaining_col)),
    )
    remainder_df = remainder_df.withColumn(
        "text", truncated_text.otherwise(col("text"))
    )
    return full_copies_df.union(remainder_df).drop(cutoff_col, remaining_col)


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _compute_source_targets(
    source_sizes_df: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget across capped sources by water-filling on words per unit of weight.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are
    saturated gives a lower bound on the water level, which is exact for the first unsaturated one.
    """
    positive_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_df = join_decisions(
        source_sizes_df, col("source"), positive_weights_df, "left"
    )
    weighted_df = materialize(
        weighted_df.withColumn("cap", col("source_size") * float(max_epochs))
    )
    total_words, total_weight = (
        total or 0
        for total in weighted_df.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    saturation_df = weighted_df.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    saturation_df = with_prefix_sums(
        saturation_df, None, ["full_at", "source"], ["cap", "weight"]
    )
    remaining_weight = greatest(total_weight - col("weight_before"), "weight")
    water_level = saturation_df.agg(
        F.max((share * total_words - col("cap_before")) / remaining_weight)
    ).first()[0]
    target = least("cap", coalesce("weight", lit(0)) * (water_level or 0.0))
    return weighted_df.select("source", "source_size", target.alias("target"))


def _compute_epoch_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Return each source's full epoch count and the last key sampled in its partial epoch."""
    keys_df = plan_df.filter("size > 0").groupBy("source", "draw", "size")
    keys_df = materialize(
        keys_df.agg(F.sum("taken").alias("taken"), F.sum("size").alias("offered"))
    )
    epochs_df = keys_df.groupBy("source").agg(
        expr("sum(taken) div sum(offered)").alias("epochs")
    )
    partial_words = (col("taken") - col("epochs") * col("offered")).alias("words")
    last_key = F.max(
        when(partial_words > 0, struct("draw", "size", partial_words))
    ).alias("last")
    per_source = join_decisions(keys_df, col("source"), epochs_df, "inner").groupBy(
        "source", "epochs"
    )
    return per_source.agg(last_key).select("source", struct("epochs", "last"))


def _first_words(text: Column, count: Column) -> Column:
    word_end_pattern = f"(?<={_WORD_CHARACTER})(?=[\\x20\\x09-\\x0D])"
    return array_join(F.slice(split(text, word_end_pattern), 1, count.cast("int")), "")
