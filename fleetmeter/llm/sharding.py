"""Sharding with jump consistent hashing (Lamping and Veach, 2014), in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetmeter.operators.skew import add_row_number_by_range

# The LCG multiplier, 2862933555777941757, split as high * 2**32 + low. The low half is signed so
# that multiplying by either half of the state never overflows a bigint.
_MULTIPLIER_HIGH = 0x27BB2EE7
_MULTIPLIER_LOW = 0x87B0B0FD - 2**32
_LOW_32_MASK = 2**32 - 1

# A key needs about ln(n_shards) jumps. Even with 2**31 shards, the probability that any of the
# 2**64 keys needs this many is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, exactly matching the published algorithm."""
    if not 1 <= n_shards < 2**31:
        raise ValueError("shards must be between 1 and 2**31 - 1")

    def make_state(high: Column, low: Column, shard: Column) -> Column:
        return struct(
            high.bitwiseAND(_LOW_32_MASK).alias("high"),
            low.bitwiseAND(_LOW_32_MASK).alias("low"),
            shard.cast("long").alias("shard"),
        )

    def advance_lcg(state: Column, shard: Column) -> Column:
        low = state.low * _MULTIPLIER_LOW + 1
        cross_terms = (state.high * _MULTIPLIER_LOW, state.low * _MULTIPLIER_HIGH)
        return make_state(
            sum(c.bitwiseAND(_LOW_32_MASK) for c in cross_terms) + shiftright(low, 32),
            low,
            shard,
        )

    def jump(state: Column, _: Column) -> Column:
        next_shard = floor(
            (state.shard + 1) * (2.0**31 / (shiftright(state.high, 1) + 1))
        )
        return when(next_shard < n_shards, advance_lcg(state, next_shard)).otherwise(
            state
        )

    initial_state = advance_lcg(
        make_state(shiftrightunsigned(key, 32), key, lit(0)), lit(0)
    )
    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(jumps, initial_state, jump, lambda state: state.shard.cast("int"))


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a stable key.

    Adding a shard moves a proportional fraction of the keys, all to the new shard. The key is
    hashed as a string, so its shard is unchanged if its type changes from int to bigint or string.
    """
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in key order.

    Rows with the same key, including null, share a shard and get consecutive slots, ordered by a
    hash of their other columns. Existing ``shard`` and ``slot`` columns are replaced, and all other
    columns are preserved regardless of type. Empty input produces an empty result.
    """
    input_df = docs.drop("shard", "slot")
    hashable_cols = [
        input_df[f"`{name}`"] for name, dtype in input_df.dtypes if "map<" not in dtype
    ]
    packed_df = input_df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), n_shards).alias("shard"),
        col(key).alias("key"),
        xxhash64(*hashable_cols).alias("content"),
        # Identical rows are interchangeable, so split them by input partition id to avoid skew.
        spark_partition_id().alias("task"),
    )
    numbered_df = add_row_number_by_range(
        packed_df, ["shard"], ["key", "content", "task"], "place"
    )
    return numbered_df.select("row.*", "shard", (col("place") - 1).alias("slot"))
