"""Deterministic pseudo-random values for sampling.

Values are derived from a hash of the row's key, so unlike ``rand`` they do not depend on
partitioning, row order or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def draw(*keys: Column, seed: int = 0) -> Column:
    """Return a pseudo-random number in [0, 1) determined by the keys and seed."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def is_sampled(key: Column, rate: float, seed: int = 0) -> Column:
    """Return true for about ``rate`` of all keys. A higher rate selects a superset of the keys."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a sample rate lies between 0 and 1, got {rate}")
    return draw(key, seed=seed) < rate
