"""Numeric helpers for rounding, averaging and strict parsing."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

MONEY = "decimal(18,6)"

# Flat rate used to estimate the cost of gateway tokens.
USD_PER_TOKEN = Decimal("0.0001")

_COUNT_PATTERN = r"\A[0-9]{1,9}\z"
_MONEY_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,6})?\z"
_GUARD_DIGITS = 9


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def round_half_up(value: Column, places: int) -> Column:
    """Round a double half up, compensating for floating-point error.

    The mean of 10.1 and 10.2 evaluates to 10.149999999999999. Rounding with guard digits first
    removes the error, so the tie rounds up to 10.2 regardless of summation order.
    """
    return F.round(F.round(value, places + _GUARD_DIGITS), places)


def decimal_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """Divide a decimal total by a count, returning an unrounded double or null for a zero count.

    Both operands are scaled to integers first, so equal means give equal doubles and ranking ties
    are preserved. Spark's ``avg`` would limit a decimal mean to four extra decimal places.
    """
    scale_factor = 10**scale
    return try_divide((total * scale_factor).cast("double"), count * scale_factor)


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int. Anything else, including padded text, is null."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse an unsigned amount with up to six decimal places as ``MONEY``, or null if invalid."""
    return when(text.rlike(_MONEY_PATTERN), text.try_cast(MONEY))


def token_cost(tokens: Column, usd_per_token: Decimal = USD_PER_TOKEN) -> Column:
    """Compute token cost at a flat rate with exact decimal arithmetic, then cast to double."""
    return (tokens * lit(usd_per_token)).cast("double")
