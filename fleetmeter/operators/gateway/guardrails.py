"""Detection of PII and blocked terms in logged prompts and replies."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_count, when

from fleetmeter.operators.basics import filter_without_pushdown


class Pattern(NamedTuple):
    """A regular expression with an optional substring prefilter.

    Every match must contain ``clue``; the regex is skipped for texts that do not contain it.
    """

    regex: str
    clue: str = ""

    def count(self, text: Column) -> Column:
        """Count non-overlapping matches, scanning left to right."""
        match_count = regexp_count(text, lit(self.regex))
        return when(text.contains(self.clue), match_count).otherwise(0)


# Matching only the last character before the @ finds the same addresses as matching the whole
# local part, and keeps the search linear on long unbroken text.
EMAIL = Pattern(r"[A-Za-z0-9._+-]@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", clue="@")

# A Japanese phone number with hyphens.
PHONE = Pattern(r"0[0-9]{1,3}-[0-9]{2,4}-[0-9]{4}", clue="0")

# Placeholder terms; each deployment passes its own blocklist.
BLOCKED_TERMS = ("grimvex", "ドクラマ")


def build_default_patterns(
    blocked_terms: Sequence[str] = BLOCKED_TERMS,
) -> dict[str, Pattern]:
    """Build patterns for emails, phone numbers and ``blocked_terms`` (ASCII case-insensitive)."""
    longest_first = sorted(filter(None, blocked_terms), key=len, reverse=True)
    terms_regex = "|".join(map(re.escape, longest_first)) or "(?!)"
    return {
        "emails": EMAIL,
        "phones": PHONE,
        "blocked_terms": Pattern(f"(?i){terms_regex}"),
    }


def count_pattern_matches(
    payload: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Count matches of each named pattern in the full text of every request and response.

    Returns one row per request and ``side`` with a match. Only the counts are shuffled, not the text.
    """
    texts = payload.selectExpr(
        "request_id",
        "stack(2, 'request', request_text, 'response', response_text) AS (side, text)",
    )
    counts = (
        pattern.count(col("text")).alias(name) for name, pattern in patterns.items()
    )
    has_match = sum(col(name) for name in patterns) > 0
    return filter_without_pushdown(
        texts.select("request_id", "side", *counts), has_match
    ).distinct()
