"""Text cleaning and matching. Every expression runs in time linear in the text length."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    when,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# ASCII file, group, record and unit separators, which Python also treats as whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_CODE_FENCE = "```"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, since upstream services use both for missing values."""
    return when(text != "", text)


def has_text(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return coalesce(text != "", lit(False))


def or_default(text: Column, default: str = "") -> Column:
    """Replace null or empty text with ``default``."""
    return coalesce(non_empty(text) if default else text, lit(default))


def strip(text: Column, blanks: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(blanks))


def strip_code_fence(reply: Column, blanks: str = WHITE_SPACE) -> Column:
    """Strip surrounding whitespace and the Markdown code fence from a model reply.

    If the reply starts with a fence, remove its first line (unless it is the only line) and
    everything from the last fence onward. Null input returns an empty string.
    """
    text = strip(or_default(reply), blanks)
    body = regexp_replace(text, r"\A[^\n]*+\n", "")
    fenced_content = regexp_replace(body, rf"(?s)\A(.*){_CODE_FENCE}.*", "$1")
    return when(text.startswith(_CODE_FENCE), strip(fenced_content, blanks)).otherwise(
        text
    )


def char_ngrams(text: Column, n: int) -> Column:
    """Return all overlapping n-grams of ``n`` code points, in order."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(sha2(text, 256)).substr(1, 16)


def figures(text: Column) -> Column:
    """Extract numbers as strings: ASCII digits with an optional fractional part."""
    return regexp_extract_all(text, lit(r"[0-9]+(?:\.[0-9]+)?"), 0)


def format_prompt_sections(**sections: Column) -> Column:
    """Build a prompt from titled sections, in argument order."""
    formatted = (
        concat(lit(f"## {title}\n"), or_default(body))
        for title, body in sections.items()
    )
    return concat_ws("\n\n", *formatted)
