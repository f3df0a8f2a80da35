"""License detection using the Dice coefficient over word bigrams, in pure Spark SQL.

A license is usually a small part of a document, so templates are compared with several candidate
passages: each sentence, each line, the full text, and a template-length window wherever a long
template's opening words occur. In addition, every template, however short, is compared with each
sliding window of its own length that could match, so a notice is detected at any position.
The scan is a single projection with no shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetmeter.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetmeter.sources.tables import load_records

_LINE_END_PATTERN = r"[\n\r]+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+(?![\s\d])|\n\s*\n"
_TEMPLATE_SCHEMA = "array<struct<license: string, bigrams: array<bigint>>>"
_SEARCH_TEMPLATE_SCHEMA = (
    "array<struct<license: string, bigrams: array<bigint>, length: int, needed: int>>"
)

# Templates with at least this many bigrams may span multiple sentences and lines.
_LONG_TEMPLATE_THRESHOLD = 25
# Number of leading bigrams used as anchors when searching for a long template.
_OPENING_BIGRAMS = 4
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect licenses in ``(doc_id, text)`` rows and return ``doc_id, license, dice, licenses``.

    Each passage matches the template with the highest Dice coefficient, provided it meets the
    threshold. ``license`` and ``dice`` describe the document's best match, with ties broken by
    longer template and then by name. ``licenses`` lists all matches, sorted by name. Related
    licenses have nearly identical wording, so a window that mostly overlaps a better-scoring one
    is suppressed.

    Matching ignores case, punctuation and the "licence"/"license" spelling. If nothing matches,
    including for null or empty text, ``license`` and ``dice`` are null and the list is empty. Each
    input row produces one output row, regardless of text length or null or duplicate ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_rows = _compute_template_bigrams(docs.sparkSession, templates)
    # Two sets can meet the threshold only if their size ratio (smaller / larger) is at least this.
    min_ratio = threshold / (2 - threshold) - _EPSILON

    def find_matches(bigrams: Column) -> Column:
        candidates = transform(
            _passage_bigrams(col("text"), bigrams, template_rows),
            lambda passage_group: _best_match(passage_group, template_rows, min_ratio),
        )
        candidates = concat(
            candidates,
            _find_window_matches(bigrams, template_rows, min_ratio, threshold),
        )
        matches = sort_array(
            F.filter(candidates, lambda match: -match.minus_dice >= threshold)
        )
        return when(
            exists(
                bigrams,
                _isin_predicate(_select_prefilter_bigrams(template_rows, min_ratio)),
            ),
            matches,
        )

    scanned_df = docs.select(
        "doc_id", _let(_bigrams(col("text")), find_matches).alias("found")
    )
    top_match = get("found", 0)
    license_names = sort_array(array_distinct("found.license"))
    return scanned_df.select(
        "doc_id",
        top_match.license.alias("license"),
        (-top_match.minus_dice).alias("dice"),
        coalesce(license_names, array()).alias("licenses"),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``func`` references it."""
    return transform(array(value), func)[0]


def _words(text: Column) -> Column:
    normalized = replace(lower(coalesce(text, lit(""))), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(
    text: Column, combine: Callable[[Column, Column], Column] = xxhash64
) -> Column:
    def combine_adjacent(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        first_words = F.slice(words, 1, count)
        second_words = F.slice(words, 2, count)
        return zip_with(
            first_words, second_words, lambda first, second: combine(first, second)
        )

    return _let(_words(text), combine_adjacent)


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list:
    """Compute template bigrams with the same expression that is used for documents."""
    templates_df = load_records(
        spark, templates, {"license": "string", "text": "string"}
    )
    char_counts = _bigrams(
        col("text"), lambda first, second: length(first) + length(second)
    )
    bigrams_df = templates_df.select(
        "license", _bigrams(col("text")).alias("bigrams"), char_counts.alias("letters")
    )
    return [row for row in bigrams_df.collect() if row.bigrams]


def _select_prefilter_bigrams(template_rows: list, min_ratio: float) -> set[int]:
    """Select prefilter bigrams such that every matching passage contains at least one.

    A match can miss only a few of a template's bigrams, so selecting one more than that is enough.
    The longest bigrams are used because they are the least likely to occur in ordinary prose.
    """
    selected = set()
    for template in template_rows:
        char_counts = dict(zip(template.bigrams, template.letters))
        max_missing = len(char_counts) - math.ceil(min_ratio * len(char_counts))
        selected.update(
            sorted(char_counts, key=char_counts.get, reverse=True)[: max_missing + 1]
        )
    return selected


def _isin_predicate(values: set[int]) -> Callable[[Column], Column]:
    return lambda value: value.isin(sorted(values))


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _passage_bigrams(text: Column, bigrams: Column, template_rows: list) -> Column:
    """Return the bigram set of each candidate passage, given the text's ordered bigrams."""
    delimiters = (
        _LINE_END_PATTERN,
        _SENTENCE_END_PATTERN,
        f"{_LINE_END_PATTERN}|{_SENTENCE_END_PATTERN}",
    )
    segments = array_distinct(
        concat(*(split(text, delimiter) for delimiter in delimiters))
    )

    anchors = [
        {"bigram": bigram, "place": position, "length": len(template.bigrams)}
        for template in template_rows
        if len(template.bigrams) >= _LONG_TEMPLATE_THRESHOLD
        for position, bigram in enumerate(template.bigrams[:_OPENING_BIGRAMS])
    ]
    anchor_lookup = _typed_literal(
        anchors, "array<struct<bigram: bigint, place: int, length: int>>"
    )
    is_anchor = _isin_predicate({anchor["bigram"] for anchor in anchors})

    def extract_windows(bigram: Column, position: Column) -> Column:
        matching_anchors = F.filter(
            anchor_lookup, lambda anchor: anchor.bigram == bigram
        )
        windows = transform(
            matching_anchors,
            lambda a: F.slice(
                bigrams, greatest(position - a.place, lit(0)) + 1, a.length
            ),
        )
        return when(is_anchor(bigram), windows)

    # Windows anchored at the same position are grouped so that only the best one counts.
    passages = array_append(
        transform(segments, lambda segment: _bigrams(segment)), bigrams
    )
    window_groups = F.filter(
        transform(bigrams, extract_windows), lambda group: group.isNotNull()
    )
    groups = concat(transform(passages, lambda passage: array(passage)), window_groups)
    return transform(
        groups, lambda group: transform(group, lambda p: array_distinct(p))
    )


def _best_match(passages: Column, template_rows: list, min_ratio: float) -> Column:
    """Return the best size-compatible template match across passages (best sorts first)."""
    template_sets = [
        {"license": row.license, "bigrams": sorted(set(row.bigrams))}
        for row in template_rows
    ]

    def match_passage(passage: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            sizes = size(passage), size(template.bigrams)
            return least(*sizes) >= greatest(*sizes) * min_ratio

        candidates = F.filter(
            _typed_literal(template_sets, _TEMPLATE_SCHEMA), has_compatible_size
        )
        return array_min(
            transform(candidates, lambda template: _score_passage(passage, template))
        )

    in_prefilter = _isin_predicate(_select_prefilter_bigrams(template_rows, min_ratio))
    return array_min(
        transform(F.filter(passages, lambda p: exists(p, in_prefilter)), match_passage)
    )


def _score_passage(passage: Column, template: Column) -> Column:
    template_size = size(template.bigrams)
    intersection_size = size(array_intersect(passage, template.bigrams))
    return struct(
        (-2 * intersection_size / (size(passage) + template_size)).alias("minus_dice"),
        (-template_size).alias("minus_size"),
        template.license.alias("license"),
    )


def _find_window_matches(
    bigrams: Column, template_rows: list, min_ratio: float, threshold: float
) -> Column:
    """Match each template against sliding windows of its own length across the text."""
    search_templates = [
        {
            "license": row.license,
            "bigrams": sorted(set(row.bigrams)),
            "length": len(row.bigrams),
            "needed": max(math.ceil(min_ratio * len(set(row.bigrams))), 1),
        }
        for row in template_rows
    ]
    is_template_bigram = _isin_predicate(
        {bigram for row in template_rows for bigram in row.bigrams}
    )
    hit_positions = array_compact(
        transform(bigrams, lambda b, pos: when(is_template_bigram(b), pos))
    )

    def score_window(template: Column, start: Column) -> Column:
        passage = array_distinct(F.slice(bigrams, start + 1, template.length))
        match = _let(passage, lambda passage: _score_passage(passage, template))
        return struct(
            start.alias("start"), template.length.alias("length"), match.alias("match")
        )

    def match_template(template: Column, positions: Column) -> Column:
        hits = F.filter(
            positions, lambda pos: array_contains(template.bigrams, bigrams[pos])
        )
        starts = _let(
            hits, lambda hits: _candidate_window_starts(hits, template, size(bigrams))
        )
        windows = transform(starts, lambda start: score_window(template, start))
        return _let(
            F.filter(windows, lambda w: -w.match.minus_dice >= threshold),
            _suppress_overlapping_matches,
        )

    def filter_templates(text_bigrams: Column) -> Column:
        return F.filter(
            _typed_literal(search_templates, _SEARCH_TEMPLATE_SCHEMA),
            lambda t: size(array_intersect(text_bigrams, t.bigrams)) >= t.needed,
        )

    def match_all_templates(positions: Column) -> Column:
        candidates = _let(
            array_distinct(transform(positions, lambda pos: bigrams[pos])),
            filter_templates,
        )
        return sort_array(
            flatten(transform(candidates, lambda t: match_template(t, positions)))
        )

    return _let(
        _let(_let(hit_positions, match_all_templates), _best_match_per_window),
        _suppress_overlapping_matches,
    ).match


def _candidate_window_starts(
    hits: Column, template: Column, text_length: Column
) -> Column:
    """Return the sorted start positions of windows with enough template bigrams to match.

    ``hits`` holds the positions of those bigrams. Each window is generated from its first hit.
    """

    def get_starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + template.needed - 1)
        min_start = (
            greatest(get(hits, index - 1), last_required_hit - template.length, lit(-1))
            + 1
        )
        max_start = least(hit, text_length - template.length)
        return when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            sequence(min_start, max_start),
        )

    return flatten(array_compact(transform(hits, get_starts_for_hit)))


def _best_match_per_window(stretches: Column) -> Column:
    """Deduplicate sorted window matches, keeping the best for each start and length."""

    def is_first(current: Column, index: Column) -> Column:
        previous = get(stretches, index - 1)
        return (
            previous.isNull()
            | (previous.start != current.start)
            | (previous.length != current.length)
        )

    return F.filter(stretches, is_first)


def _suppress_overlapping_matches(stretches: Column) -> Column:
    """Drop windows more than half covered by a better match. Input must be sorted and distinct."""

    def suppresses(other: Column, current: Column) -> Column:
        stop = least(current.start + current.length, other.start + other.length)
        overlap = stop - greatest(current.start, other.start)
        return (2 * overlap > current.length) & (other.match < current.match)

    def suppress_within(radius: Column) -> Column:
        def should_keep(current: Column, index: Column) -> Column:
            neighbors = F.slice(
                stretches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(neighbors, lambda other: suppresses(other, current))

        return F.filter(stretches, should_keep)

    # At most one window of each length starts at a position, which bounds the search radius.
    lengths = stretches.length
    return _let(array_max(lengths) * size(array_distinct(lengths)), suppress_within)
