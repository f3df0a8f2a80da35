"""Tests for column expressions, covering edge cases and parity with plain Python."""

import json
import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, floor

from fleetmeter.functions import draws, numbers, records, text, times
from fleetmeter.sources.tables import load_records


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate(expr_fn, values, dtype="string"):
        df = load_records(spark, [[value] for value in values], {"value": dtype})
        return dict(
            zip(values, (row[0] for row in df.select(expr_fn(df[0])).collect()))
        )

    return evaluate


def test_parse_count_accepts_one_to_nine_ascii_digits(apply):
    invalid = [
        "",
        " 1",
        "1\n",
        "-1",
        "+1",
        "1,024",
        "1.0",
        "１２",
        "1234567890",
        "None",
        None,
    ]
    expected = {"0": 0, "007": 7, "999999999": 999_999_999} | dict.fromkeys(invalid)
    assert apply(numbers.parse_count, expected) == expected


def test_parse_money_accepts_up_to_twelve_digits_and_six_decimals(apply):
    valid = ["0", "12.5", "999999999999.999999"]
    invalid = [
        "nan",
        ".5",
        "5.",
        "1e-3",
        "0.1234567",
        "1000000000000",
        "-1",
        "1.0\n",
        None,
    ]
    expected = {value: Decimal(value) for value in valid} | dict.fromkeys(invalid)
    assert apply(numbers.parse_money, expected) == expected


def test_parse_iso_time_requires_valid_timestamp_in_strict_format(apply):
    invalid = [
        *("2026-02-30T01:02:03", "2026-01-01T24:00:00", "2026-01-01T23:59:60"),
        *("2026-01-01 01:02:03", "2026-1-01T01:02:03", "2026-01-01T01:02:03Z"),
        *(
            "2026-01-01T01:02:03.",
            "2026-01-01T01:02:03.1234567",
            "2026-01-01T01:02:03\n",
        ),
    ]
    expected = dict.fromkeys(invalid) | {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2026-01-01T01:02:03.5": datetime(2026, 1, 1, 1, 2, 3, 500_000),
    }
    assert apply(times.parse_iso_time, expected) == expected


def test_parse_log_time_rejects_fractional_seconds(apply):
    expected = dict.fromkeys(
        ["2026-01-01 01:02:03.5", "2026-01-01T01:02:03", "2026-01", ""]
    )
    expected["2026-01-01 01:02:03"] = datetime(2026, 1, 1, 1, 2, 3)
    assert apply(times.parse_log_time, expected) == expected


def test_period_start_floors_and_returns_null_when_out_of_range(apply):
    expected = {
        1_700_000_000_999: datetime(2023, 11, 14, 22, 13, 20),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
        -(2**63): None,
    }
    assert (
        apply(lambda millis: times.period_start(millis, 1), expected, "bigint")
        == expected
    )


def test_round_half_up_tolerates_floating_point_error(apply):
    expected = {(10.1 + 10.2) / 2: 10.2, 10.149999: 10.1, -0.25: -0.3, None: None}
    assert (
        apply(lambda value: numbers.round_half_up(value, 1), expected, "double")
        == expected
    )


def test_finite_or_null_replaces_nan_and_infinity(apply):
    expected = {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308}
    assert apply(numbers.finite_or_null, expected, "double") == expected


def test_strip_removes_only_surrounding_unicode_whitespace(apply):
    stripped = "\N{ZERO WIDTH SPACE}a b"
    padded = text.WHITE_SPACE + stripped + text.WHITE_SPACE
    assert text.WHITE_SPACE.isspace() and len(text.WHITE_SPACE) == 25
    assert apply(text.strip, [padded]) == {padded: stripped}


def test_strip_code_fence(apply):
    expected = {
        None: "",
        "\N{IDEOGRAPHIC SPACE}SELECT 1 \n": "SELECT 1",
        "```sql\nselect 1\n```": "select 1",
        "```sql\r\nSELECT 1": "SELECT 1",
        "```\nSELECT 1;\n```\nHope this helps.": "SELECT 1;",
        "```\nSELECT 1\n```\n```\nSELECT 2\n```": "SELECT 1\n```\n```\nSELECT 2",
        "```\nSELECT `a`````": "SELECT `a``",
        "```\nSELECT '$1\\'\n```": "SELECT '$1\\'",
        "```SELECT 1```": "```SELECT 1",
        "```": "",
        "Try:\n```\nSELECT 1\n```": "Try:\n```\nSELECT 1\n```",
    }
    assert apply(text.strip_code_fence, expected) == expected


def test_char_ngrams_split_on_code_points(apply):
    samples = ["", "ab", "abc", "🚗🔋", "a🚗\n🔋東京", "🚗🚗🚗🚗"]
    expected = {
        value: [value[i : i + 3] for i in range(len(value) - 2)] for value in samples
    }
    assert apply(lambda value: text.char_ngrams(value, 3), samples) == expected


def test_figures_are_matched_greedily(apply):
    expected = {"1.2.3 or 5. and ５ km/h, v10.50": ["1.2", "3", "5", "10.50"]}
    assert apply(text.figures, expected) == expected


def test_to_json_lines_matches_python_on_ragged_rows(spark):
    rng = random.Random(1)

    def random_list(pool, max_size):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(pool, k=rng.randint(0, max_size))
        )

    def serialize_row(names, values):
        record = {
            name: value
            for name, value in zip(names or [], values or [])
            if name is not None
        }
        return json.dumps(record, ensure_ascii=False, separators=(",", ":"))

    cell_values = [None, "", 'a "b"', "\\", "/", "\n\t\b\x01", "東京🚗"]
    cases = [
        (
            random_list(["a", "A", "b", "", '"', None], 5),
            [random_list(cell_values, 5) for _ in range(n % 13 + 1)],
        )
        for n in range(300)
    ]
    cases_df = load_records(
        spark, cases, {"names": "array<string>", "rows": "array<array<string>>"}
    )
    actual = cases_df.select(records.to_json_lines(col("names"), col("rows"))).collect()
    expected = [
        "\n".join(serialize_row(names, row) for row in rows[:10])
        for names, rows in cases
    ]
    assert [row[0] for row in actual] == expected


def test_draws_are_uniform_between_zero_and_one(spark):
    bucket_counts_df = (
        spark.range(40_000).groupBy(floor(4 * draws.draw(col("id"), seed=3))).count()
    )
    assert dict(bucket_counts_df.collect()) == pytest.approx(
        dict.fromkeys(range(4), 10_000), abs=300
    )


def test_is_sampled_rejects_out_of_range_rate():
    with pytest.raises(ValueError, match="between 0 and 1"):
        draws.is_sampled(col("id"), 10)
