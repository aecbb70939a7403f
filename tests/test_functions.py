"""Tests for scalar column expressions."""

import sys
from datetime import UTC, date, datetime

from pyspark.sql.functions import lit

from tests.builders import at, make_df
from tillstream.functions.codes import (
    country_name,
    normalize_order_status,
    operation_name,
)
from tillstream.functions.text import WHITE_SPACE, trim_whitespace
from tillstream.functions.times import (
    period_start,
    utc_date,
    format_utc_time,
    whole_seconds_between,
)


def evaluate(spark, expression, cases):
    """Evaluate `expression` with the keys of `cases` as column `x` and map each to its result."""
    results = make_df(spark, x=list(cases)).select(expression).toArrow().column(0)
    return dict(zip(cases, results.to_pylist()))


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    unicode_whitespace = {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    } - separators
    assert set(WHITE_SPACE) == unicode_whitespace


def test_trim_preserves_inner_whitespace_and_zero_width_characters(spark):
    cases = {
        f"{WHITE_SPACE}a  é{WHITE_SPACE}": "a  é",
        "\u200bx": "\u200bx",
        " ": "",
        None: None,
    }
    assert evaluate(spark, trim_whitespace("x"), cases) == cases


def test_order_statuses_are_normalized(spark):
    cases = {
        "\u00a0pending\t": "PLACED",
        "Shipped": "SHIPPED",
        "on hold": "ON HOLD",
        None: None,
    }
    assert evaluate(spark, normalize_order_status("x"), cases) == cases


def test_country_name_is_null_for_unknown_codes(spark):
    cases = {
        " us ": "United States",
        "GB": "United Kingdom",
        "UK": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, country_name("x"), cases) == cases


def test_operation_codes_require_exact_match(spark):
    cases = {
        "r": "snapshot",
        "d": "delete",
        "D": "unknown",
        "t": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, operation_name("x"), cases) == cases


def test_dates_and_times_are_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 7, 5, 9, 120, tzinfo=UTC)
    dates = {
        at(microseconds=-1): date(2024, 4, 4),
        before_epoch: date(1969, 12, 31),
        None: None,
    }
    times = {
        at(microseconds=-1): "23:59:59.999999",
        before_epoch: "07:05:09.000120",
        None: None,
    }
    assert evaluate(spark, utc_date("x"), dates) == dates
    assert evaluate(spark, format_utc_time("x"), times) == times


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 4, 7): date(2024, 4, 1), date(2024, 4, 8): date(2024, 4, 8)}
    assert evaluate(spark, period_start("x", "week"), cases) == cases


def test_elapsed_seconds_are_truncated(spark):
    cases = {at(seconds=2.1): 1, at(seconds=2.9): 2, at(days=3, seconds=0.9): 259_200}
    assert (
        evaluate(spark, whole_seconds_between(lit(at(seconds=0.9)), "x"), cases)
        == cases
    )
