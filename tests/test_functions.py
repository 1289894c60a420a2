"""Tests for row-level functions on edge cases and random strings, using Python's parsers as the reference."""

import csv
import json
import math
import random
import re
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motecast.functions import csv_text, literals, numbers, times
from motecast.functions.json_text import parse_json_object
from motecast.functions.limits import Limits
from tests.builders import make_df

pytestmark = pytest.mark.usefixtures("spark")
few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
times_and_offsets = st.tuples(
    st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), st.integers(-1439, 1439)
)


def evaluate(expression: str, values: list, data_type: str = "string") -> list:
    """Evaluate a SQL expression for each value, exposed as column ``x``."""
    df = make_df(f"x {data_type}", [{"x": value} for value in values])
    return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()


def assert_maps(expression: str, expected: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(expression, list(expected), data_type))) == expected
    )


def test_parses_valid_timestamps():
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    expected = {
        " 2024-03-10T12:00:00.400955985Z": noon + timedelta(microseconds=400_955),
        "\t2024-03-10T12:00:00.5Z\r\n": noon + timedelta(seconds=0.5),
        "2024-03-10T12:00:00." + "9" * 50: noon + timedelta(microseconds=999_999),
        "2024-03-10 12:00:00": noon,
        "2024-03-10T21:30:00+09:30": noon,
        "2024-03-09T12:01:00.0-23:59": noon,
        "2024-03-10T11:30:00-00:30": noon,
        "2024-03-10T02:30:00": noon - timedelta(hours=9.5),
        " 2024-03-10 ": noon - timedelta(hours=12),
        "2024-03-10T12:00:00.12?4+05:00": noon,
        "2024-03-10T12:00:00.": noon,
    }
    assert_maps(times.parse_timestamp("x"), expected)


def test_invalid_timestamps_parse_to_null():
    texts = [
        None,
        "",
        " ",
        "16:42",
        "2024",
        "1709726400",
        "2024-03",
        "2024-02-30",
        "2024-02-30T10:00:00.1Z",
    ]
    texts += [
        "2024-03-10T24:00:00.1Z",
        "2024-03-10T12:60:00",
        "2024-03-10T12:00:60",
        "2024-03-10T12:00",
        "2024-03-10Z",
    ]
    texts += [
        "2024-03-10 12:00:00.x",
        "2024-03-10T12:00:00+0200",
        "2024-03-10t12:00:00",
        "٢٠٢٤-03-10",
        "0000-01-01",
    ]
    assert_maps(times.parse_timestamp("x"), dict.fromkeys(texts))


@few_large_examples
@given(st.lists(times_and_offsets, min_size=40))
def test_iso_timestamps_are_normalized_to_utc(samples):
    local_times = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset))) for dt, offset in samples
    ]
    ts = times.parse_timestamp("x")
    actual = evaluate(
        f"struct({ts} AS ts, {times.utc_day(ts)} AS day, {times.format_utc_timestamp(ts)} AS text)",
        [dt.isoformat() for dt in local_times],
    )
    utc_times = [dt.astimezone(UTC) for dt in local_times]
    assert actual == [
        {"ts": dt, "day": dt.date(), "text": f"{dt:%Y-%m-%dT%H:%M:%S}"}
        for dt in utc_times
    ]


def test_file_date_parsing_is_strict():
    invalid_dates = [
        "29-02-2023",
        "1-03-2024",
        "01-03-24",
        "01/03/2024",
        "2024-03-01",
        " 01-03-2024",
        "01-03-2024\n",
        None,
    ]
    assert_maps(
        times.parse_file_date("x"),
        {"29-02-2024": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_parses_only_finite_decimal_numbers():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789..eE+- fdxp\t,", k=rng.randint(0, 6)))
        for _ in range(5000)
    ]
    texts += [
        "NaN",
        "Infinity",
        "-inf",
        "1e400",
        "9" * 400,
        "0." + "3" * 3000,
        "0x1p3",
        "１２",
    ]
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    expected = {
        text: (
            float(text)
            if decimal_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    }
    assert_maps(numbers.parse_number("x"), expected)


def test_rounds_half_to_even():
    expected = {
        1.005: 1.0,
        1.015: 1.02,
        2.675: 2.68,
        -1.005: -1.0,
        -1.015: -1.02,
        0.125: 0.12,
        1.0050000009: 1.0,
    }
    expected |= {
        1.005000002: 1.01,
        1.014999998: 1.01,
        3.14159: 3.14,
        1.7e308: 1.7e308,
        None: None,
    }
    assert_maps(numbers.round_to_hundredths("x"), expected, "double")
    assert (
        str(evaluate(numbers.round_to_hundredths("x"), [-0.001], "double")) == "[0.0]"
    )


def test_parses_only_a_single_complete_json_object():
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Simulate corruption: every truncation and single-character deletion of valid JSON, plus various suffixes.
    valid_json = '{"a": {"S": "x\\"y"}, "other": [10, {"c": null}], "é": true}'
    texts = [valid_json[:i] for i in range(len(valid_json) + 1)] + [
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    ]
    texts += [
        valid_json + suffix
        for suffix in (" \n", "x", "}", "]", ",1", ",1]", valid_json, f",{valid_json}")
    ]
    texts += ["[{}]", "null", "{'a': 1}", '{"a": 1,}', '{"a": 01}', "{} // note"]
    assert_maps(
        f"{parse_json_object('x', 'a struct<S string>')} IS NOT NULL",
        {text: is_json_object(text) for text in texts},
    )


def test_json_schema_mismatch_does_not_affect_other_fields():
    expected = {
        '{"a": 5, "b": "x"}': {"a": None, "b": "x"},
        '{"A": {"S": "x"}, "a": {"s": "y"}}': {"a": {"S": None}, "b": None},
    }
    assert_maps(parse_json_object("x", "a struct<S string>, b string"), expected)


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_csv_fields_round_trip_with_standard_quoting(rows):
    class Echo:
        write = staticmethod(str)

    lines = [csv.writer(Echo(), lineterminator="").writerow(row) for row in rows]
    assert evaluate(csv_text.split_csv_fields("x"), lines) == rows


def test_long_quoted_csv_field_is_not_truncated():
    field = 'a"b,' * 50_000
    assert evaluate(
        csv_text.split_csv_fields("x"), ['1,"' + field.replace('"', '""') + '",2']
    ) == [["1", field, "2"]]


def test_counts_lines():
    assert_maps(
        csv_text.count_lines("x"),
        {None: 0, "": 0, "\n": 1, "a": 1, "a\r\n": 1, "a\n\nb": 3},
    )


def test_clips_values_to_limits():
    limits = Limits({"pm25": (0, 500), "co": (9, 1)})
    assert_maps(
        limits.clip("pm25", "x"),
        {-0.1: 0.0, 0.0: 0.0, 500.0: 500.0, 500.1: 500.0, None: None},
        "double",
    )
    assert_maps(limits.clip("co", "x"), {5.0: 9.0, 10.0: 1.0}, "double")
    assert_maps(limits.clip("o3", "x"), {-1e9: -1e9}, "double")


def test_string_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\n",
        "${spark.app.name}",
        "two\nlines",
        "%s{}",
        "μg/m³😀",
        "'); DROP",
    ]
    assert (
        spark.sql(f"SELECT {literals.string_array_literal(texts)}").first()[0] == texts
    )
