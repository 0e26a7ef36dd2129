"""Tests for column expressions. All malformed input strings are synthetic."""

import csv
import datetime as dt
import io
import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import to_date

from ratewatch.functions import drug_codes, months, rates, values
from ratewatch.functions.csv_fields import (
    ends_inside_quotes,
    split_fields,
    split_record,
)
from ratewatch.functions.poisson import poisson_tails
from ratewatch.sources.tables import create_local_df
from tests import brute_force


def evaluate(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn("text")).collect()]


def test_marker_to_null_requires_exact_match(spark):
    non_markers = ["na", " NA", "NA ", "Null", "none", " ", "0"]
    assert evaluate(spark, values.marker_to_null, non_markers) == non_markers
    assert set(
        evaluate(spark, values.marker_to_null, [*values.NULL_MARKERS, None])
    ) == {None}


def test_parse_number_accepts_valid_formats(spark):
    cases = {
        "12": 12,
        " +3.5 ": 3.5,
        "1e1": 10,
        "-.5": -0.5,
        "7.": 7,
        "1E-2": 0.01,
        "007": 7,
    }
    assert evaluate(spark, values.parse_number, cases) == list(cases.values())


def test_invalid_numbers_parse_to_null_or_zero(spark):
    invalid = [
        "1,040",
        "<5",
        "inf",
        "NaN",
        "7d",
        "3f",
        "0x1p3",
        "1e999",
        "１２",
        "\t1",
        "1\n",
        ".",
        "+",
    ]
    assert set(evaluate(spark, values.parse_number, invalid)) == {None}
    assert set(evaluate(spark, values.number_or_zero, [*invalid, "", None])) == {0}


def test_parse_number_does_not_truncate_long_strings(spark):
    texts = ["0" * 100_000 + "7", "1" * 100_000 + "x", "12345678901234567890"]
    assert evaluate(spark, values.parse_number, texts) == [
        7,
        None,
        12345678901234567890.0,
    ]


def test_parse_number_matches_python_float_on_short_strings(spark):
    def float_or_none(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07+-. eEd,", repeat=length)
    ]
    texts += ["9" * length for length in range(8, 12)]
    assert evaluate(spark, values.parse_number, texts) == [
        float_or_none(text) for text in texts
    ]


def test_parse_whole_number(spark):
    texts = ["3", "3.0", "3.5", "1e12", "three"]
    assert evaluate(spark, values.parse_whole_number, texts) == [3, 3, None, None, None]


def test_parses_supported_month_formats(spark):
    texts = ["2024-01", "2024-1", "202401", "2024-01-15", "2024-1-5"]
    days = [1, 1, 1, 15, 5]
    assert evaluate(spark, months.parse_date, texts) == [
        dt.date(2024, 1, day) for day in days
    ]
    assert set(evaluate(spark, months.calendar_month, texts)) == {dt.date(2024, 1, 1)}


@pytest.mark.parametrize("function", [months.parse_date, months.calendar_month])
def test_invalid_months_parse_to_null(spark, function):
    texts = [
        "2024-13",
        "202413",
        "2024-00",
        "2023-02-29",
        "1899-12",
        "189912",
        "01/2024",
        "unknown",
        "2024",
        " 2024-1",
        "2024-1 ",
        "2024-01\n",
        "2024-01-15T00",
        "20240115",
        "+2024-1",
        "12024-1",
        "2024-1-",
        "２０２４-01",
        "",
        None,
    ]
    assert set(evaluate(spark, function, texts)) == {None}


def test_calendar_month_requires_ascii_digits_in_year(spark):
    years = ["20" + "".join(pair) for pair in product("05-+ T\t.２", repeat=2)]
    expected = [
        dt.date(int(year), 3, 1) if year.isascii() and year.isdigit() else None
        for year in years
    ]
    assert (
        evaluate(spark, months.calendar_month, [f"{year}-03" for year in years])
        == expected
    )


def test_month_index_is_continuous_across_years(spark):
    texts = ["2023-12-31", "2024-01-01", "2025-01-31"]
    first, *rest = evaluate(
        spark, lambda text: months.month_index(to_date(text)), texts
    )
    assert [index - first for index in rest] == [1, 13]


def test_drug_code_validation_and_prefix_matching(spark):
    codes = [
        "0501013B0AAAAAA",
        "0501013b0AAAAAA",
        "0501",
        "020501000000000",
        "0501013B0AAAAAA\n",
    ]
    assert evaluate(spark, drug_codes.is_well_formed, codes) == [
        True,
        False,
        False,
        True,
        False,
    ]
    is_antibacterial = evaluate(
        spark, lambda code: drug_codes.has_prefix(code, ["0501"]), codes
    )
    assert is_antibacterial == [True, True, True, False, True]


def test_ratio_is_null_for_non_positive_denominator(spark):
    df = create_local_df(
        spark, [(6.0, 3.0), (6.0, 0.0), (6.0, -3.0)], "a double, b double"
    )
    assert [row[0] for row in df.select(rates.ratio("a", "b")).collect()] == [
        2,
        None,
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é😀\t'), min_size=2, max_size=6),
        min_size=1,
        max_size=40,
    )
)
def test_fields_round_trip_through_csv_lines(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate(spark, split_fields, lines) == records
    assert evaluate(spark, split_record, lines) == records
    assert not any(evaluate(spark, ends_inside_quotes, lines))


def test_split_fields_handles_long_quoted_field(spark):
    line = 'first,"' + 'a,"" ' * 50_000 + '",last'
    assert evaluate(spark, split_fields, [line]) == [["first", 'a," ' * 50_000, "last"]]


def test_poisson_tails_match_summed_probabilities(spark):
    cases = [
        (float(max(0, round(mean + z * math.sqrt(mean)) + shift)), mean)
        for mean in (1e-9, 0.02, 0.7, 1.0, 4.0, 19.5, 21.0, 300.0, 25_000.5, 3e6)
        for z in (-7, -2, 0, 0.5, 3, 7)
        for shift in (0, 1, 5)
    ]
    df = create_local_df(spark, cases, "k double, mean double")
    for k, mean, tails in df.select("*", poisson_tails("k", "mean")).collect():
        expected = brute_force.poisson_tails(int(k), mean)
        assert tuple(tails) == pytest.approx(expected, rel=1e-9, abs=1e-20), (k, mean)
