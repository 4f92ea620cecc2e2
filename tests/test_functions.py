"""Tests for column expressions on edge cases and malformed values."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array_size, col, lit, struct, transform

from cartlake.functions import csv_text, dates, json_text
from cartlake.functions.casts import as_amount, as_date, as_int, as_time
from cartlake.functions.text import (
    label_of,
    lower_trimmed,
    normalized_name,
    upper_trimmed,
)
from cartlake.functions.values import (
    add_amounts,
    null_to_false,
    matching_condition_names,
)
from tests import rows
from tests.rows import at, create_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression with ``values`` as column ``x``, returning results in input order."""
    df = create_dataframe(spark, enumerate(values), f"no int, x {data_type}")
    return [result for _, result in sorted(df.select("no", expression).collect())]


def assert_evaluates_to(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_timestamp_cast_ignores_timezone_and_keeps_fractional_seconds(spark):
    expected = {
        "2017-03-09 14:05:59": at("2017-03-09 14:05:59"),
        " 2017-03-09T14:05:59.25 ": at("2017-03-09 14:05:59.250"),
        "2017-03-09T23:00:00-03:00": at("2017-03-09 23:00"),
        "2017-03-09": at("2017-03-09"),
        "2017-10-15 00:30:00": at("2017-10-15 00:30"),
    }
    invalid = (
        "2017-02-30",
        "09/03/2017 14:05",
        "0000-00-00 00:00:00",
        "10:00:00",
        "2017",
    )
    assert_evaluates_to(
        spark, as_time("x"), expected | dict.fromkeys((*invalid, "now", "", None))
    )


def test_date_cast(spark):
    expected = {"2018-1-5": date(2018, 1, 5), "2018-01-01 10:00:00": date(2018, 1, 1)}
    invalid = (
        "2018-02-30",
        "None",
        "2018",
        "2017-04-28Tjunk",
        "2017-04-28 sem data",
        None,
    )
    assert_evaluates_to(spark, as_date("x"), expected | dict.fromkeys(invalid))


def test_integer_cast(spark):
    expected = {"01310": 1310, " 7 ": 7, "+5": 5, "-2147483648": -(2**31)}
    invalid = ("2147483648", "1.0", "1e2", "1a", "", None)
    assert_evaluates_to(spark, as_int("x"), expected | dict.fromkeys(invalid))


def test_amount_cast(spark):
    expected = {"129.90": 129.9, " -2.5 ": -2.5, "1e2": 100.0, ".5": 0.5, "5.": 5.0}
    invalid = ("12,50", "$ 12.50", "n/d", "1d", "0x1p3", "NaN", "inf", ".", "", None)
    assert_evaluates_to(spark, as_amount("x"), expected | dict.fromkeys(invalid))


def test_null_is_not_a_failed_cast(spark):
    assert_evaluates_to(
        spark, as_int.fails_on("x"), {"1": False, None: False, "": True, "x": True}
    )


def test_trim_strips_tabs_and_newlines_but_keeps_non_breaking_spaces(spark):
    expected = {
        "\t SÃO \r\n": "são",
        "\u00a0A\u00a0": "\u00a0a\u00a0",
        " \n": "",
        None: None,
    }
    assert_evaluates_to(spark, lower_trimmed("x"), expected)
    assert_evaluates_to(spark, upper_trimmed("x"), {" çé\n": "ÇÉ"})


def test_normalized_names(spark):
    expected = {
        " Order ID ": "order_id",
        "Preço (R$)": "pre_o_r",
        "__a__b": "a_b",
        "ç?": "",
    }
    assert_evaluates_to(spark, normalized_name("x"), expected)
    assert_evaluates_to(spark, normalized_name(normalized_name("x")), expected)


def test_label_lookup_falls_back_to_default(spark):
    assert_evaluates_to(
        spark, label_of("x", {"a": "A"}, "?"), {"a": "A", "b": "?", None: "?"}
    )


def test_nulls_are_treated_as_false_or_zero(spark):
    x = col("x")
    expression = struct(
        null_to_false(x > 0),
        add_amounts(x, lit(2.0)),
        matching_condition_names(low=x < 5, high=x > 0),
    )
    actual = evaluate_expression(spark, expression, [1.0, None], "double")
    assert list(map(tuple, actual)) == [(True, 3.0, ["low", "high"]), (False, 2.0, [])]


def test_weekday_functions_match_python_across_unix_epoch(spark):
    days = [date(1969, 12, 10) + timedelta(n) for n in range(45)]
    fields = struct(
        dates.iso_weekday("x"), dates.is_weekend("x"), dates.weekday_ordinal("x")
    )
    actual = evaluate_expression(spark, fields, days, "date")
    assert [row[:2] for row in actual] == [
        (day.isoweekday(), day.isoweekday() > 5) for day in days
    ]
    ordinal_deltas = [
        current[2] - previous[2] for previous, current in zip(actual, actual[1:])
    ]
    assert ordinal_deltas == [int(day.isoweekday() <= 5) for day in days[1:]]


def test_durations_ignore_dst_transition(spark):
    start = dates.time_literal("2017-10-14 23:50")
    durations = struct(dates.days_between(start, "x"), dates.hours_between(start, "x"))
    end_times = [
        at("2017-10-15 00:20"),
        at("2017-10-15 23:50"),
        at("2017-10-13 23:50"),
        None,
    ]
    actual = evaluate_expression(spark, durations, end_times, "timestamp_ntz")
    assert list(map(tuple, actual)) == [(1, 0.5), (1, 24), (-1, -24), (None, None)]


def split_csv():
    return transform(
        csv_text.split_records("x"), lambda record: csv_text.fields(record)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n\n"])
def test_csv_round_trip(spark, line_end):
    rng = random.Random(line_end)
    fragments = ("a", "é", " ", ",", '"', '""', "\n", "\r\n", "\r", "\\", "$1")
    fragments += ("\u2028", "\U0001f600")

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    files = [
        [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(300)
    ]
    assert (
        evaluate_expression(
            spark, split_csv(), [rows.to_csv_text(file, line_end) for file in files]
        )
        == files
    )


def test_csv_edge_cases(spark):
    expected = {
        "\ufeff\n\na,b\n1": [["a", "b"], ["1"]],
        '\ufeff"a",b\r\n,\r\n': [["a", "b"], ["", ""]],
        'a\n5" nail\n \n': [["a"], ['5" nail'], [" "]],
        '"a","",b,"c\nd"\n"a,b","c""d"': [["a", "", "b", "c\nd"], ["a,b", 'c"d']],
        "\ufeff": [],
    }
    assert_evaluates_to(spark, split_csv(), expected)


def test_csv_preserves_very_long_quoted_field(spark):
    long_field = 'a "quoted",\nline ' * 50_000
    assert evaluate_expression(
        spark, split_csv(), [rows.to_csv_text([[long_field, "end"]])]
    ) == [[[long_field, "end"]]]


def test_json_parser_requires_single_complete_array(spark):
    invalid = (
        "",
        "null",
        '{"a": 1}',
        "[1, 2",
        "[1] x",
        "[1], [2]",
        "[{}],1]",
        "<html>",
        None,
    )
    expected = {"[]": 0, ' [1, null, {"a": 1}]\n': 3} | dict.fromkeys(invalid)
    assert_evaluates_to(
        spark, array_size(json_text.parse_array_elements("x")), expected
    )


def test_json_object_fields_are_parsed_as_strings(spark):
    expected = {
        r'[{"a": "\u00e9", "b": 1}, {"A": "x"}, {"a": null}]': ["é", None, None]
    }
    invalid = (
        '[{"a": "x"}, 1]',
        '[{"a": "x"}, null]',
        "[{'a': 'x'}]",
        r'["{\"a\": \"x\"}"]',
    )
    field_values = json_text.parse_object_array("x", ["a"])["a"]
    assert_evaluates_to(spark, field_values, expected | dict.fromkeys(invalid))
