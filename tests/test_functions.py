"""Tests for the column functions, with ANSI mode on and off."""

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from castledger.functions.messages import field_at, split_message, without_terminator
from castledger.functions.numbers import (
    decade_of,
    floor_div,
    parse_as,
    to_float,
    to_int,
)
from castledger.functions.text import (
    empty_as_null,
    fold_text,
    full_name,
    is_blank,
    strip_space,
)
from castledger.functions.times import time_slot, utc_date
from castledger.schemas import DOUBLE


@pytest.fixture
def check(spark, either_ansi_mode):
    def assert_results(column_fn, expected, input_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_results


def test_to_int_ignores_whitespace_and_truncates_decimals(check):
    inputs = [
        "12",
        " 12\n",
        "\t\x0b\f\r12",
        "+012",
        "12.",
        "12.9",
        "0" * 40 + "12",
        "12.0 ",
    ]
    check(to_int, {**dict.fromkeys(inputs, 12), ".5": 0, ".": 0, "-.9": 0, "-1.9": -1})


def test_to_int_returns_null_on_int32_overflow(check):
    check(
        to_int,
        {
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "2147483648": None,
            "-2147483649": None,
        },
    )


def test_to_int_returns_null_for_invalid_input(check):
    inputs = [
        None,
        "",
        " ",
        "+",
        "1e3",
        "n/a",
        "x12",
        "1 2",
        "1.2.3",
        "12 .5",
        "１２",
        "12\xa0",
        "12\x85",
        "\x0112",
    ]
    check(to_int, dict.fromkeys(inputs))


def test_scores_are_parsed_as_float32_before_widening_to_double(check):
    valid_cases = {
        "7.3": 7.300000190734863,
        " 8\n": 8.0,
        "-1": -1.0,
        "5.5e0": 5.5,
        ".5": 0.5,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "\n", "NaN", "nan", "7,3", "6.4/10", "7\xa0", "\x017"]
    )
    check(lambda text: parse_as(text, DOUBLE), {**valid_cases, **invalid_cases})


def test_numeric_parsing_matches_non_ansi_casts_on_all_short_strings(spark, configure):
    configure("spark.sql.ansi.enabled", False)
    rows = [
        ("".join(chars),)
        for length in range(6)
        for chars in product("07.+- \ne", repeat=length)
    ]
    text = F.col("text")
    matches_cast = to_int(text).eqNullSafe(text.cast("int")) & to_float(
        text
    ).eqNullSafe(text.cast("float"))
    assert (
        spark.createDataFrame(rows, "text string").filter(~matches_cast).collect() == []
    )


def test_text_functions_recognize_only_ascii_whitespace(check):
    check(
        is_blank,
        {"": True, " \t\n\x0b\f\r": True, "\xa0": False, " a ": False, None: None},
    )
    check(strip_space, {"\t a  b\r\n": "a  b", "a\xa0": "a\xa0", "\n": ""})
    check(fold_text, {" Old \t MAN\n": "old man", "ZOË": "zoë", "a\xa0": "a\xa0"})
    check(empty_as_null, {"": None, " ": " "})


def test_full_name_is_null_when_first_name_is_null(check):
    check(
        lambda first_name: full_name(first_name, F.lit("Lee")),
        {"Ann": "Ann Lee", " ": "  Lee", None: None},
    )


def test_message_fields_are_extracted_by_position(check):
    check(
        lambda text: field_at(split_message(text), 2),
        {"1;2;\n": "\n", "1;2;": "", "1;2": None, ';;"a;b"': '"a'},
    )
    check(lambda text: field_at(split_message(text), -2), {"a;b;c": "b", "a": None})
    check(lambda text: field_at(split_message(text, "|"), 1), {"a|b": "b", "a;b": None})


def test_only_one_trailing_newline_is_removed(check):
    check(
        without_terminator,
        {"é\n": "é", "a": "a", "a\n\n": "a\n", "a\r\n": "a\r", "": ""},
    )


def test_floor_division_rounds_down_without_precision_loss(check):
    check(
        lambda number: floor_div(number, 10),
        {19: 1, -1: -1, -10: -1, 2**62 + 9: (2**62 + 9) // 10},
        "bigint",
    )
    check(decade_of, {1999: 1990, 2000: 2000, 7: 0}, "bigint")


def test_timestamps_are_truncated_in_utc(check):
    micros_per_day = 86_400_000_000
    dates = {
        -1: date(1969, 12, 31),
        micros_per_day - 1: date(1970, 1, 1),
        micros_per_day: date(1970, 1, 2),
    }
    check(lambda micros: utc_date(F.timestamp_micros(micros)), dates, "bigint")
    check(
        lambda micros: time_slot(F.timestamp_micros(micros), timedelta(hours=1)),
        {-1: -1, micros_per_day: 24},
        "bigint",
    )
