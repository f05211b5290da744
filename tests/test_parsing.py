"""Tests for parsing numbers, timestamps, JSON and CSV. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, parse_json

from foliomart.functions import parsing
from foliomart.functions.arithmetic import round_half_up
from foliomart.functions.documents import (
    allow_duplicate_json_keys,
    is_truthy,
    json_object,
    large_json_object,
)
from foliomart.functions.keys import composite_key, file_stem
from foliomart.functions.ledger_lines import split_line
from foliomart.functions.times import interval_start
from foliomart.operators.rows import create_literal_df
from tests.builders import at, equity, fx, make_models


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps inputs to expected values."""
    allow_duplicate_json_keys(spark)

    def assert_evaluates_to(expression: str | Column, expected: dict) -> None:
        column = expr(expression) if isinstance(expression, str) else expression
        input_df = create_literal_df(spark, [[text] for text in expected], "x STRING")
        assert dict(input_df.select("x", column).collect()) == expected

    return assert_evaluates_to


def test_amounts_round_half_away_from_zero_to_four_decimals(check):
    amounts = {
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        " 12 ": "12",
        "+.5": "0.5",
        "3.": "3",
        "1.2E+02": "120",
        "0e99": "0",
        "1e-999999999": "0",
        "9" * 34: "9" * 34,
    }
    check(
        parsing.to_amount("x"),
        {text: Decimal(value) for text, value in amounts.items()},
    )


@pytest.mark.parametrize(
    "read", [parsing.to_amount, parsing.to_double, parsing.to_integer]
)
def test_invalid_numbers_return_null(check, read):
    invalid = [
        None,
        "",
        ".",
        "N/A",
        "NaN",
        "Infinity",
        "1,250.50",
        "1d",
        "0x10",
        "١٢",
        "\t1",
        "1\n",
    ]
    check(read("x"), dict.fromkeys([*invalid, "1e", "1e2147483647", "9" * 400]))


def test_numeric_overflow_returns_null(check):
    check(parsing.to_amount("x"), {"9" * 35: None})
    check(
        parsing.to_integer("x"), {"2.5": 3, "5000000000": 5_000_000_000, "1e19": None}
    )


def test_boolean_parsing(check):
    check(
        parsing.to_boolean("x"),
        {"On": True, "1": True, "NO": False, "2": None, "": None},
    )


def test_dates_must_be_valid_and_complete(check):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-1-5",
        "2024-01-05T10:00",
        "today",
        "0000-01-01",
    ]
    check(
        parsing.to_date("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamps_preserve_wall_clock_time(check):
    expected = {
        "2024-01-01T23:30:00-05:00": at("2024-01-01T23:30"),
        "2024-03-10 02:30:00.25Z": at("2024-03-10T02:30:00.25"),
        **dict.fromkeys(
            ["2024-02-30T10:00:00", "2024-01-01T24:00:00", "2024", "unknown", ""]
        ),
    }
    check(f"try_cast({parsing.wall_clock('x')} AS TIMESTAMP_NTZ)", expected)


def test_epoch_seconds_are_parsed_as_utc(check):
    expected = {"1710037800": at("2024-03-10T02:30"), "9" * 18: None}
    check(parsing.from_epoch("bigint(x)"), expected)


def test_intervals_are_aligned_to_midnight(check):
    expected = {
        "2024-03-10 02:59:59": at("2024-03-10T02:15"),
        "2024-03-10": at("2024-03-10"),
    }
    check(interval_start(col("x").cast("timestamp_ntz")), expected)


@pytest.mark.parametrize("read", [json_object, large_json_object])
def test_document_must_be_single_json_object(check, read):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": []}}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{}}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{},"x":1', '{},"x":null', '{},"whole":true} junk', "{}}}", '{"a": {}']
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(f"{read('x', 'MAP<STRING, STRING>')} IS NOT NULL", expected)


@pytest.mark.parametrize("read", [json_object, large_json_object])
def test_schema_mismatch_nulls_only_the_affected_field(check, read):
    document = '{"a": [1, {"b": "2"}], "c": {"d": "4"}}'
    check(
        read("x", "MAP<STRING, MAP<STRING, STRING>>"),
        {document: {"a": None, "c": {"d": "4"}}},
    )


@pytest.mark.parametrize("read", [json_object, large_json_object])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_json_validation_matches_strict_parser(check, read, seed):
    rng, expected = random.Random(seed), {}
    tokens = [*'{}[],:" \\1', '"a"', '"a":', "01", "null", "{}"]
    for _ in range(2000):
        offset = rng.choice([0, 1, 5, 11, 12, 13])
        inserted = rng.choices(tokens, k=rng.randrange(5))
        text = "".join(['{"a":{"b":1}}'[:offset], *inserted, '{"a":{"b":1}}'[offset:]])
        try:
            expected[text] = isinstance(json.loads(text), dict)
        except ValueError:
            expected[text] = False
    check(f"{read('x', 'MAP<STRING, MAP<STRING, STRING>>')} IS NOT NULL", expected)


def test_duplicate_json_keys_keep_last_value_in_new_session(spark):
    session = spark.newSession()
    fx_response = fx("2024-01-10")
    fx_response["raw"] = fx_response["raw"].replace('"SAR": 4.0', '"SAR": 9, "SAR": 5')
    equity_responses = [
        equity("2024-01-10", **{ticker: {"2024-01-09": 9, "again": 5}})
        for ticker in "AB"
    ]
    for response, prefix in zip(equity_responses, ("{", '{"Note": "does not fit", ')):
        response["raw"] = prefix + response["raw"][1:].replace("again", "2024-01-09")
    models = make_models(
        session, fx_rates_raw=[fx_response], equity_prices_raw=equity_responses
    )
    assert (
        models.stg_exchange_rates.filter("target_currency = 'SAR'")
        .first()
        .exchange_rate
        == 5
    )
    assert [row.close_price for row in models.stg_equity_prices.collect()] == [5, 5]


def test_truthiness(check):
    truthy = dict.fromkeys(["true", "-1", '"false"', '"0"', "[0]"], True)
    falsy = dict.fromkeys(
        [None, "null", "false", "0", "0.0", "0e3", '""', "[ ]", "{ }"], False
    )
    check(is_truthy(parse_json("x")), truthy | falsy)


def test_doubles_round_half_away_from_zero(check):
    check(
        round_half_up("double(x)", 1),
        {"0.25": 0.3, "-0.25": -0.3, "0.24": 0.2, "1e300": 1e300},
    )


def test_file_stem_and_composite_key(check):
    check(
        file_stem("x"),
        {"a.b/c/20240101T000000.v2.csv": "20240101T000000", "plain": "plain"},
    )
    check(composite_key("x", "x").isNotNull(), {None: True})


_FIELDS = st.lists(st.text(' ,"\\#\taéز0', max_size=5), min_size=13, max_size=13)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(_FIELDS, min_size=10, max_size=20), quote_all=st.booleans())
def test_csv_lines_round_trip(check, rows, quote_all):
    expected = {}
    for fields in rows:
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        expected[buffer.getvalue()] = tuple(field or None for field in fields)
    check(split_line(col("x")), expected)


def test_csv_lines_require_thirteen_fields_and_closed_quotes(check):
    twelve_fields = "x," * 12
    malformed = [
        "",
        "x," * 11,
        twelve_fields + "x,",
        twelve_fields + '"open',
        twelve_fields + '"a""',
    ]
    valid = [
        twelve_fields,
        twelve_fields + '5" disk',
        twelve_fields + '"' + 'long ""name"", ' * 20_000 + '"',
    ]
    expected = {**dict.fromkeys(malformed, False), **dict.fromkeys(valid, True)}
    check(split_line(col("x")).isNotNull(), expected)
