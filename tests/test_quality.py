"""Tests for quality gates and data tests. The invalid lines and responses are synthetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

from foliomart.domain import EQUITY_SERIES
from foliomart.operators.rows import create_literal_df
from foliomart.quality import data_tests, ledger_gate, payload_gates
from foliomart.sources import schemas
from tests.builders import (
    CLIENTS,
    INSTRUMENTS,
    csv_line,
    make_df,
    fx,
    make_landed_rows,
    metals,
    make_response,
    series,
)
from tests.compare import assert_same_rows, collect_tuples


def ledger_inputs(spark, lines):
    return (
        make_df(spark, schemas.LEDGER_LINES, lines),
        make_df(spark, schemas.CLIENTS, CLIENTS * 2),
        make_df(spark, schemas.INSTRUMENTS, INSTRUMENTS),
    )


def test_each_line_reports_first_validation_failure(spark):
    expected_reasons = {
        csv_line(): None,
        csv_line(**CLIENTS[1]): None,
        csv_line(transaction_type="SELL", total="-999"): None,
        csv_line(quantity="1", price="0.005", total="1.01"): None,
        # The exact product 0.00499995 is below half a cent, but would round to 0.005 at scale 6.
        csv_line(quantity="0.0123", price="0.4065", total="1.00"): None,
        csv_line(quantity="1e20", price="2", total="200000000000000000001"): None,
        csv_line() + ",extra": "malformed",
        csv_line(client_id="C9", price=""): "missing_field",
        csv_line(client_id="C9", ticker="NONE"): "unknown_client",
        csv_line(client_id="C2"): "name_mismatch",
        csv_line(portfolio_id="P011"): "unknown_portfolio",
        csv_line(ticker="aapl"): "unknown_ticker",
        csv_line(ticker="VOD"): "currency_mismatch",
        csv_line(transaction_type="HOLD"): "unknown_type",
        csv_line(fee_amount="0"): "bad_amount",
        csv_line(quantity="N/A"): "bad_amount",
        csv_line(total="1001.001"): "total_mismatch",
        csv_line(total="lots"): "total_mismatch",
        csv_line(quantity="1e30", price="1e30"): "total_mismatch",
    }
    validated_df = ledger_gate.validate_lines(
        *ledger_inputs(
            spark, make_landed_rows("a.csv", "2024-01-10", *expected_reasons)
        )
    )
    actual_df = validated_df.filter("line_no > 1").select("csv_line", "reason")
    assert_same_rows(collect_tuples(actual_df), expected_reasons.items())


def test_total_validation_is_exact_at_any_magnitude(spark):
    rng, expected_reasons = random.Random(1), {}
    amounts = [
        ("100000000000000.0001", "49.9999"),
        ("1", "1.005"),
        ("1", "0.995"),
        ("1", "1.004"),
    ]
    amounts += [
        [f"{rng.randrange(1, 10**digits)}e-4" for digits in (n, 38 - n)]
        for n in range(1, 38)
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for (quantity, price), (txn_type, sign) in product(
            amounts, [("BUY", 1), ("SELL", -1)]
        ):
            correct_total = round(sign * Decimal(quantity) * Decimal(price) + 1, 2)
            for offset_cents in (-1, 0, 1):
                total = str(correct_total + Decimal(offset_cents) / 100)
                line = csv_line(
                    total, transaction_type=txn_type, quantity=quantity, price=price
                )
                expected_reasons[line] = "total_mismatch" if offset_cents else None
    lines = make_landed_rows("a.csv", "2024-01-10", *expected_reasons)
    validated_df = ledger_gate.validate_lines(*ledger_inputs(spark, lines)).filter(
        "line_no > 1"
    )
    assert (
        dict(collect_tuples(validated_df.select("csv_line", "reason")))
        == expected_reasons
    )


def test_file_versions_are_validated_independently(spark):
    valid_line = csv_line()
    invalid_line = csv_line(total="0")
    lines = [
        *make_landed_rows("a.csv", "2024-01-01", valid_line, invalid_line, "cut off"),
        *make_landed_rows("a.csv", "2024-01-02", valid_line, invalid_line, expected=3),
        *make_landed_rows("a.csv", "2024-01-03", valid_line, valid_line),
        *make_landed_rows("a.csv", "2024-01-04"),
    ]
    results_df = ledger_gate.check_files(*ledger_inputs(spark, lines)).orderBy(
        "modified_at"
    )
    assert collect_tuples(results_df.drop("file_name", "modified_at")) == [
        (3, 3, 2, 3, "total_mismatch", False),
        (2, 3, 1, 3, "row_count", False),
        (2, 2, 0, None, None, True),
        (0, 0, 0, None, None, True),
    ]


def test_exchange_rates_must_be_unquoted_positive_numbers(spark):
    day = "2024-01-10"
    responses = [
        fx(day, success="false"),
        fx(day, sar="3.75"),
        fx(day, rates={"USD": True, "SAR": 0, "GBP": 1e-3}),
        fx(day, success=0, rates=None),
        make_response("[]", "a.json", day),
    ]
    results_df = payload_gates.check_fx(make_df(spark, schemas.FX_RATES, responses))
    assert collect_tuples(results_df.select("reason", "invalid_symbols")) == [
        (None, None),
        ("invalid_rate", "SAR"),
        ("invalid_rate", "USD,SAR,CHF"),
        ("not_success", None),
        ("invalid_json", None),
    ]


def test_unusable_metal_prices_only_warn(spark):
    rates = {
        "XAU": 1,
        "XAG": 1,
        "XPT": 1,
        "XPD": 1,
        "USDXAU": 1,
        "USDXAG": 1,
        "USDXPT": "1",
    }
    responses_df = make_df(
        spark, schemas.METAL_PRICES, [metals("2024-01-10", rates=rates)]
    )
    results_df = payload_gates.check_metals(responses_df)
    assert collect_tuples(results_df.select("unusable_quotes", "passed")) == [
        ("USDXPT,USDXPD", True)
    ]


def test_equity_responses_are_checked_against_their_own_watchlist(spark):
    complete_series = series({"2024-01-10": None})
    payloads = {
        "e/w1/complete": {"AAPL": complete_series},
        "e/w1/lacking": {"OTHER": complete_series, "Meta Data": {}},
        "e/w2/unwatched": {"OTHER": complete_series},
        "e/w1/empty": {"AAPL": series({})},
        "e/w1/torn": {"AAPL": {EQUITY_SERIES: {"x": {"1. open": None}, "y": 5}}},
        "e/w1/broken": '{"AAPL": ',
    }
    responses = [
        make_response(payload, name, "2024-01-10") for name, payload in payloads.items()
    ]
    results_df = payload_gates.check_equity(
        make_df(spark, schemas.EQUITY_PRICES, responses * 2),
        make_df(spark, schemas.INSTRUMENTS, INSTRUMENTS),
    )
    expected = [
        ("e/w1/complete", 0, 0, 0, None),
        ("e/w1/lacking", 1, 1, 0, "missing_ticker"),
        ("e/w2/unwatched", 0, 0, 0, None),
        ("e/w1/empty", 0, 1, 0, "no_series"),
        ("e/w1/torn", 0, 0, 2, "missing_field"),
        ("e/w1/broken", None, None, None, "invalid_json"),
    ]
    assert_same_rows(
        collect_tuples(results_df.drop("raw", "loaded_at", "passed")), expected * 2
    )


def test_suite_has_61_data_tests():
    test_counts = {
        kind: sum(map(len, suite.values()))
        for kind, (_, suite) in data_tests.TEST_KINDS.items()
    }
    assert test_counts == {
        "not_null": 36,
        "unique": 10,
        "accepted_values": 5,
        "relationships": 10,
    }


def test_each_data_test_kind_detects_violations(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("b", None), ("", 2), (None, 3), (None, 4)]
    get_table = {
        "fact": create_literal_df(spark, rows, "asset_key STRING, n INT"),
        "dim_asset": create_literal_df(
            spark, [["a"], ["a"], ["c"]], "asset_key STRING"
        ),
    }.__getitem__

    def collect_metrics(results_df):
        return [row[2:] for row in sorted(collect_tuples(results_df))]

    suite = {"fact": ["asset_key"]}
    assert collect_metrics(data_tests.not_null(get_table, suite)) == [(7, 2)]
    assert collect_metrics(data_tests.relationships(get_table, suite)) == [
        ("dim_asset", 5, 3)
    ]
    unique_suite = {"fact": ["asset_key", "asset_key,n"]}
    assert collect_metrics(data_tests.unique(get_table, unique_suite)) == [
        (3, 2, 4),
        (5, 2, 4),
    ]
    accepted_values_suite = {"fact": {"asset_key": ["a"]}}
    assert collect_metrics(
        data_tests.accepted_values(get_table, accepted_values_suite)
    ) == [(2, 3, "|b")]
