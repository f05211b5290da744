"""Check query results against hand-calculated values for a small synthetic portfolio.

The USD/SAR rate is 4 in January and 5 from February on. C1 buys 10 AAPL at 100 on 30 January and
one unquoted share on the 31st, and sells 4 AAPL at 120 on 2 February. AAPL closes at 100, 110, 66
and 120 USD on these four days, which is 400, 440, 330 and 600 SAR. The sale is booked under the
wrong client name, and the closing price for the 31st was first reported as 105.
"""

import math
from datetime import date, timedelta

import pytest

from foliomart.analytics import fees, prices
from foliomart.registry import get_all_queries
from foliomart.sources import schemas
from tests.builders import (
    CLIENTS,
    INSTRUMENTS,
    add_rows,
    at,
    equity,
    fx,
    make_models,
    trade,
)
from tests.compare import assert_same_rows, collect_tuples

DAYS = [date(2024, 1, 30) + timedelta(days=n) for n in range(4)]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
INPUT_TABLES = {
    schemas.LEDGER: [
        trade("2024-01-30"),
        trade("2024-01-31", ticker="RARE", quantity="1"),
        trade(
            "2024-02-02",
            transaction_type="SELL",
            quantity="4",
            price="120",
            client_name="Oak",
        ),
    ],
    schemas.FX_RATES: [fx("2024-01-30", 4.0), fx("2024-02-01", 5.0)],
    schemas.EQUITY_PRICES: [
        equity("2024-01-31", AAPL={"2024-01-30": 100, "2024-01-31": 105}),
        equity("2024-02-02", AAPL=dict(zip(map(str, DAYS), (100, 110, 66, 120)))),
    ],
    schemas.CLIENTS: CLIENTS,
    schemas.INSTRUMENTS: INSTRUMENTS,
}
EXPECTED = {
    "daily_mark_to_market": [
        ("C1", DAYS[0], 1, 0, 4000.0),
        ("C1", DAYS[1], 2, 1, 4400.0),
        ("C1", DAYS[2], 2, 1, 3300.0),
        ("C1", DAYS[3], 2, 1, 3600.0),
    ],
    "monthly_client_statement": [
        ("C1", JANUARY, 0.0, 4400.0, 0.0, 8.0, 4400.0, 2, 0),
        ("C1", FEBRUARY, 4400.0, 0.0, 2400.0, 5.0, 3600.0, 1, 0),
    ],
    "time_weighted_return": [("C1", 3, 0.5, 0.25)],
    "client_currency_pnl": [("C1", "USD", 2, 1600.0, 3600.0, 2000.0, 1000.0, 1000.0)],
    "top_holdings_per_client": [("C1", 1, "AAPL", 6, 3600.0, 1.0)],
    "client_register_audit": [
        ("C1", "Oak", "name_mismatch", "Alder Fund", False, 1, DAYS[3], DAYS[3], 2400.0)
    ],
    "instrument_register_audit": [
        ("AAPL", "quoted", "USD", "w1", 2, 0, 6400.0, DAYS[3]),
        ("RARE", "unlisted", None, None, 1, 0, 400.0, None),
        ("VOD", "not_requested", "GBP", None, 0, 0, None, None),
        *(
            (x, "unlisted", None, None, 0, 0, None, None)
            for x in ("XAU", "XAG", "XPT", "XPD")
        ),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("book")
    for name in schemas.SCHEMAS:
        add_rows(tables_dir, name, INPUT_TABLES.get(name, []))
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, data_dir, name):
    assert_same_rows(
        collect_tuples(get_all_queries()[name](spark, data_dir)), EXPECTED[name]
    )


def test_revised_close_restates_january_and_preserves_issued_statement(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        restate = get_all_queries()["statement_restatement"]
        restated_df = restate(spark, data_dir, at("2024-02-01"), str(tmp_path))
        assert collect_tuples(restated_df) == [
            ("C1", JANUARY, 4200.0, 4200.0, 4400.0, 0, True)
        ]
        assert len(list((tmp_path / "issued").rglob("*.parquet"))) == 1


def test_beta_is_two_when_asset_moves_twice_as_much_as_benchmark(spark):
    market_returns = [(n % 5 - 2) / 100 for n in range(25)]

    def make_closes(beta: float, alpha: float) -> dict:
        return {
            str(JANUARY + timedelta(days=n)): math.prod(
                1 + alpha + beta * x for x in market_returns[:n]
            )
            for n in range(26)
        }

    response = equity("2024-02-01", SPY=make_closes(1, 0), AAPL=make_closes(2, 0.001))
    models = make_models(
        spark, fx_rates_raw=[fx("2024-01-01")], equity_prices_raw=[response]
    )
    returns_df = prices.daily_returns(prices.closing_prices(models.quotes))
    assert_same_rows(
        collect_tuples(prices.market_beta(returns_df, "SPY")),
        [("AAPL", 25, 0.001, 2.0, 1.0)],
    )


def test_proportional_fee_has_slope_of_one(spark):
    # Fees are 1%, except for two equal-sized outlier trades charged 10% and 0.1%.
    cases = [(n, n) for n in range(1, 31)] + [(10, 100), (10, 1)]
    ledger = [
        trade(quantity=str(quantity), fee_amount=str(fee)) for quantity, fee in cases
    ]
    models = make_models(
        spark, ledger_transactions_raw=ledger, fx_rates_raw=[fx("2024-01-01")]
    )
    expected = ("P001", 32, math.log(0.01), 1.0, math.log(10) / 4, 2)
    assert_same_rows(
        collect_tuples(fees.build_fee_schedule_report(models.trades)), [expected]
    )
