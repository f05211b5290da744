"""Business rule tests for the models, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from foliomart.domain import EQUITY_SOURCE, METAL_SOURCE
from foliomart.models import dimensions, facts
from foliomart.operators.rows import create_empty_df
from tests.builders import equity, fx, metals, make_models, trade
from tests.compare import assert_same_rows, collect_tuples


def test_usd_rate_takes_precedence_over_eur_cross_rate_per_currency(spark):
    responses = [
        fx("2024-01-10", base="EUR", rates={"USD": 2.0, "SAR": 9.0, "GBP": 0.5}),
        fx("2024-01-10", rates={"SAR": 4.0, "GBP": 0}),
        fx("2024-01-11", rates={"USD": 1.0}),
    ]
    rates = make_models(spark, fx_rates_raw=responses).sar_rates
    expected = {"SAR": 1.0, "USD": 4.0, "EUR": 8.0, "GBP": 16.0}
    assert_same_rows(
        collect_tuples(rates), [(date(2024, 1, 10), *rate) for rate in expected.items()]
    )


def test_trades_use_latest_valid_rate_as_of_trade_date(spark):
    responses = [
        fx("2024-01-10", 4.0),
        fx("2024-01-12", 5.0),
        fx("2024-01-12", "n/a", loaded="2024-02-01"),
        fx("2024-01-14", 6.0),
        fx("2024-01-14", 7.0, loaded="2024-02-01", success=False),
    ]
    ledger = [
        trade(day) for day in ("2024-01-09", "2024-01-10", "2024-01-13", "2030-06-01")
    ]
    models = make_models(spark, fx_rates_raw=responses, ledger_transactions_raw=ledger)
    assert dict(
        collect_tuples(models.fact_holdings.select("date_key", "value_sar"))
    ) == {
        20240109: None,
        20240110: 4000.0,
        20240113: 4000.0,
        20300601: 6000.0,
    }


def test_only_buy_and_sell_quantities_are_signed_and_values_are_unsigned(spark):
    ledger = [trade(transaction_type=txn_type) for txn_type in ("BUY", "SELL", "buy")]
    models = make_models(
        spark, fx_rates_raw=[fx("2024-01-10")], ledger_transactions_raw=ledger
    )
    amounts = models.fact_holdings.select("signed_quantity", "value_sar")
    assert set(collect_tuples(amounts)) == {(10, 4000.0), (-10, 4000.0), (None, 4000.0)}


def test_selling_max_quantity_preserves_decimal_precision(spark):
    max_quantity = "9" * 34 + ".9999"
    sale = trade(transaction_type="SELL", quantity=max_quantity)
    holdings = make_models(spark, ledger_transactions_raw=[sale]).fact_holdings
    assert collect_tuples(holdings.select("signed_quantity")) == [
        (Decimal(f"-{max_quantity}"),)
    ]


def test_failed_metals_response_invalidates_only_its_quote_timestamp(spark):
    responses = [
        metals("2024-01-10T08:00", 1900.0),
        metals("2024-01-10T20:00", 2000.0),
        metals("2024-01-10T20:00", loaded="2024-01-11", success=False),
    ]
    quotes = make_models(spark, metal_prices_raw=responses).quotes
    assert collect_tuples(
        quotes.filter("ticker = 'XAU'").select("price", "price_sar")
    ) == [(1900.0, None)]


@pytest.fixture(scope="module")
def week(spark):
    prices = equity(
        "2024-01-20",
        AAPL={"2024-01-10": 110, "2024-01-12": "None", "2024-01-15": 120},
        XPT={"2024-01-16": 1},
    )
    ledger = [
        trade("2024-01-10"),
        trade("2024-01-11"),
        trade("2024-01-11", transaction_type="SELL"),
        trade("2024-01-13"),
        trade("2024-01-15"),
        trade("2024-01-16", ticker="XPT"),
        trade(transaction_ts="unknown"),
        trade("2024-01-10", client_id="stranger"),
        trade("2024-01-10", client_id=None),
    ]
    return make_models(
        spark,
        ledger_transactions_raw=ledger,
        fx_rates_raw=[fx("2024-01-01")],
        metal_prices_raw=[metals("2024-01-16T12:00", 60.0)],
        equity_prices_raw=[prices],
    )


def test_quotes_keep_prices_from_both_sources(week):
    platinum = week.quotes.filter("ticker = 'XPT'").select("source_name", "price_sar")
    assert dict(collect_tuples(platinum)) == {EQUITY_SOURCE: 4.0, METAL_SOURCE: 240.0}


def test_daily_summary(week):
    rows = week.fact_daily_portfolio_summary.collect()
    metrics = {
        (row.client_key is not None, row.date_key): (
            row.portfolio_value_sar,
            row.daily_return,
        )
        for row in rows
    }
    assert metrics == {
        (True, 20240110): (4400.0, 0.0),
        # The price is forward-filled, and a SELL adds to the value just like a BUY.
        (True, 20240111): (8800.0, 1.0),
        # The latest price is null, so it is treated as 0 with no fallback to an older price.
        (True, 20240113): (0.0, -1.0),
        (True, 20240115): (4800.0, 0.0),
        # The metals feed takes precedence over the equity feed.
        (True, 20240116): (2400.0, -0.5),
        (True, None): (0.0, -1.0),
        # Unregistered clients are aggregated into one row with a null client key.
        (False, 20240110): (8800.0, 0.0),
    }
    assert sum(row.total_fees for row in rows) == Decimal(9)
    keys = {row.portfolio_summary_key for row in rows}
    assert len(keys) == len(rows) and min(keys) >= 0


def test_models_match_declared_schemas(week):
    for name, schema in (dimensions.SCHEMAS | facts.SCHEMAS).items():
        assert week.table(name).dtypes == create_empty_df(week.spark, schema).dtypes
