"""Tests for measures under grouping and slicers. All tests use 1 USD = 4 SAR and 1 GBP = 8 SAR."""

from datetime import date

import pytest

from foliomart.models.lineage import PRIMARY_KEYS
from foliomart.report import pages
from foliomart.report.measures import MEASURES, evaluate_measures
from foliomart.report.star import Slicers, StarSchema
from tests.builders import equity, fx, metals, make_models, trade
from tests.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    models = make_models(
        spark,
        ledger_transactions_raw=[
            trade("2024-01-10"),
            trade("2024-02-10", transaction_type="SELL", quantity="4"),
            trade(
                "2024-01-20", client_id="C2", ticker="XPT", currency="GBP", quantity="2"
            ),
        ],
        fx_rates_raw=[fx("2024-01-05")],
        metal_prices_raw=[metals("2024-01-20T12:00", 300.0)],
        equity_prices_raw=[
            equity(
                "2024-03-01",
                AAPL={
                    "2024-01-02": 1,
                    "2024-01-10": 100,
                    "2024-02-01": 125,
                    "2024-02-20": 150,
                },
                XPT={"2024-01-20": 100},
            )
        ],
    )
    return StarSchema(models.pin(*PRIMARY_KEYS).table)


def assert_measure_equals(star, measure, by, expected, **slicers):
    assert_same_rows(
        collect_tuples(evaluate_measures(star, [measure], by, Slicers(**slicers))),
        expected,
    )


def test_report_defines_26_measures():
    assert len(set(MEASURES)) == 26


def test_portfolio_value_uses_latest_date_per_group(star):
    assert_measure_equals(
        star, "portfolio_value_sar", ["client_id"], [("C1", 2000.0), ("C2", 2400.0)]
    )
    assert_measure_equals(star, "portfolio_value_sar", [], [(2000.0,)])
    assert_measure_equals(
        star, "portfolio_value_sar", [], [(2400.0,)], end=date(2024, 1, 31)
    )


def test_exposure_share_denominator_ignores_only_currency_slicer(star):
    group_by = ["currency_code"]
    assert_measure_equals(
        star,
        "exposure_share",
        group_by,
        [("USD", 0.6)],
        values={"currency_code": ["USD"]},
    )
    assert_measure_equals(
        star, "exposure_share", group_by, [("USD", 1.0)], values={"client_id": ["C1"]}
    )


def test_price_index_is_rebased_to_first_priced_date_in_range(star):
    aapl_filter = {"ticker": ["AAPL"], "source_name": []}
    assert_measure_equals(
        star, "price_index", ["month"], [(1, 100.0), (2, 137.5)], values=aapl_filter
    )
    start_date = date(2024, 2, 1)
    assert_measure_equals(
        star,
        "price_index",
        ["month"],
        [(2, 110.0)],
        values=aapl_filter,
        start=start_date,
    )


def test_holdings_include_trades_and_prices_before_date_range(star):
    assert_measure_equals(
        star, "holdings_value_sar", ["month"], [(1, 5600.0), (2, 5200.0)]
    )
    date_range = {"start": date(2024, 2, 5), "end": date(2024, 2, 15)}
    expected = [("AAPL", 3000.0), ("XPT", 1600.0)]
    assert_measure_equals(
        star, "holdings_value_sar", ["ticker"], expected, **date_range
    )


def test_holdings_in_any_currency_are_priced_from_usd_feeds(star):
    expected = [("EQUITY_API", 800.0), ("Metal Market Data", 2400.0)]
    gbp_filter = {"currency_code": ["GBP"]}
    assert_measure_equals(
        star, "holdings_value_sar", ["source_name"], expected, values=gbp_filter
    )


def test_measure_repeats_across_unrelated_dimension_attributes(star):
    result_df = evaluate_measures(
        star, ["transactions", "portfolio_value_sar"], ["sector"]
    )
    assert_same_rows(
        collect_tuples(result_df), [("TECHNOLOGY", 2, 2000.0), ("METALS", 1, 2000.0)]
    )


@pytest.mark.parametrize(
    ("measures", "by"),
    [(["profit"], []), (["pnl_sar"], ["desk"]), (["avg_price_sar"], ["client_name"])],
)
def test_invalid_measure_or_grouping_raises_value_error(star, measures, by):
    with pytest.raises(ValueError):
        evaluate_measures(star, measures, by)


@pytest.mark.parametrize("page", [pages.overview, pages.allocation])
def test_cards_are_returned_when_slicers_match_no_rows(star, page):
    ((visual, label, *values),) = collect_tuples(
        page(star, Slicers(values={"client_name": ["Nobody"]}))
    )
    assert (visual, label, set(values)) == ("cards", "all", {None})
