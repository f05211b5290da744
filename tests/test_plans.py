"""Tests for query plans and result ordering that matter at scale, with broadcast joins disabled."""

import re

import pytest

from foliomart.registry import get_all_queries

RANKING_COLUMNS = {
    "currency_flows": "buy_value_sar",
    "fx_exposure": "exposure_sar",
    "holdings_table": "net_invested_sar",
    "net_invested_by_sector": "net_invested_sar",
    "price_change_by_ticker": "price_change",
    "price_table": "price_change",
    "value_by_client": "portfolio_value_sar",
}


@pytest.fixture(scope="module")
def result(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_all_queries()[name](session, str(data_root / "sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_joins_clients_after_aggregation(result):
    summary_plan = plan(result("fact_daily_portfolio_summary"))
    join_match = re.search(r"Join \[client_id", summary_plan)
    agg_match = re.search(
        r"HashAggregate\(keys=\[client_id#\d+, transaction_date", summary_plan
    )
    assert join_match.start() < agg_match.start()


def test_slicer_filters_are_applied_before_valuation(result):
    assert "Not(In(ticker, [XAG,XAU,XPD,XPT]))" in plan(
        result("allocation_page_sliced")
    )
    overview_plan = plan(result("overview_page_sliced"))
    assert overview_plan.index("LeftSemi") > overview_plan.index("Join [currency_code")
    market_plan = plan(result("market_page_sliced"))
    assert (
        "2024-02-29"
        in market_plan[
            re.search(r"ticker#\d+, trade_date#\d+, 8\)", market_plan).end() :
        ]
    )


@pytest.mark.parametrize("name, scans", [("dq_relationships", 0), ("dq_unique", 1)])
def test_key_checks_avoid_repeated_ledger_scans(result, name, scans):
    assert plan(result(name)).count("ledger_transactions_raw.parquet") == scans


@pytest.mark.parametrize("name", RANKING_COLUMNS)
def test_rankings_are_sorted_descending_with_nulls_last(result, name):
    values = [row[RANKING_COLUMNS[name]] for row in result(name).collect()]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


@pytest.mark.parametrize(
    "name", ["pnl_trend", "portfolio_value_trend", "price_index_trend"]
)
def test_trends_are_sorted_by_date_ascending(result, name):
    dates = [row.full_date for row in result(name).collect() if row.full_date]
    assert dates == sorted(dates)
