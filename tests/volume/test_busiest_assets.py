import re
from hashlib import md5

import pytest

from foliomart.models import facts
from foliomart.plans import build
from foliomart.sources.schemas import EQUITY_PRICES, LEDGER
from tests.builders import add_rows, equity, trade
from tests.compare import assert_tables_equal

SUMMARY_TABLE = "fact_daily_portfolio_summary"


def test_build_uses_broadcast_join_for_hot_asset_prices(warehouse, written):
    build.build(warehouse, tests=build.Testing.SKIP)
    joins = re.findall(
        r"(\w+Join) \[asset_key.*LeftOuter", written(f"/{SUMMARY_TABLE}/")
    )
    assert joins == ["BroadcastHashJoin", "ShuffledHashJoin"]


@pytest.mark.parametrize(
    "assets, prices, expected",
    [(9, 0, []), (9, 10, ["AAPL", "UNQUOTED"]), (3, 99, ["AAPL", "UNQUOTED", "XPT"])],
)
def test_assets_beyond_broadcast_limits_are_still_priced(
    models, tmp_path, monkeypatch, assets, prices, expected
):
    tickers = 3 * ["UNQUOTED"] + 2 * ["XPT"] + ["XAU", None]
    add_rows(tmp_path / "tables", LEDGER, [trade(ticker=ticker) for ticker in tickers])
    add_rows(
        tmp_path / "tables",
        EQUITY_PRICES,
        [equity("2024-01-11", XPT={"2024-01-10": 7})],
    )
    monkeypatch.setattr(facts, "_BROADCAST_ASSETS", assets)
    monkeypatch.setattr(facts, "_BROADCAST_PRICES", prices)
    fact_dfs = [
        models.table(name).localCheckpoint()
        for name in facts.SCHEMAS
        if name != SUMMARY_TABLE
    ]
    hot_assets_df = facts.find_hot_assets(*fact_dfs, models.price_horizon)
    expected_keys = [md5(ticker.encode()).hexdigest() for ticker in expected]
    assert sorted(row.asset_key for row in hot_assets_df.collect()) == sorted(
        expected_keys
    )
    totals_df = facts.aggregate_client_days_from_facts(
        *fact_dfs, models.price_horizon, hot_assets_df
    )
    assert_tables_equal(
        facts.build_daily_summary(totals_df), models.table(SUMMARY_TABLE)
    )
