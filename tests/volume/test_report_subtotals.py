import pytest

from foliomart.models.lineage import PRIMARY_KEYS
from foliomart.plans.queries import report_refresh
from foliomart.report import measures
from foliomart.report.star import HOLDINGS, NO_SLICERS, SUMMARY, Slicers, StarSchema
from foliomart.sources.schemas import CLIENTS, LEDGER
from tests.builders import add_rows, trade
from tests.compare import assert_tables_equal

LOOKUP_KEYS = {
    "allocation_by_asset_type": "asset_key",
    "currency_flows": "currency_key",
    "holdings_table": "asset_key",
    "net_invested_by_sector": "asset_key",
    "value_by_client": "client_key",
}


@pytest.fixture
def star(models, tmp_path) -> StarSchema:
    """Build a star schema with edge cases for aggregation.

    Includes clients that share a name but have different last trade dates, and an asset whose
    fee total overflows.
    """
    same_name_clients = [
        {"client_id": cid, "client_name": "Alder Fund"} for cid in ("C3", "C4", "C5")
    ]
    trades = [
        trade("2024-01-10", client_id="C3"),
        trade("2024-01-31", client_id="C4"),
        trade(client_id="C5", transaction_ts=None),
        trade("2024-02-02", client_id="C2", ticker="XAG"),
        *2 * [trade(client_id="C2", ticker="XAU", fee_amount="9" * 34)],
    ]
    add_rows(tmp_path / "tables", CLIENTS, same_name_clients)
    add_rows(tmp_path / "tables", LEDGER, trades)
    return StarSchema(models.pin(*PRIMARY_KEYS).table)


def test_facts_are_aggregated_before_dimension_join(spark, data_dir, written):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_refresh(session, data_dir)
    for dataset, key in LOOKUP_KEYS.items():
        join_input_plan = written(f"/{dataset}").rpartition(f"Join [{key}")[2]
        assert f"HashAggregate(keys=[{key}" in join_input_plan, dataset


def test_preaggregated_measures_match_row_level_measures(star):
    name_slicer = Slicers(values={"client_name": ["Alder Fund"]})
    names = ["as_of_date", "portfolio_value_sar", "pnl_sar", "avg_daily_return"]
    for group_cols, slicers in [
        (["client_name"], NO_SLICERS),
        (["client_name"], name_slicer),
        (["client_name", "month"], NO_SLICERS),
    ]:
        expected = measures.portfolio_measures(
            star.rows(SUMMARY, group_cols, slicers), group_cols
        )
        actual = measures.evaluate_measures(star, names, group_cols, slicers)
        assert_tables_equal(actual, expected.select(*group_cols, *names))

    group_cols = ["asset_type"]
    names = ["net_invested_sar", "transactions", "transaction_fees"]
    amounts_df = measures.with_trade_measures(
        star.rows(HOLDINGS, group_cols, NO_SLICERS)
    )
    actual = measures.evaluate_measures(star, names, group_cols)
    assert_tables_equal(
        actual,
        measures.trading_measures(amounts_df, group_cols).select(*group_cols, *names),
    )
    assert actual.filter("asset_type = 'METAL'").first().transaction_fees is None
