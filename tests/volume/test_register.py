import pytest

from foliomart.incremental.register import ClientTables, with_inferred_clients
from foliomart.models.catalog import Models
from foliomart.operators import rows as row_operators
from foliomart.sources.schemas import CLIENTS, LEDGER
from tests.compare import assert_tables_equal, collect_tuples


def test_adding_client_does_not_shuffle_stored_trades(spark, models, tmp_path, written):
    clients_df = with_inferred_clients(models.raw(CLIENTS), models.raw(LEDGER))
    expected = Models(
        spark, lambda name: clients_df if name == CLIENTS else models.raw(name)
    )
    tables = ClientTables(spark, str(tmp_path / "stored"))
    tables.build(models.pin("fact_market_prices"))
    tables.apply(clients_df, models.fact_market_prices, "mended")
    assert "REBALANCE" not in written("stored/holdings") + written("stored/summary")
    assert_tables_equal(tables.holdings.read(), expected.fact_holdings)
    assert_tables_equal(tables.summary.read(), expected.fact_daily_portfolio_summary)


@pytest.mark.parametrize("words, most", [(1, 1000), (2**20, 101)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(row_operators, "_SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    lookup_df = df.filter("key IS NULL OR key % 10 = 0")
    candidates, unmatched = (
        collect_tuples(row_operators.sieve(df, lookup_df, ["key"], how))
        for how in ("left_semi", "left_anti")
    )
    assert set(collect_tuples(lookup_df)) <= set(candidates) and len(candidates) <= most
    assert len(candidates + unmatched) == len({*candidates, *unmatched}) == 1000
