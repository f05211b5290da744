"""Test that incremental tables match a full rebuild regardless of batch boundaries or crashes."""

from foliomart.incremental.corrections import CurrentTransactions
from foliomart.incremental.prices import IncrementalPrices
from foliomart.incremental.register import ClientTables
from foliomart.incremental.repricing import reprice_holdings, repricings
from foliomart.incremental.revaluation import RevaluedSummary
from foliomart.incremental.summary import IncrementalSummary
from foliomart.models import facts
from foliomart.models.catalog import Models
from foliomart.sources import schemas
from foliomart.sources.files import Folder
from foliomart.sources.loads import RawTable
from foliomart.sources.tables import PartitionedTable
from tests.builders import CLIENTS, at, equity, make_df, fx, metals, make_models, trade
from tests.compare import assert_tables_equal, collect_tuples
from tests.crashes import crash

FEBRUARY = at("2024-02-01")
MARCH = at("2024-03-01")
LATE_LOAD_DATE = "2024-02-15"


def crash_after_write():
    return crash(Folder, "add_entry")


def test_late_trade_updates_trade_date_and_next_return(spark, tmp_path):
    ledger = [
        *(
            trade(day)
            for day in ("2024-01-10", "2024-01-20", "2024-01-25", "2024-01-30")
        ),
        trade("2024-01-15", LATE_LOAD_DATE, quantity="5"),
        trade("2024-01-30", LATE_LOAD_DATE),
        trade("2024-01-30", client_id=None),
        trade("2024-01-30", LATE_LOAD_DATE, client_id=None),
        trade(loaded=LATE_LOAD_DATE, transaction_ts=None),
    ]
    models = make_models(
        spark,
        ledger_transactions_raw=ledger,
        fx_rates_raw=[fx("2024-01-01")],
        equity_prices_raw=[equity("2024-01-01", AAPL={"2024-01-01": 100.00001})],
    ).pin("sar_rates", "quotes")
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.advance(models, FEBRUARY)
    unaffected_files = set(tmp_path.glob("week=2024-01-22/*"))
    with crash_after_write():
        summary.advance(models, MARCH)
    for cutoff in (MARCH, FEBRUARY):
        summary.advance(models, cutoff)
    assert_tables_equal(summary.table.read(), models.fact_daily_portfolio_summary)
    assert set(tmp_path.glob("week=2024-01-22/*")) == unaffected_files != set()


def test_revised_quote_revalues_only_affected_client_days(spark, tmp_path):
    closes = {"2024-01-01": 100, "2024-01-20": 110, "2024-01-29": 120}
    models = make_models(
        spark,
        ledger_transactions_raw=[
            *(trade(f"2024-01-{day:02}") for day in (3, 6, 10, 22, 30)),
            trade("2024-01-23", client_id="C2", ticker="IBM"),
            trade("2024-01-17", LATE_LOAD_DATE),
            trade(transaction_ts=None),
        ],
        fx_rates_raw=[
            fx("2024-01-01"),
            fx("2024-01-05"),
            fx("2024-01-02", 5.0, LATE_LOAD_DATE),
        ],
        equity_prices_raw=[
            equity("2024-01-30", AAPL=closes, IBM=closes),
            equity(LATE_LOAD_DATE, AAPL=closes | {"2024-01-20": 0}, IBM=closes),
        ],
    )
    summary = RevaluedSummary(spark, str(tmp_path / "summary"))
    summary.advance(models.raw, FEBRUARY)
    unaffected_partition = summary.table.layout()["2024-01-08"]
    with crash(Folder, "add_entry", after=True):
        summary.advance(models.raw, at("2024-02-20"))
    summary.advance(models.raw, MARCH)
    assert_tables_equal(summary.table.read(), models.fact_daily_portfolio_summary)
    restated_date_keys = sorted(
        row.date_key for row in summary.restated.read().collect()
    )
    assert restated_date_keys == [20240103, 20240117, 20240122]
    assert summary.table.layout()["2024-01-08"] == unaffected_partition


def build_client_change_models(spark) -> tuple[Models, Models]:
    """Build the models before and after C3 is added, C2 is removed and C1 is renamed."""
    days_by_client = {"C1": [10], "C2": [11, 22], "C3": [3, 11, 15], None: [15, 30]}
    ledger = [
        trade(f"2024-01-{day:02}", client_id=client, quantity=str(day))
        for client, trade_days in days_by_client.items()
        for day in trade_days
    ]
    tables = {
        schemas.LEDGER: [*ledger, trade(client_id="C3", transaction_ts=None)],
        schemas.FX_RATES: [fx("2024-01-01")],
        schemas.EQUITY_PRICES: [equity("2024-01-01", AAPL={"2024-01-01": 100})],
    }
    updated_clients = [
        {"client_id": id_, "client_name": "Cedar Trust"} for id_ in ("C1", "C3")
    ]
    return tuple(
        make_models(spark, **tables, name_ref=clients)
        for clients in (CLIENTS, updated_clients)
    )


def test_client_changes_do_not_double_count_in_summary(spark, tmp_path):
    old_models, new_models = build_client_change_models(spark)
    summary = RevaluedSummary(spark, str(tmp_path / "summary"))
    summary.advance(old_models.raw, FEBRUARY)
    summary.advance(new_models.raw, MARCH)
    assert_tables_equal(summary.table.read(), new_models.fact_daily_portfolio_summary)


def test_client_changes_apply_idempotently_after_crash(spark, tmp_path):
    old_models, new_models = build_client_change_models(spark)
    tables = ClientTables(spark, str(tmp_path))
    tables.build(old_models.pin("fact_market_prices"))
    update_args = new_models.raw(schemas.CLIENTS), old_models.fact_market_prices
    with crash(Folder, "add_entry", after=True):
        tables.apply(*update_args, "first")
    for step in ("first", "again"):
        tables.apply(*update_args, step)
    assert_tables_equal(tables.clients.read(), new_models.dim_client)
    assert_tables_equal(tables.holdings.read(), new_models.fact_holdings)
    assert_tables_equal(tables.summary.read(), new_models.fact_daily_portfolio_summary)
    reassignments = (
        tables.moves.read().groupBy("step").sum("old_transactions", "new_transactions")
    )
    assert collect_tuples(reassignments) == [("first", 6, 6)]


def test_incremental_run_reads_only_new_loads(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"), schemas.LEDGER)
    fallback_reader = make_models(spark).raw
    models = Models(
        spark,
        lambda name: table.read() if name == schemas.LEDGER else fallback_reader(name),
    )
    transactions = CurrentTransactions(spark, str(tmp_path / "transactions"))
    summary = IncrementalSummary(spark, str(tmp_path / "summary"))
    for row, cutoff in (
        (trade(), FEBRUARY),
        (trade("2024-01-11", LATE_LOAD_DATE), MARCH),
    ):
        # Corrupt the earlier loads so that any attempt to read them fails.
        for file in (tmp_path / "raw" / "rows").rglob("*.parquet"):
            file.write_bytes(b"unreadable")
        batch_df = make_df(spark, schemas.LEDGER, [row])
        table.append(batch_df, batch_df.select("file_name"))
        transactions.advance(table.read(), cutoff)
        summary.advance(models, cutoff)
    assert transactions.table.read().count() == summary.table.read().count() == 2


def test_repricing_applies_added_corrected_and_withdrawn_rates(spark, tmp_path):
    ledger = [trade(f"2024-01-{day}") for day in ("02", "11", "16", "21", "26")]
    ledger += [trade(currency=None), trade(transaction_ts=None)]
    initial_rates = [fx(f"2024-01-{day}", day / 5) for day in (10, 15, 20, 25)]
    late_rates = [
        fx("2024-01-01", 1.0, LATE_LOAD_DATE),
        fx("2024-01-15", 9.0, LATE_LOAD_DATE),
        fx("2024-01-25", None, LATE_LOAD_DATE),
    ]
    old_models = make_models(
        spark, ledger_transactions_raw=ledger, fx_rates_raw=initial_rates
    )
    new_models = make_models(
        spark, ledger_transactions_raw=ledger, fx_rates_raw=initial_rates + late_rates
    )
    new_models.pin("sar_rates")
    holdings = PartitionedTable(
        spark, str(tmp_path / "fact"), facts.HOLDINGS_SCHEMA, facts.PARTITIONING
    )
    holdings.overwrite(old_models.fact_holdings)
    with crash_after_write():
        reprice_holdings(holdings, new_models.sar_rates, "late")
    for step in ("late", "again"):
        reprice_holdings(holdings, new_models.sar_rates, step)
    assert_tables_equal(holdings.read(), new_models.fact_holdings)
    changes = repricings(holdings).read().orderBy("date_key")
    assert collect_tuples(
        changes.select("step", "date_key", "old_value_sar", "new_value_sar")
    ) == [
        ("late", 20240102, None, 1000.0),
        ("late", 20240116, 3000.0, 9000.0),
        ("late", 20240126, 5000.0, 4000.0),
    ]


def test_prices_are_inserted_updated_and_deleted(spark, tmp_path):
    models = make_models(
        spark,
        fx_rates_raw=[fx("2024-01-01"), fx("2024-01-12", 5.0, LATE_LOAD_DATE)],
        metal_prices_raw=[
            metals("2024-01-05"),
            metals("2024-01-05", loaded=LATE_LOAD_DATE, success=False),
        ],
        equity_prices_raw=[
            equity(
                "2024-01-20", AAPL={"2024-01-10": 1, "2024-01-11": 2, "2024-01-12": 3}
            ),
            equity(LATE_LOAD_DATE, AAPL={"2024-01-11": 20, "2024-01-13": 4}),
        ],
    )
    prices = IncrementalPrices(spark, str(tmp_path / "prices"))
    prices.advance(models.raw, FEBRUARY)
    with crash_after_write():
        prices.advance(models.raw, MARCH)
    prices.advance(models.raw, MARCH)
    assert_tables_equal(prices.table.read(), models.fact_market_prices)
    changes = prices.changes.read().select(
        "date_key", "action", "old_price_sar", "new_price_sar"
    )
    assert sorted(collect_tuples(changes)) == [
        *[(20240105, "delete", 8000.0, None)] * 4,
        (20240111, "update", 8.0, 80.0),
        (20240112, "update", 12.0, 15.0),
        (20240113, "insert", None, 20.0),
    ]


def test_corrections_upsert_transactions_and_count_versions(spark, tmp_path):
    ledger = [
        trade(transaction_id="resent"),
        trade(transaction_id="resent", loaded=LATE_LOAD_DATE),
        trade(),
        trade(
            loaded=LATE_LOAD_DATE, fee_amount=None, transaction_ts="2024-01-02T09:00:00"
        ),
        trade(transaction_id="reverted", fee_amount="2"),
        trade(transaction_id="reverted", loaded="2024-01-11"),
        trade(transaction_id="reverted", loaded=LATE_LOAD_DATE),
        trade(transaction_id=None),
        trade(transaction_id="", loaded=LATE_LOAD_DATE),
    ]
    raw_df = make_df(spark, schemas.LEDGER, ledger)
    transactions = CurrentTransactions(spark, str(tmp_path / "transactions"))
    transactions.advance(raw_df, FEBRUARY)
    with crash_after_write():
        transactions.advance(raw_df, MARCH)
    transactions.advance(raw_df, MARCH)
    current_df = transactions.table.read().select(
        "transaction_id", "fees", "copies", "amended"
    )
    assert sorted(collect_tuples(current_df)) == [
        (trade()["transaction_id"], None, 2, True),
        ("resent", 1, 2, False),
        ("reverted", 1, 3, True),
    ]
    assert (tmp_path / "transactions" / "shard=2024-01-08").is_dir()
    assert transactions.quarantine.read().count() == 2
