"""Incremental updates of warehouse tables, as a cheaper alternative to a rebuild."""

from collections.abc import Callable
from uuid import uuid4

from foliomart.functions.times import utc_now
from foliomart.incremental.corrections import CurrentTransactions
from foliomart.incremental.prices import IncrementalPrices
from foliomart.incremental.progress import get_high_watermark
from foliomart.incremental.repricing import reprice_holdings
from foliomart.incremental.revaluation import RevaluedSummary
from foliomart.models.catalog import Models
from foliomart.plans.warehouse import Warehouse
from foliomart.sources.schemas import FEED_TABLES, LEDGER
from foliomart.sources.tables import PartitionedTable


def update_transactions(warehouse: Warehouse) -> PartitionedTable:
    """Merge new ledger rows into the current transactions table."""
    transactions = CurrentTransactions(
        warehouse.spark, _incremental_table_path(warehouse, "transactions")
    )
    high_watermark = get_high_watermark(warehouse.raw, LEDGER)
    transactions.advance(warehouse.raw(LEDGER), high_watermark)
    return transactions.table


def update_summary(warehouse: Warehouse) -> PartitionedTable:
    """Merge new ledger rows, rates, prices and clients into the incremental daily summary."""
    summary = RevaluedSummary(
        warehouse.spark, _incremental_table_path(warehouse, "summary")
    )
    summary.advance(warehouse.raw, utc_now())
    return summary.table


def update_prices(warehouse: Warehouse) -> PartitionedTable:
    """Merge new feed documents into the incremental price fact table."""
    prices = IncrementalPrices(
        warehouse.spark, _incremental_table_path(warehouse, "prices")
    )
    prices.advance(
        warehouse.raw, get_high_watermark(warehouse.raw, *FEED_TABLES.values())
    )
    return prices.table


def update_rates(warehouse: Warehouse) -> PartitionedTable:
    """Apply the current exchange rates to ``fact_holdings`` in the latest release."""
    holdings = warehouse.release().fact_table("fact_holdings")
    rates = Models(warehouse.spark, warehouse.raw).pin("sar_rates").sar_rates
    reprice_holdings(holdings, rates, step=uuid4().hex)
    warehouse.update_catalog(["fact_holdings"])
    return holdings


UPDATES: dict[str, Callable[[Warehouse], PartitionedTable]] = {
    "transactions": update_transactions,
    "summary": update_summary,
    "prices": update_prices,
    "rates": update_rates,
}


def _incremental_table_path(warehouse: Warehouse, table_name: str) -> str:
    return f"{warehouse.root}/incremental/{table_name}"
