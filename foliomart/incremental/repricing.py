"""Apply new, corrected or retracted exchange rates to stored fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foliomart.functions.arithmetic import rates_differ
from foliomart.functions.keys import date_from_key
from foliomart.incremental.progress import StepLog
from foliomart.models.facts import convert_to_sar
from foliomart.models.fx import with_sar_rate
from foliomart.sources.tables import PartitionedTable

_RATE_COLUMNS = ("fx_rate_date", "exchange_rate")
_CHANGES_SCHEMA = """
    holding_key STRING, date_key INT, currency_key STRING,
    old_fx_rate_date DATE, new_fx_rate_date DATE, old_exchange_rate DOUBLE,
    new_exchange_rate DOUBLE, old_value_sar DOUBLE, new_value_sar DOUBLE"""


def with_current_rate(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each fact row to the rate that now applies, keeping the stored rate in ``old_`` columns."""
    stored = fact.withColumnsRenamed({name: f"old_{name}" for name in _RATE_COLUMNS})
    with_date = stored.withColumn("day", date_from_key())
    return with_sar_rate(with_date, rates, "day", by_key=True).drop("day")


def column_changed(name: str) -> Column:
    """Return a null-safe check that a column differs from its ``old_`` counterpart."""
    return ~col(name).eqNullSafe(col(f"old_{name}"))


def rate_changed() -> Column:
    """Check whether a row's rate date changed or its rate differs by more than the tolerance."""
    return column_changed("fx_rate_date") | rates_differ(
        col("old_exchange_rate"), col("exchange_rate")
    )


def find_stale_rates(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the currencies and dates in ``fact`` whose stored rate differs from ``rates``.

    Only four low-cardinality columns are scanned, and each task deduplicates them to a few rows.
    """
    stored_rates = fact.select("currency_key", "date_key", *_RATE_COLUMNS).distinct()
    return with_current_rate(stored_rates, rates).filter(
        column_changed("fx_rate_date") | column_changed("exchange_rate")
    )


def repricings(holdings: PartitionedTable) -> StepLog:
    """Return the per-step log of repriced transactions, with their old and new rates and values."""
    return StepLog(holdings, "repricings", _CHANGES_SCHEMA)


def reprice_holdings(holdings: PartitionedTable, rates: DataFrame, step: str) -> None:
    """Reprice the stored holdings fact table with ``rates``, without reading the ledger."""
    if holdings.has_applied(step):
        return
    partitions = holdings.partitions_of(find_stale_rates(holdings.read(), rates))
    repriced = with_current_rate(holdings.read(partitions), rates).withColumns(
        {
            "old_value_sar": col("value_sar"),
            "value_sar": convert_to_sar("transaction_value"),
        }
    )
    renames = {name: f"new_{name}" for name in (*_RATE_COLUMNS, "value_sar")}
    repricings(holdings).write(
        step, repriced.filter(rate_changed()).withColumnsRenamed(renames)
    )
    holdings.replace(step, repriced)
