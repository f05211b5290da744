"""Incrementally update the market price fact table from the FX, metals and equity feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, when

from foliomart.domain import EQUITY_SOURCE
from foliomart.functions.keys import date_key
from foliomart.incremental.progress import StepLog, next_window
from foliomart.incremental.repricing import (
    column_changed,
    find_stale_rates,
    rate_changed,
    with_current_rate,
)
from foliomart.models import facts
from foliomart.models.catalog import Models
from foliomart.operators.rows import latest, union_all
from foliomart.operators.scratch import materialize
from foliomart.sources.raw import Tables, filter_tables_by_load_time
from foliomart.sources.tables import PartitionedTable

_KEY_COLUMNS = ("market_price_key", "asset_key", "date_key", "source_key")
_VALUE_COLUMNS = ("price", "price_sar", "exchange_rate", "fx_rate_date", "loaded_at")
_CHANGES_SCHEMA = """
    market_price_key STRING, asset_key STRING, date_key INT, source_key STRING, action STRING,
    old_price DOUBLE, new_price DOUBLE, old_price_sar DOUBLE, new_price_sar DOUBLE"""


class IncrementalPrices:
    """Maintain the price fact table at ``path``, logging ``changes`` after the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, facts.MARKET_PRICES_SCHEMA, facts.PARTITIONING
        )
        self.changes = StepLog(self.table, "changes", _CHANGES_SCHEMA)

    def advance(self, raw: Tables, before: datetime | None) -> None:
        """Merge the documents loaded between the last step and ``before`` (exclusive).

        Only new equity documents are parsed; a bar replaces the stored one unless the stored one
        was fetched later. The FX and metals feeds produce one document per day and are restaged in
        full, because a new response can also retract a price or restore an older one.
        """
        table = self.table
        if (window := next_window(table, before)) is None:
            return
        snapshot = Models(
            table.spark, filter_tables_by_load_time(raw, None, window.before)
        )
        increment = Models(
            table.spark, filter_tables_by_load_time(raw, window.since, window.before)
        )
        if window.since is None:
            table.replace(window.step, snapshot.quotes, gather=False)
            return

        snapshot.substitute("equity_closes", increment.equity_closes)
        incoming = (
            snapshot.pin("sar_rates").pin("fact_market_prices").fact_market_prices
        )
        is_equity = col("source_key") == md5(lit(EQUITY_SOURCE))
        affected = [
            incoming.filter(is_equity),
            increment.stg_precious_metals.withColumn(
                "date_key", date_key("api_timestamp")
            ),
            find_stale_rates(table.read(), snapshot.sar_rates),
        ]
        partitions = table.partitions_of(
            union_all(df.select("date_key") for df in affected)
        )
        incoming = incoming.filter(table.falls_into(partitions))
        stored = table.read(partitions)

        repriced = with_current_rate(
            stored.filter(is_equity), snapshot.sar_rates
        ).withColumn("price_sar", facts.convert_to_sar("price"))
        candidates = union_all([incoming.withColumn("is_fresh", lit(True)), repriced])
        latest_prices = latest(candidates, _KEY_COLUMNS, ["loaded_at", "is_fresh"])
        merged = materialize(latest_prices.select(table.columns))
        self.changes.write(window.step, _compute_changes(stored, merged))
        emptied_partitions = table.partitions_of(stored) - table.partitions_of(merged)
        table.replace(window.step, merged, emptied_partitions, gather=False)


def _compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    action = (
        when(col("was_stored").isNull(), "insert")
        .when(col("is_stored").isNull(), "delete")
        .when(
            column_changed("price") | column_changed("loaded_at") | rate_changed(),
            "update",
        )
    )
    old_values = old.select(
        *_KEY_COLUMNS,
        *(col(name).alias(f"old_{name}") for name in _VALUE_COLUMNS),
        lit(True).alias("was_stored"),
    )
    return (
        old_values.join(
            new.withColumn("is_stored", lit(True)), list(_KEY_COLUMNS), "full"
        )
        .withColumn("action", action)
        .dropna(subset="action")
        .withColumnsRenamed({"price": "new_price", "price_sar": "new_price_sar"})
    )
