"""Revalue the daily portfolio summary to match a full rebuild as trades, quotes and clients change."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit, md5

from foliomart.functions.keys import date_key, date_from_key
from foliomart.incremental.prices import IncrementalPrices
from foliomart.incremental.progress import LoadWindow, StepLog, next_window
from foliomart.incremental.summary import EXACT_SUMMARY_SCHEMA, restate_summary
from foliomart.models import facts, staging
from foliomart.models.catalog import Models
from foliomart.models.facts import CLIENT_DAY_KEYS
from foliomart.models.fx import with_sar_rate
from foliomart.operators.joins import asof_join
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import symmetric_difference, sieve, union_all
from foliomart.operators.scratch import materialize, materialize_sized
from foliomart.sources.raw import (
    Tables,
    filter_by_arrival_time,
    filter_tables_by_load_time,
)
from foliomart.sources.schemas import LEDGER
from foliomart.sources.tables import PartitionedTable

_TRADES_SCHEMA = """
    client_id STRING, date_key INT, asset_key STRING, currency_code STRING, quantity DOUBLE,
    transaction_value DOUBLE, fees DECIMAL(38,4)"""


class RevaluedSummary:
    """Maintain the summary at ``path``, alongside the trades, prices and client IDs it depends on.

    The raw ledger is ordered by load time. Trades are stored before valuation and partitioned by
    trade week, so the few client-days affected by a changed quote can be found by partition pruning.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, EXACT_SUMMARY_SCHEMA, facts.PARTITIONING
        )
        self.restated = StepLog(
            self.table, "restated", "client_key STRING, date_key INT"
        )
        self._trades = PartitionedTable(
            spark, f"{path}_trades", _TRADES_SCHEMA, facts.PARTITIONING
        )
        self._prices = IncrementalPrices(spark, f"{path}_prices")
        self._client_ids = StepLog(self.table, "clients", "client_id STRING")

    def advance(self, raw: Tables, before: datetime | None) -> None:
        """Merge the client register and data loaded between the last step and ``before`` (exclusive)."""
        if (window := next_window(self.table, before)) is None:
            return
        snapshot = Models(
            self.table.spark, filter_tables_by_load_time(raw, None, before)
        )
        snapshot.pin("sar_rates", "dim_client")
        tasks = [
            lambda: self._add_trades(raw, window.before),
            lambda: self._prices.advance(raw, window.before),
            lambda: self._client_ids.write(window.step, snapshot.dim_client),
        ]
        run_concurrently(self.table.spark, lambda task: task(), tasks)
        unregistered = facts.find_unregistered_clients(
            self._trades.read(), snapshot.dim_client
        )
        if window.since is None:
            trades = facts.with_client_key(self._trades.read(), unregistered)
            totals = self._totals(trades, window, snapshot)
            self.table.replace(
                window.step, facts.build_daily_summary(totals), gather=False
            )
            return
        self.restated.write(
            window.step, self._affected_days(raw, window, snapshot, unregistered)
        )
        affected_days = (
            self.restated.read().filter(col("step") == window.step).drop("step")
        )
        trades = self._trades.read(self.table.partitions_of(affected_days))
        trades = sieve(
            facts.with_client_key(trades, unregistered), affected_days, CLIENT_DAY_KEYS
        )
        totals = self._totals(trades, window, snapshot)
        restate_summary(self.table, window.step, affected_days, totals)

    def _add_trades(self, raw: Tables, before: datetime) -> None:
        if window := next_window(self._trades, before):
            self._trades.append(
                window.step, _read_new_trades(raw, window), gather=False
            )

    def _totals(
        self, trades: DataFrame, window: LoadWindow, snapshot: Models
    ) -> DataFrame:
        with_rates = with_sar_rate(
            trades.withColumn("day", date_from_key()), snapshot.sar_rates, "day"
        )
        valued_trades = with_rates.withColumn(
            "value_sar", facts.convert_to_sar("transaction_value")
        )
        prices = self._prices.table.read()
        return facts.aggregate_client_days_from_facts(
            valued_trades, prices, window.before.date()
        )

    def _affected_days(
        self, raw: Tables, window: LoadWindow, snapshot: Models, unregistered: DataFrame
    ) -> DataFrame:
        last_step = self.table.last_step()
        horizon = window.before.date()
        rates = snapshot.sar_rates
        prices = self._prices.table.read()
        price_changes = self._prices.changes.read()
        price_changes = price_changes.filter(col("step") > last_step).filter(
            "action != 'update' OR NOT old_price_sar <=> new_price_sar"
        )
        old_rates = Models(
            snapshot.spark, filter_tables_by_load_time(raw, None, window.since)
        ).sar_rates
        rate_changes = symmetric_difference(old_rates, rates)
        affected_trades = [
            _read_new_trades(raw, window),
            self._trades_under(
                price_changes, prices, "asset_key", date_from_key(), horizon
            ),
            self._trades_under(
                rate_changes, rates, "currency_code", col("rate_date"), horizon
            ),
        ]
        days = union_all(
            df.select("client_id", "date_key") for df in affected_trades
        ).distinct()
        days = facts.with_client_key(days, unregistered).select(*CLIENT_DAY_KEYS)

        old_ids = self._client_ids.read().filter(col("step") == last_step).drop("step")
        changed_ids = materialize_sized(
            symmetric_difference(old_ids, snapshot.dim_client.select("client_id"))
        )
        if not changed_ids.isEmpty():
            rekeyed_trades = self._trades.read().join(
                changed_ids, "client_id", "left_semi"
            )
            days = days.union(
                rekeyed_trades.selectExpr(
                    "explode(array(md5(client_id), NULL))", "date_key"
                )
            )
        return days.distinct()

    def _trades_under(
        self,
        changes: DataFrame,
        quotes: DataFrame,
        key: str,
        day: Column,
        horizon: date,
    ) -> DataFrame:
        """Return trades dated from each changed quote until the next quote with the same ``key``."""
        changes = changes.select(key, day.alias("since"), lit(True).alias("is_changed"))
        quotes = sieve(quotes.select(key, day.alias("since")), changes, [key])
        valid_until = lead("since").over(
            Window.partitionBy(key).orderBy("since", "is_changed")
        )
        intervals = materialize(
            union_all([quotes, changes]).withColumn("until", valid_until)
        )
        week_bounds = (
            f"string(trunc({bound}, 'week'))" for bound in ("since", "until")
        )
        week_ranges = (
            intervals.filter("is_changed").selectExpr(*week_bounds).distinct().collect()
        )
        partitions = [
            week
            for week in self._trades.layout()
            if any(first <= week <= (last or week) for first, last in week_ranges)
        ]
        trades = sieve(self._trades.read(partitions), intervals, [key]).withColumn(
            "day", date_from_key()
        )
        joined = asof_join(
            trades, intervals, [key], "day", "since", ["is_changed"], horizon
        )
        return joined.filter("is_changed")


def _read_new_trades(raw: Tables, window: LoadWindow) -> DataFrame:
    ledger = staging.ledger(
        filter_by_arrival_time(LEDGER, raw(LEDGER), window.since, window.before)
    )
    return facts.with_trade_amounts(ledger).withColumns(
        {
            "date_key": date_key("transaction_date"),
            "asset_key": md5("ticker"),
            "quantity": col("quantity").cast("double"),
        }
    )
