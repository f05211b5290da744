"""Apply client register changes, rekeying trades to or from the null client key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from foliomart.incremental.progress import StepLog
from foliomart.incremental.summary import EXACT_SUMMARY_SCHEMA, restate_summary
from foliomart.models import dimensions, facts
from foliomart.models.catalog import Models
from foliomart.models.facts import CLIENT_DAY_KEYS, PARTITIONING
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import (
    symmetric_difference,
    filter_by_keys,
    sieve,
    union_all,
)
from foliomart.operators.scratch import materialize_sized
from foliomart.sources.tables import PartitionedTable, Partitioning

_SHARD_PARTITIONING = Partitioning("shard", "left(client_key, 1)", "STRING")
_CHANGES_SCHEMA = """
    client_key STRING, date_key INT, action STRING, old_transactions BIGINT,
    new_transactions BIGINT"""


def with_inferred_clients(register: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a row with a null name for each ledger client missing from the register."""
    ledger_clients = ledger.select("client_id").filter("client_id != ''").distinct()
    return union_all(
        [register, ledger_clients.join(register, "client_id", "left_anti")]
    )


class ClientTables:
    """Maintain the three tables under ``path`` that depend on the client register.

    Holdings retain ``client_id`` so that null client keys can be resolved later.
    ``moves`` logs the client-days whose transaction count changed in each step.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(
            name: str, schema: str, partitioning: Partitioning
        ) -> PartitionedTable:
            return PartitionedTable(spark, f"{path}/{name}", schema, partitioning)

        self.clients = open_table(
            "clients", dimensions.SCHEMAS["dim_client"], _SHARD_PARTITIONING
        )
        self.holdings = open_table(
            "holdings", f"{facts.HOLDINGS_SCHEMA}, client_id STRING", PARTITIONING
        )
        self.summary = open_table("summary", EXACT_SUMMARY_SCHEMA, PARTITIONING)
        self.moves = StepLog(self.summary, "moves", _CHANGES_SCHEMA)

    def build(self, models: Models) -> None:
        """Rebuild all three tables. The price fact is read repeatedly, so consider pinning it."""
        self.clients.overwrite(models.dim_client)
        self.holdings.overwrite(models.resolve_clients().keyed_trades, gather=False)
        prices = models.fact_market_prices
        horizon = models.price_horizon
        holdings = self.holdings.read()
        hot_assets = facts.find_hot_assets(holdings, prices, horizon)
        totals = facts.aggregate_client_days_from_facts(
            holdings, prices, horizon, hot_assets
        )
        self.summary.overwrite(facts.build_daily_summary(totals), gather=False)

    def apply(self, register: DataFrame, prices: DataFrame, step: str) -> None:
        """Sync the tables with ``register``; ``prices`` must be the fact they were built with.

        Changes are detected against the client dimension, so it is written last to make an
        interrupted step safe to retry.
        """
        clients = materialize_sized(dimensions.clients(register))
        changed = materialize_sized(symmetric_difference(self.clients.read(), clients))
        if not self.holdings.has_applied(step):
            ids = changed.select("client_id").distinct()
            keys = lookup_join(
                ids, clients.select("client_id", "client_key"), ["client_id"]
            )
            statuses = keys.selectExpr(
                "client_id", "client_key IS NOT NULL AS is_registered"
            )
            self._move_trades(materialize_sized(statuses), prices, step)
        shards = self.clients.partitions_of(changed)
        self.clients.replace(
            step, clients.filter(self.clients.falls_into(shards)), shards
        )

    def _move_trades(
        self, changed_clients: DataFrame, prices: DataFrame, step: str
    ) -> None:
        """Rekey trades, joining only ``changed_clients`` and shuffling only the affected days."""

        def rekey(holdings: DataFrame) -> DataFrame:
            key_sql = "if(is_registered IS NULL, old_key, if(is_registered, md5(client_id), NULL))"
            stored = holdings.withColumnRenamed("client_key", "old_key")
            return lookup_join(stored, changed_clients, ["client_id"]).withColumn(
                "client_key", expr(key_sql)
            )

        def filter_to_affected_days(df: DataFrame) -> DataFrame:
            return filter_by_keys(
                sieve(df, affected_days, CLIENT_DAY_KEYS),
                affected_days,
                CLIENT_DAY_KEYS,
            )

        def unpivot_keys(holdings: DataFrame) -> DataFrame:
            stack_sql = (
                "stack(2, old_key, true, client_key, false) AS (client_key, is_old)"
            )
            return holdings.selectExpr(stack_sql, "date_key")

        rekeyed_trades = rekey(self.holdings.read()).filter(
            "NOT old_key <=> client_key"
        )
        affected_days = materialize_sized(
            unpivot_keys(rekeyed_trades).select(*CLIENT_DAY_KEYS).distinct()
        )
        holdings = rekey(self.holdings.read(self.holdings.partitions_of(affected_days)))

        old_count = count_if("is_old")
        new_count = count_if(~col("is_old"))
        counts = filter_to_affected_days(unpivot_keys(holdings)).groupBy(
            *CLIENT_DAY_KEYS
        )
        counts = counts.agg(
            when(old_count == 0, "insert")
            .when(new_count == 0, "delete")
            .otherwise("update")
            .alias("action"),
            old_count.alias("old_transactions"),
            new_count.alias("new_transactions"),
        )
        self.moves.write(step, counts.filter("old_transactions != new_transactions"))
        totals = facts.aggregate_client_days_from_facts(
            filter_to_affected_days(holdings), prices
        )
        restate_summary(self.summary, step, affected_days, totals)
        self.holdings.replace(step, holdings, gather=False)
