"""Deduplicate transactions to their latest version when overwritten files are reloaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from foliomart.incremental.progress import StepLog, next_window
from foliomart.models import staging
from foliomart.sources.raw import filter_by_arrival_time
from foliomart.sources.schemas import LEDGER, SCHEMAS
from foliomart.sources.tables import PartitionedTable, Partitioning

_SCHEMA = """
    transaction_id STRING, client_id STRING, portfolio_id STRING, ticker STRING,
    transaction_type STRING, quantity DECIMAL(38,4), price DECIMAL(38,4), fees DECIMAL(38,4),
    currency_code STRING, transaction_ts TIMESTAMP_NTZ, batch_id STRING, _loaded_at TIMESTAMP_NTZ,
    copies BIGINT, amended BOOLEAN"""

# The latest load takes precedence. The other columns are only deterministic tie-breakers.
_VERSION_ORDER_COLUMNS = (
    "_loaded_at",
    "batch_id",
    "transaction_ts",
    "quantity",
    "price",
    "fees",
    "transaction_type",
    "ticker",
    "currency_code",
    "client_id",
    "portfolio_id",
)

# Partition by ID only, since a correction may change any other column. IDs normally start with
# their batch date, so a load touches few weekly partitions. Other IDs are hash-partitioned.
_DATE_FROM_ID_SQL = (
    r"regexp_replace(transaction_id, r'(?s)^(?:T(20\d\d)(\d\d)(\d\d)T)?.*', '$1-$2-$3')"
)
_SHARD_PARTITIONING = Partitioning(
    "shard",
    f"""coalesce(
        string(trunc(try_cast({_DATE_FROM_ID_SQL} AS DATE), 'week')),
        concat('other-', pmod(xxhash64(transaction_id), 64)))""",
    "STRING",
)


class CurrentTransactions:
    """Maintain the latest version of each transaction at ``path``.

    ``copies`` counts the records received and ``amended`` flags changed amounts. Rows without an
    ID cannot be matched and are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, _SCHEMA, _SHARD_PARTITIONING)
        self.quarantine = StepLog(self.table, "quarantine", SCHEMAS[LEDGER])

    def advance(self, raw_ledger: DataFrame, before: datetime | None) -> None:
        """Merge the raw rows loaded between the last step and ``before`` (exclusive)."""
        if (window := next_window(self.table, before)) is None:
            return
        incoming = filter_by_arrival_time(
            LEDGER, raw_ledger, window.since, window.before
        )
        has_id = coalesce("transaction_id", lit("")) != ""
        self.quarantine.write(window.step, incoming.filter(~has_id))
        versions = staging.ledger(incoming.filter(has_id)).withColumns(
            {"copies": lit(1), "amended": lit(False)}
        )
        self.table.merge(
            window.step, versions.select(self.table.columns), _merge_latest_versions
        )


def _merge_latest_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    amounts = struct("quantity", "price", "fees")
    return (
        stored.unionByName(arrived)
        .groupBy("transaction_id")
        .agg(
            F.max(struct(*_VERSION_ORDER_COLUMNS)).alias("winner"),
            F.sum("copies").alias("copies"),
            (F.max("amended") | (F.min(amounts) != F.max(amounts))).alias("amended"),
        )
        .select("transaction_id", "winner.*", "copies", "amended")
    )
