"""Derive model keys for data tests in one ledger scan, without building the full models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, md5

from foliomart.functions.keys import date_key, numeric_key
from foliomart.models import facts
from foliomart.models.catalog import Models
from foliomart.operators.joins import lookup_join
from foliomart.operators.scratch import materialize
from foliomart.sources.raw import filter_tables_by_load_time
from foliomart.sources.schemas import LEDGER

_CLIENT_DAY_KEYS = ["client_id", "transaction_date"]


class LedgerKeys:
    """Row counts and earliest load times per ledger ticker, currency and client-day."""

    def __init__(self, models: Models):
        self._models = models
        ledger = models.stg_ledger_transactions.withColumnRenamed(
            "currency_code", "currency"
        )
        grouping_sets = [["ticker"], ["currency"], _CLIENT_DAY_KEYS]
        self._keys = materialize(
            ledger.groupingSets(
                grouping_sets, "ticker", "currency", *_CLIENT_DAY_KEYS
            ).agg(
                count("*").alias("rows"),
                F.min("_loaded_at").alias("_loaded_at"),
                (grouping("client_id") == 0).alias("is_client_day"),
            )
        )

    def models(self, loaded_before: datetime | None = None) -> Models:
        """Return the models as of ``loaded_before``, with both ledger facts reduced to their keys.

        Each holdings row has a subset of the dimension keys and represents ``rows`` transactions.
        """

        def get_table(name: str) -> DataFrame:
            return self._keys if name == LEDGER else self._models.raw(name)

        models = Models(
            self._models.spark,
            filter_tables_by_load_time(get_table, None, loaded_before),
        )
        models.stg_ledger_transactions = models.raw(LEDGER)
        holdings = lookup_join(
            models.raw(LEDGER), models.dim_client, ["client_id"]
        ).withColumns(
            {
                "date_key": date_key("transaction_date"),
                "asset_key": md5("ticker"),
                "currency_key": md5("currency"),
            }
        )
        client_days = (
            holdings.filter("is_client_day").select(*facts.CLIENT_DAY_KEYS).distinct()
        )
        models.fact_holdings = holdings
        models.fact_daily_portfolio_summary = client_days.withColumn(
            "portfolio_summary_key", numeric_key(*facts.CLIENT_DAY_KEYS)
        )
        return models
