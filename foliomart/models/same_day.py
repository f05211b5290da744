"""Legacy versions of two fact tables, which join rates and prices on the exact date only.

They are kept so that previously published figures can be reproduced, quirks included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5

from foliomart.domain import QUOTE_CURRENCY
from foliomart.functions.arithmetic import amount_sum, or_zero
from foliomart.models import facts
from foliomart.operators.joins import lookup_join


def holdings(
    ledger: DataFrame, staged_rates: DataFrame, clients: DataFrame
) -> DataFrame:
    """Value trades at the same-day USD-based rate, or 1 if missing. No SAR cross rate is used."""
    rates = staged_rates.filter(col("base_currency") == QUOTE_CURRENCY).select(
        col("target_currency").alias("currency_code"),
        col("rate_date").alias("transaction_date"),
        col("exchange_rate").cast("double").alias("exchange_rate"),
    )
    with_rates_df = lookup_join(
        facts.with_trade_amounts(ledger), rates, ["currency_code", "transaction_date"]
    )
    return facts.with_holding_keys(
        with_rates_df.fillna({"exchange_rate": 1.0}), clients
    ).select(
        "holding_key",
        "date_key",
        "asset_key",
        "client_key",
        "currency_key",
        "transaction_type",
        "quantity",
        "price",
        "exchange_rate",
        "fees",
        "transaction_value",
        facts.convert_to_sar("transaction_value").alias("value_sar"),
    )


def build_daily_summary(holdings_fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each client's daily trades at same-day prices, or 0 if missing.

    An asset with two quotes on the same day is double-counted.
    """
    join_keys = ["asset_key", "date_key"]
    positions = holdings_fact.groupBy("client_key", *join_keys).agg(
        amount_sum("quantity").cast("double").alias("quantity"),
        amount_sum("fees").alias("fees"),
    )
    summary_key = md5(concat("client_key", lit("_"), col("date_key").cast("string")))
    return (
        lookup_join(positions, prices.select(*join_keys, "price_sar"), join_keys)
        .groupBy(*facts.CLIENT_DAY_KEYS)
        .agg(
            F.sum(col("quantity") * or_zero("price_sar")).alias("portfolio_value_sar"),
            amount_sum("fees").alias("total_fees"),
        )
        .select(summary_key.alias("portfolio_summary_key"), "*")
    )
