"""Client and instrument register reconciliation. The ledger is aggregated before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from foliomart.domain import METALS
from foliomart.functions.arithmetic import or_zero
from foliomart.models import dimensions
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import all_not_null, create_literal_df, union_all


def audit_clients(trades: DataFrame, register: DataFrame) -> DataFrame:
    """Return each client ID and name pair in ``trades`` with no register match, and the reason.

    An unknown ID gives its trades a null client key; a name mismatch alone does not.
    """
    trade_stats = trades.groupBy("client_id", "client_name").agg(
        count("*").alias("transactions"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum(F.abs("value_sar")).alias("traded_volume_sar"),
    )
    clients = dimensions.clients(register).withColumnRenamed(
        "client_name", "registered_name"
    )
    client_names = register.distinct().withColumn("is_registered", lit(True))
    issue = (
        when(coalesce("client_id", lit("")) == "", "missing_id")
        .when(~all_not_null("client_key"), "unknown_client")
        .when(coalesce("client_name", lit("")) == "", "missing_name")
        .when(~all_not_null("is_registered"), "name_mismatch")
    )
    return (
        lookup_join(
            lookup_join(trade_stats, clients, ["client_id"]),
            client_names,
            ["client_id", "client_name"],
        )
        .select(
            "client_id",
            "client_name",
            issue.alias("issue"),
            "registered_name",
            col("client_key").isNull().alias("null_client_key"),
            *trade_stats.columns[2:],
        )
        .dropna(subset="issue")
    )


def audit_instruments(
    trades: DataFrame, quotes: DataFrame, equity_bars: DataFrame, register: DataFrame
) -> DataFrame:
    """Return trade totals, last price date and ``status`` per listed, traded or feed ticker."""
    listings = register.withColumnRenamed("currency", "listed_currency")
    trade_stats = trades.groupBy("ticker", "currency_code").agg(
        count("*").alias("trades"), F.sum(F.abs("value_sar")).alias("volume")
    )
    is_mismatch = all_not_null("listed_currency") & ~expr(
        "currency_code <=> listed_currency"
    )
    ticker_sources = [
        listings,
        lookup_join(trade_stats, listings, ["ticker"]),
        quotes.filter(all_not_null("price")).select("ticker", "full_date"),
        equity_bars.select("ticker"),
        create_literal_df(trades.sparkSession, zip(METALS), "ticker STRING"),
    ]
    assets = (
        union_all(ticker_sources)
        .dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            F.max("listed_currency").alias("listed_currency"),
            F.max("watchlist").alias("watchlist"),
            or_zero(F.sum("trades")).alias("transactions"),
            or_zero(F.sum(when(is_mismatch, col("trades")))).alias(
                "currency_mismatches"
            ),
            F.sum("volume").alias("traded_volume_sar"),
            F.max("full_date").alias("last_price_date"),
        )
    )
    status = (
        when(~all_not_null("listed_currency"), "unlisted")
        .when(all_not_null("last_price_date"), "quoted")
        .when(all_not_null("watchlist") | col("ticker").isin(*METALS), "not_delivered")
        .otherwise("not_requested")
    )
    return assets.select("ticker", status.alias("status"), *assets.columns[1:])
