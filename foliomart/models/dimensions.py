"""The five conformed dimensions shared by the fact tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, md5, month, year

from foliomart.domain import DEFAULT_SECTOR, METALS, SECTORS, SOURCE_TYPES
from foliomart.functions.keys import date_key
from foliomart.operators.rows import create_literal_df, union_all

SCHEMAS = {
    "dim_asset": (
        "asset_key STRING, ticker STRING, asset_name STRING, asset_type STRING, sector STRING"
    ),
    "dim_client": "client_key STRING, client_id STRING, client_name STRING",
    "dim_currency": "currency_key STRING, currency_code STRING",
    "dim_date": "date_key INT, full_date DATE, year INT, month INT, day INT",
    "dim_source": "source_key STRING, source_name STRING, source_type STRING",
}
# Maps each attribute to (tickers by class, default class).
_ASSET_CLASSES = {
    "asset_type": ({"METAL": tuple(METALS)}, "EQUITY"),
    "sector": (SECTORS, DEFAULT_SECTOR),
}


def asset_attributes() -> dict[str, Column]:
    """Return asset attributes derived from ``ticker``, so any table can add them without a join."""
    class_cols = {
        name: _classify_ticker(*rule) for name, rule in _ASSET_CLASSES.items()
    }
    return {"asset_name": col("ticker"), **class_cols}


def tickers_with(attribute: str, values: Sequence[str]) -> Column:
    """Rewrite ``attribute IN values`` as a ticker predicate that can be pushed down to the scan."""
    ticker = col("ticker")
    if attribute not in _ASSET_CLASSES:
        return ticker.isin(*values)
    classes, default = _ASSET_CLASSES[attribute]
    explicit_classes = (
        name for name in classes if (name in values) != (default in values)
    )
    in_list = ticker.isin(
        [symbol for name in explicit_classes for symbol in classes[name]]
    )
    return ~in_list if default in values else in_list


def _classify_ticker(classes: Mapping[str, Sequence[str]], default: str) -> Column:
    when_clauses = " ".join(
        f"WHEN ticker IN ({', '.join(map(repr, tickers))}) THEN '{name}'"
        for name, tickers in classes.items()
    )
    return expr(f"CASE {when_clauses} WHEN ticker IS NOT NULL THEN '{default}' END")


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date column."""
    return {"full_date": day, "year": year(day), "month": month(day), "day": F.day(day)}


def _union_distinct_values(col_name: str, *dfs: DataFrame) -> DataFrame:
    """Union single-column DataFrames and return their distinct non-null values."""
    return union_all(df.toDF(col_name) for df in dfs).distinct().dropna()


def build_dim_asset(equity_prices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the asset dimension from quoted and traded tickers, plus all four metals."""
    metals = create_literal_df(
        ledger.sparkSession, [[ticker] for ticker in METALS], "ticker STRING"
    )
    tickers = _union_distinct_values(
        "ticker", equity_prices.select("ticker"), ledger.select("ticker"), metals
    )
    return tickers.select(md5("ticker").alias("asset_key"), "ticker").withColumns(
        asset_attributes()
    )


def clients(raw_clients: DataFrame) -> DataFrame:
    """Build the client dimension, deduplicating by ID and keeping the name that sorts first."""
    return (
        raw_clients.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(F.min("client_name").alias("client_name"))
        .select(md5("client_id").alias("client_key"), "client_id", "client_name")
    )


def build_dim_currency(raw_ledger: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Build the currency dimension from traded and quoted codes, without normalizing them."""
    codes = _union_distinct_values(
        "currency_code",
        raw_ledger.select("currency"),
        exchange_rates.select("target_currency"),
    )
    return codes.select(md5("currency_code").alias("currency_key"), "currency_code")


def get_staged_dates(
    ledger: DataFrame,
    exchange_rates: DataFrame,
    metals: DataFrame,
    equity_prices: DataFrame,
) -> DataFrame:
    """Return the ``full_date`` of every staged row, including duplicates and nulls."""
    date_dfs = [
        ledger.select("transaction_date"),
        exchange_rates.select("rate_date"),
        metals.select(col("api_timestamp").cast("date")),
        equity_prices.select("trade_date"),
    ]
    return union_all(df.toDF("full_date") for df in date_dfs)


def dates(staged_dates: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed date. Gaps are not filled."""
    # Filter on the count rather than the date so pushdown does not duplicate the date parsing.
    distinct_df = (
        staged_dates.groupBy("full_date")
        .agg(count("full_date").alias("rows"))
        .filter("rows > 0")
    )
    return distinct_df.select(
        date_key("full_date").alias("date_key"), "full_date"
    ).withColumns(date_attributes(col("full_date")))


def sources(spark: SparkSession) -> DataFrame:
    """Build the source dimension, which lists the ledger and the two price feeds."""
    df = create_literal_df(
        spark, SOURCE_TYPES.items(), "source_name STRING, source_type STRING"
    )
    return df.select(md5("source_name").alias("source_key"), "*")
