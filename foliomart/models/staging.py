"""Staging: parse raw text and JSON into typed rows and deduplicate quotes by latest load.

The models are Spark SQL statements over a named source, because the warehouse publishes them as
views. The DataFrame functions at the end of this module run the same statements.
"""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from foliomart.domain import (
    OHLCV_FIELDS,
    EQUITY_METADATA,
    EQUITY_PROVIDER,
    EQUITY_SERIES,
    METALS,
    QUOTE_CURRENCY,
)
from foliomart.functions import parsing
from foliomart.functions.documents import (
    allow_duplicate_json_keys,
    json_object,
    large_json_object,
)
from foliomart.operators.parallelism import spread
from foliomart.operators.rows import recency_rank_sql

BAR_KEY = ("ticker", "trade_date")
BAR_RANKING = (
    "loaded_at",
    "file_name",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
)
ALL_BAR_VALUES = tuple(OHLCV_FIELDS)
# The close is the first OHLCV tie-breaker, so deduplication picks the same close without the rest.
CLOSE_ONLY = ("close_price",)

_QUOTES_SCHEMA = """STRUCT<
    success: STRING, base: STRING, date: STRING, timestamp: STRING, rates: MAP<STRING, STRING>>"""


def _deduplicate_sql(keys: Sequence[str], ranking: Sequence[str]) -> str:
    return f"""
        |> EXTEND {recency_rank_sql(keys, ranking)} AS recency
        |> WHERE recency = 1
        |> DROP recency"""


def ledger_sql(
    source: str, passed_on: Sequence[str] = ("batch_id", "_loaded_at")
) -> str:
    """Return SQL that parses each ledger row into a typed row.

    The trade date is derived from ``transaction_ts``, not from the raw date column.
    """
    return f"""
        FROM {source}
        |> EXTEND {parsing.wall_clock("transaction_ts")} AS wall_clock
        |> SELECT transaction_id, client_id, client_name, portfolio_id, ticker, transaction_type,
            {parsing.to_amount("quantity")} AS quantity,
            {parsing.to_amount("price")} AS price,
            {parsing.to_amount("fee_amount")} AS fees,
            currency AS currency_code,
            try_cast(wall_clock AS TIMESTAMP_NTZ) AS transaction_ts,
            try_cast(wall_clock AS DATE) AS transaction_date,
            {", ".join(passed_on)}"""


def exchange_rates_sql(source: str) -> str:
    """Return SQL for one rate per date and currency pair from successful, dated responses."""
    keys = ("rate_date", "base_currency", "target_currency")
    return f"""
        FROM {source}
        |> SELECT inline(array({json_object("raw", _QUOTES_SCHEMA)})), file_name, loaded_at
        |> EXTEND {parsing.to_date("date")} AS rate_date,
            {parsing.to_integer("timestamp")} AS seconds
        |> WHERE {parsing.to_boolean("success")} AND rate_date IS NOT NULL
        |> SELECT rate_date,
            {parsing.from_epoch("seconds")} AS rate_timestamp,
            base AS base_currency,
            explode(rates) AS (target_currency, exchange_rate),
            file_name, loaded_at
        |> SET exchange_rate = {parsing.to_decimal("exchange_rate", 6)}
        {_deduplicate_sql(keys, ("loaded_at", "file_name", "exchange_rate", "rate_timestamp"))}"""


def precious_metals_sql(source: str) -> str:
    """Return SQL for one row of four USD prices per quote timestamp.

    Failed responses are not filtered out, so deduplication may keep one as the latest record.
    """
    price_exprs = ", ".join(
        f"{parsing.to_decimal(f'rates.{QUOTE_CURRENCY}{ticker}', 12)} AS {column}"
        for ticker, column in METALS.items()
    )
    return f"""
        FROM {source}
        |> SELECT inline(array_compact(array({json_object("raw", _QUOTES_SCHEMA)}))),
            file_name, loaded_at, raw
        |> EXTEND {parsing.to_integer("timestamp")} AS seconds
        |> SELECT {parsing.to_boolean("success")} AS success,
            base AS base_currency,
            {parsing.from_epoch("seconds")} AS api_timestamp,
            {price_exprs},
            file_name, loaded_at, raw
        {_deduplicate_sql(("api_timestamp",), ("loaded_at", "file_name", "raw"))}
        |> DROP raw"""


def equity_bars_sql(source: str, values: Sequence[str] = ALL_BAR_VALUES) -> str:
    """Return SQL that flattens valid responses into daily bars, without deduplication."""
    fields = ", ".join(f"`{OHLCV_FIELDS[name]}`: STRING" for name in values)
    schema = f"MAP<STRING, STRUCT<`{EQUITY_SERIES}`: MAP<STRING, STRUCT<{fields}>>>>"

    def parse_field_sql(name: str) -> str:
        parser = parsing.to_integer if name == "volume" else parsing.to_double
        return f"{parser(f'bar.`{OHLCV_FIELDS[name]}`')} AS {name}"

    return f"""
        FROM {source}
        |> SELECT explode({large_json_object("raw", schema)}) AS (ticker, response),
            file_name, loaded_at
        |> WHERE ticker != '{EQUITY_METADATA}'
        |> SELECT ticker, explode(response.`{EQUITY_SERIES}`) AS (day, bar), file_name, loaded_at
        |> SELECT ticker,
            {parsing.to_date("day")} AS trade_date,
            {", ".join(map(parse_field_sql, values))},
            file_name, loaded_at"""


def equity_prices_sql(source: str, values: Sequence[str] = ALL_BAR_VALUES) -> str:
    """Return SQL for the latest bar per ticker and date. Nulls are not filled from older loads."""
    ranking = [
        name for name in BAR_RANKING if name in values or name not in OHLCV_FIELDS
    ]
    return f"""
        {equity_bars_sql(source, values)}
        {_deduplicate_sql(BAR_KEY, ranking)}
        |> EXTEND '{EQUITY_PROVIDER}' AS source"""


VIEWS = {
    "stg_ledger_transactions": ledger_sql,
    "stg_exchange_rates": exchange_rates_sql,
    "stg_precious_metals": precious_metals_sql,
    "stg_equity_prices": equity_prices_sql,
}


def _run_sql(build_sql: Callable[[str], str], df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    view_name = f"staging_source_{uuid4().hex}"
    allow_duplicate_json_keys(spark)
    df.createTempView(view_name)
    try:
        return spark.sql(build_sql(view_name))
    finally:
        spark.catalog.dropTempView(view_name)


def ledger(
    raw_df: DataFrame, passed_on: Sequence[str] = ("batch_id", "_loaded_at")
) -> DataFrame:
    """Parse a batch or stream of raw ledger rows, leaving the ``passed_on`` columns unchanged."""
    return _run_sql(partial(ledger_sql, passed_on=passed_on), spread(raw_df))


def exchange_rates(raw_df: DataFrame) -> DataFrame:
    """Stage exchange-rate responses."""
    return _run_sql(exchange_rates_sql, raw_df)


def stage_precious_metals(raw_df: DataFrame) -> DataFrame:
    """Stage metal-price responses."""
    return _run_sql(precious_metals_sql, raw_df)


def flatten_equity_bars(
    raw_df: DataFrame, values: Sequence[str] = ALL_BAR_VALUES
) -> DataFrame:
    """Flatten equity responses without deduplicating overlapping loads."""
    return _run_sql(partial(equity_bars_sql, values=values), spread(raw_df))


def equity_prices(
    raw_df: DataFrame, values: Sequence[str] = ALL_BAR_VALUES
) -> DataFrame:
    """Stage equity responses. ``values`` is either ``ALL_BAR_VALUES`` or ``CLOSE_ONLY``."""
    return _run_sql(partial(equity_prices_sql, values=values), spread(raw_df))
