"""Validation of market data responses before they are landed.

Each validator takes responses (``raw``, ``file_name``, ``loaded_at``) and adds a failure
``reason``, detail columns and a ``passed`` flag. No rows are added or removed.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    get,
    json_object_keys,
    least,
    lit,
    map_contains_key,
    map_values,
    nullif,
    sha2,
    size,
    split,
    to_json,
    when,
)

from foliomart.domain import (
    OHLCV_FIELDS,
    EQUITY_SERIES,
    FX_SYMBOLS,
    METALS,
    QUOTE_CURRENCY,
)
from foliomart.functions.arithmetic import or_zero
from foliomart.functions.documents import (
    allow_duplicate_json_keys,
    is_truthy,
    json_number,
    json_object,
    large_json_object,
)
from foliomart.operators.joins import lookup_join
from foliomart.operators.parallelism import spread
from foliomart.operators.scratch import materialize_sized

INVALID_JSON = "invalid_json"


def _parse_quotes(responses: DataFrame) -> DataFrame:
    allow_duplicate_json_keys(responses.sparkSession)
    schema = "STRUCT<success: VARIANT, rates: MAP<STRING, VARIANT>>"
    return responses.withColumn("document", expr(json_object("raw", schema)))


def _invalid_symbols(symbols: Iterable[str]) -> Column:
    """List the symbols without a positive numeric rate in a successful response; null if none."""
    rates = col("document.rates")
    invalid_symbols = [
        when(or_zero(json_number(rates[symbol])) <= 0, symbol) for symbol in symbols
    ]
    symbols_csv = nullif(concat_ws(",", *invalid_symbols), lit(""))
    return when(is_truthy(col("document.success")), symbols_csv)


def _quote_failure_reason() -> Column:
    return (
        when(col("document").isNull(), INVALID_JSON)
        .when(~is_truthy(col("document.success")), "not_success")
        .when(col("invalid_symbols").isNotNull(), "invalid_rate")
    )


def _with_passed_flag(validated: DataFrame) -> DataFrame:
    return validated.withColumn("passed", col("reason").isNull())


def check_fx(responses: DataFrame) -> DataFrame:
    """Check that each FX response reports success and quotes the four required currencies."""
    parsed = _parse_quotes(responses).withColumn(
        "invalid_symbols", _invalid_symbols(FX_SYMBOLS)
    )
    return _with_passed_flag(
        parsed.select(
            *responses.columns,
            _quote_failure_reason().alias("reason"),
            "invalid_symbols",
        )
    )


def check_metals(responses: DataFrame) -> DataFrame:
    """Check that each metals response reports success and quotes all four metals in ounces per USD.

    Staging reads the inverse quotes, USD per ounce. Invalid inverse quotes are reported in
    ``unusable_quotes`` but do not fail the response.
    """
    detail_cols = {
        "invalid_symbols": _invalid_symbols(METALS),
        "unusable_quotes": _invalid_symbols(
            QUOTE_CURRENCY + ticker for ticker in METALS
        ),
    }
    parsed = _parse_quotes(responses).withColumns(detail_cols)
    return _with_passed_flag(
        parsed.select(
            *responses.columns, _quote_failure_reason().alias("reason"), *detail_cols
        )
    )


def check_equity(responses: DataFrame, instruments: DataFrame) -> DataFrame:
    """Check that each equity response covers its watchlist, with complete bars for every ticker."""
    allow_duplicate_json_keys(responses.sparkSession)
    schema = f"MAP<STRING, STRUCT<`{EQUITY_SERIES}`: MAP<STRING, MAP<STRING, STRING>>>>"
    parsed = spread(responses).withColumns(
        {
            "watchlist": get(split("file_name", "/"), 1),
            "tickers": json_object_keys("raw"),
            "series": map_values(expr(large_json_object("raw", schema)))[EQUITY_SERIES],
        }
    )
    empty_series = F.filter("series", lambda bars: bars.isNull() | (size(bars) == 0))
    count_cols = {
        "empty_series": array_size(empty_series).cast("long"),
        "incomplete_days": aggregate(
            "series",
            lit(0).cast("long"),
            lambda acc, bars: acc + _count_incomplete_bars(bars),
        ),
    }
    is_valid_json = col("empty_series").isNotNull()
    with_counts = _with_missing_tickers(
        parsed.withColumns(count_cols), instruments
    ).select(
        *responses.columns,
        when(is_valid_json, col("missing")).alias("missing_tickers"),
        *count_cols,
    )
    reason = (
        when(~is_valid_json, INVALID_JSON)
        .when(col("missing_tickers") > 0, "missing_ticker")
        .when(col("empty_series") > 0, "no_series")
        .when(col("incomplete_days") > 0, "missing_field")
    )
    return _with_passed_flag(with_counts.withColumn("reason", reason))


def get_validators_by_feed(
    instruments: DataFrame,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the validation function for each feed."""
    equity_validator = partial(check_equity, instruments=instruments)
    return {"fx": check_fx, "metals": check_metals, "equity": equity_validator}


def _count_incomplete_bars(bars: Column) -> Column:
    def is_incomplete(bar: Column) -> Column:
        field_checks = [map_contains_key(bar, field) for field in OHLCV_FIELDS.values()]
        return bar.isNull() | ~least(*field_checks)

    return or_zero(array_size(F.filter(map_values(bars), is_incomplete)))


def _with_missing_tickers(responses: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``missing``, the number of ``watchlist`` tickers absent from each response's ``tickers``.

    Responses for a watchlist usually have the same tickers, so each distinct list is matched once.
    Watchlists are only counted and joined, never collected into a single row.
    """
    watchlist_tickers = instruments.select("watchlist", "ticker").dropna()
    required_counts = watchlist_tickers.groupBy("watchlist").agg(
        count("*").alias("required")
    )
    hashed = responses.withColumn("ticker_list", sha2(to_json("tickers"), 256))
    matched_counts = materialize_sized(
        hashed.select(
            "watchlist", "ticker_list", explode_outer("tickers").alias("ticker")
        )
        .distinct()
        .join(watchlist_tickers, ["watchlist", "ticker"])
        .groupBy("watchlist", "ticker_list")
        .agg(count("*").alias("found"))
    )
    with_counts = lookup_join(
        lookup_join(hashed, required_counts, ["watchlist"]),
        matched_counts,
        ["watchlist", "ticker_list"],
    )
    return with_counts.withColumn("missing", or_zero("required") - or_zero("found"))
