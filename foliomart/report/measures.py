"""The report's 26 measures, grouped by any attributes and filtered by any slicers.

Measures are organized into four groups, each computed in a shared pass over the data. Every group
defines all of its columns; Spark prunes the ones that were not requested.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    grouping_id,
    lead,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from foliomart.domain import BUY, SELL
from foliomart.functions.arithmetic import amount_sum, net, relative_change, sign_color
from foliomart.functions.keys import date_from_key
from foliomart.models.facts import signed_amount_sql
from foliomart.operators.joins import asof_join, with_totals
from foliomart.operators.rows import all_not_null, keep, union_all
from foliomart.report.star import (
    ATTRIBUTES,
    DATE_ATTRIBUTES,
    HOLDINGS,
    NO_SLICERS,
    PRICES,
    SUMMARY,
    Slicers,
    StarSchema,
    get_fact_attributes,
)

# Point-in-time portfolio measures, mapped to their columns in the summary fact table.
_BALANCE_MEASURES = {
    "portfolio_value_sar": "portfolio_value_sar",
    "total_investment_sar": "total_investment",
    "currency_exposure_sar": "currency_exposure_sar",
}
_ADDITIVE_MEASURES = (
    "buy_value_sar",
    "sell_value_sar",
    "traded_volume_sar",
    "transactions",
    "exposure_sar",
)


def _color_columns(**measures: str) -> dict[str, Column]:
    return {color_col: sign_color(measure) for color_col, measure in measures.items()}


def last_client_days(client_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each client's latest balances per group, with the sum and count of daily returns."""
    return client_days.groupBy(*dict.fromkeys([*by, "client_key"])).agg(
        F.max("date_key").alias("date_key"),
        *(
            max_by(column, "date_key").alias(column)
            for column in _BALANCE_MEASURES.values()
        ),
        F.sum("daily_return").alias("daily_return"),
        count("daily_return").alias("returns"),
    )


def portfolio_measures(client_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute value, investment and P&L as of each group's latest date, plus its mean daily return.

    Pre-aggregating the input with :func:`last_client_days` gives the same result.
    """
    return_count = (
        F.sum("returns") if "returns" in client_days.columns else count("daily_return")
    )
    daily_df = client_days.groupBy(*by, "date_key").agg(
        *(F.sum(column).alias(name) for name, column in _BALANCE_MEASURES.items()),
        F.sum("daily_return").alias("return_sum"),
        return_count.alias("returns"),
    )
    return (
        daily_df.groupBy(*by)
        .agg(
            F.max(date_from_key()).alias("as_of_date"),
            *(max_by(name, "date_key").alias(name) for name in _BALANCE_MEASURES),
            try_divide(F.sum("return_sum"), F.sum("returns")).alias("avg_daily_return"),
        )
        .withColumn("pnl_sar", net("portfolio_value_sar", "total_investment_sar"))
        .withColumn("return_ratio", try_divide("pnl_sar", "total_investment_sar"))
        .withColumns(
            _color_columns(
                value_color="portfolio_value_sar",
                pnl_color="pnl_sar",
                return_color="return_ratio",
                avg_return_color="avg_daily_return",
            )
        )
    )


def with_trade_measures(holdings: DataFrame) -> DataFrame:
    """Add each transaction's contribution to the additive trading measures."""
    return holdings.selectExpr(
        "*",
        f"if(transaction_type = '{BUY}', abs(value_sar), NULL) AS buy_value_sar",
        f"if(transaction_type = '{SELL}', abs(value_sar), NULL) AS sell_value_sar",
        "abs(value_sar) AS traded_volume_sar",
        "1 AS transactions",
        "fees AS transaction_fees",
        f"{signed_amount_sql('value_sar')} AS exposure_sar",
    )


def summed_trade_amounts(holdings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the :func:`with_trade_measures` columns per group and flag fee totals that overflowed."""
    total_fees = amount_sum("fees")
    return (
        with_trade_measures(holdings)
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
            total_fees.alias("transaction_fees"),
            (total_fees.isNull() & (count("fees") > 0)).alias("fees_overflowed"),
        )
    )


def trading_measures(
    amounts_df: DataFrame, by: Sequence[str], subtotals: bool = False
) -> DataFrame:
    """Aggregate the :func:`with_trade_measures` columns. The result can be rolled up further.

    With ``subtotals``, every subset of ``by`` is aggregated too, and ``level`` is the grouping ID,
    a bitmask of the rolled-up attributes. Fees are summed without currency conversion.
    """
    total_fees = amount_sum("transaction_fees")
    if "fees_overflowed" in amounts_df.columns:
        total_fees = when(~bool_or("fees_overflowed"), total_fees)
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
        total_fees.alias("transaction_fees"),
    ]
    if subtotals:
        active_clients = count_distinct("client_key").alias("active_clients")
        totals_df = amounts_df.cube(*by).agg(
            *agg_exprs, active_clients, grouping_id().cast("int").alias("level")
        )
    else:
        totals_df = amounts_df.groupBy(*by).agg(*agg_exprs)
    net_df = totals_df.withColumn(
        "net_invested_sar", net("buy_value_sar", "sell_value_sar")
    )
    return net_df.withColumns(
        _color_columns(net_color="net_invested_sar", exposure_color="exposure_sar")
    )


def daily_prices(prices_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean ``price_sar`` and the number of ``quotes`` per group and date."""
    return prices_df.groupBy(*by, "date_key").agg(
        avg("price_sar").alias("price_sar"), count("price_sar").alias("quotes")
    )


def price_endpoint_aggregates() -> dict[str, Column]:
    """Return aggregates over :func:`daily_prices`. First and last skip null prices; latest does not."""
    priced_date = when(all_not_null("price_sar"), date_from_key())
    return {
        "first_date": F.min(priced_date),
        "first_price": min_by("price_sar", priced_date),
        "last_date": F.max(priced_date),
        "last_price": max_by("price_sar", priced_date),
        "latest_date": F.max(date_from_key()),
        "latest_price_sar": max_by("price_sar", "date_key"),
    }


def price_change() -> Column:
    """Return the relative change from first to last price (see :func:`price_endpoint_aggregates`)."""
    return relative_change(col("last_price"), col("first_price"))


def price_index(price_col: str, start_price_col: str) -> Column:
    """Rebase a price so that the start price equals 100."""
    return try_divide(price_col, start_price_col) * 100


def _evaluate_portfolio(
    star: StarSchema, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    if set(by).isdisjoint(ATTRIBUTES["client_key"]):
        return portfolio_measures(star.rows(SUMMARY, by, slicers), by)
    return portfolio_measures(
        star.subtotals(SUMMARY, by, slicers, last_client_days), by
    )


def _evaluate_trading(
    star: StarSchema, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    return trading_measures(
        star.subtotals(HOLDINGS, by, slicers, summed_trade_amounts), by
    )


def _evaluate_trading_with_share(
    star: StarSchema, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Compute trading measures plus exposure share, whose total ignores currency grouping and slicers."""
    currency_attrs = ATTRIBUTES["currency_key"]
    other_attrs = [name for name in by if name not in currency_attrs]
    trading_df = _evaluate_trading(star, by, slicers)
    if other_attrs and not any(map(slicers.values.get, currency_attrs)):
        total_exposure = F.sum("exposure_sar").over(Window.partitionBy(*other_attrs))
        return trading_df.withColumn(
            "exposure_share", try_divide("exposure_sar", total_exposure)
        )
    # Grouping by currency first lets both sides reuse one shuffle, unless currency is filtered.
    totals_df = (
        _evaluate_trading(star, by, slicers.without(currency_attrs))
        .groupBy(*other_attrs)
        .agg(F.sum("exposure_sar").alias("total"))
    )
    share = try_divide("exposure_sar", "total")
    return with_totals(trading_df, totals_df, other_attrs).withColumn(
        "exposure_share", share
    )


def _evaluate_market(
    star: StarSchema, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Compute the market measures.

    The price index is based on the first priced date of the filtered range, not of each group.
    """
    endpoint_aggs = price_endpoint_aggregates()
    series_window = Window.partitionBy(
        *(name for name in by if name not in DATE_ATTRIBUTES)
    )
    mean_price = try_divide(F.sum(col("price_sar") * col("quotes")), F.sum("quotes"))
    return (
        daily_prices(star.rows(PRICES, by, slicers), by)
        .withColumn("start_price", endpoint_aggs["first_price"].over(series_window))
        .groupBy(*by)
        .agg(
            mean_price.alias("avg_price_sar"),
            F.max("start_price").alias("start_price"),
            *(expr.alias(name) for name, expr in endpoint_aggs.items()),
        )
        .withColumn("price_index", price_index("avg_price_sar", "start_price"))
        .withColumn("price_change", price_change())
        .withColumns(_color_columns(change_color="price_change"))
    )


def _evaluate_holdings_value(
    star: StarSchema, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Value the open positions on each group's last date, at the latest prices as of that date.

    Date slicers select the valuation date but do not exclude earlier trades and prices.
    """
    date_attrs = [name for name in by if name in DATE_ATTRIBUTES]
    source_attrs = [name for name in by if name in ATTRIBUTES["source_key"]]
    holding_attrs = [name for name in by if name not in date_attrs + source_attrs]
    periods_df = (
        star.dates(slicers)
        .groupBy(*date_attrs)
        .agg(F.max("full_date").alias("valuation_date"))
    )
    non_date_slicers = slicers.for_all_dates()
    positions_df = _get_open_positions(
        star.rows(HOLDINGS, holding_attrs, non_date_slicers), holding_attrs, periods_df
    )
    quotes_df = star.rows(
        PRICES, source_attrs, non_date_slicers.without(ATTRIBUTES["currency_key"])
    )
    join_keys = ["asset_key", *source_attrs]
    prices_df = daily_prices(quotes_df, join_keys).select(
        *join_keys, date_from_key().alias("since"), "price_sar"
    )
    if source_attrs:
        positions_df = positions_df.join(
            prices_df.select(join_keys).distinct(), "asset_key"
        )
    market_value = col("quantity").cast("double") * col("price_sar")
    return (
        asof_join(positions_df, prices_df, join_keys, "valuation_date", "since")
        .groupBy(*by)
        .agg(F.sum(market_value).alias("holdings_value_sar"))
    )


def _get_open_positions(
    holdings: DataFrame, holding_attrs: Sequence[str], periods_df: DataFrame
) -> DataFrame:
    """Return the non-zero positions as of each period's ``valuation_date``."""
    position_keys = [*holding_attrs, "asset_key"]
    position_window = Window.partitionBy(*position_keys).orderBy("full_date")
    # There is at most one period per calendar day, so they all fit in a single array.
    calendar_df = periods_df.agg(
        collect_list(struct(*periods_df.columns)).alias("periods")
    )
    covered_periods_sql = """filter(periods, period ->
        period.valuation_date >= since AND (period.valuation_date < until OR until IS NULL))"""
    intervals_df = (
        keep(holdings, all_not_null("asset_key", "full_date", "signed_quantity"))
        .groupBy(*position_keys, "full_date")
        .agg(amount_sum("signed_quantity").alias("change"))
        .select(
            *position_keys,
            amount_sum("change").over(position_window).alias("quantity"),
            col("full_date").alias("since"),
            lead("full_date").over(position_window).alias("until"),
        )
        .filter("quantity != 0")
    )
    return with_totals(intervals_df, calendar_df, []).selectExpr(
        *position_keys, "quantity", f"inline({covered_periods_sql})"
    )


@dataclass(frozen=True)
class _MeasureGroup:
    compute: Callable[[StarSchema, Sequence[str], Slicers], DataFrame]
    facts: tuple[str, ...]
    measures: tuple[str, ...]
    dates: tuple[str, ...] = ()


_TRADING_MEASURES = (
    "buy_value_sar",
    "sell_value_sar",
    "net_invested_sar",
    "traded_volume_sar",
    "transactions",
    "transaction_fees",
    "net_color",
    "exposure_sar",
    "exposure_color",
)
_PORTFOLIO_MEASURES = (
    "portfolio_value_sar",
    "total_investment_sar",
    "currency_exposure_sar",
    "pnl_sar",
    "return_ratio",
    "avg_daily_return",
    "value_color",
    "pnl_color",
    "return_color",
    "avg_return_color",
)
_MARKET_MEASURES = (
    "avg_price_sar",
    "latest_price_sar",
    "price_change",
    "change_color",
    "price_index",
)


def _measure_groups(with_share: bool) -> tuple[_MeasureGroup, ...]:
    trading_fn = _evaluate_trading_with_share if with_share else _evaluate_trading
    return (
        _MeasureGroup(
            _evaluate_portfolio, (SUMMARY,), _PORTFOLIO_MEASURES, ("as_of_date",)
        ),
        _MeasureGroup(trading_fn, (HOLDINGS,), (*_TRADING_MEASURES, "exposure_share")),
        _MeasureGroup(
            _evaluate_holdings_value, (HOLDINGS, PRICES), ("holdings_value_sar",)
        ),
        _MeasureGroup(
            _evaluate_market,
            (PRICES,),
            _MARKET_MEASURES,
            ("first_date", "last_date", "latest_date"),
        ),
    )


MEASURES = tuple(name for group in _measure_groups(True) for name in group.measures)
# Reference dates for some of the measures. They can be requested like measures.
MEASURE_DATES = tuple(name for group in _measure_groups(True) for name in group.dates)


def evaluate_measures(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return one row per combination of the ``by`` attributes with at least one non-null measure.

    A measure ignores attributes unrelated to its fact table and repeats across them, so at least
    one measure must relate to all of them. Without attributes, the result has exactly one row.
    """
    _validate_names("measure", measures, {*MEASURES, *MEASURE_DATES})
    _validate_names(
        "attribute",
        [*by, *slicers.values],
        get_fact_attributes(HOLDINGS, PRICES, SUMMARY),
    )
    full_grain_dfs, coarse_grain_dfs = [], []
    for group in _measure_groups("exposure_share" in measures):
        if columns := [
            name for name in group.measures + group.dates if name in measures
        ]:
            grain = [name for name in by if name in get_fact_attributes(*group.facts)]
            group_df = group.compute(star, grain, slicers).select(*grain, *columns)
            (full_grain_dfs if len(grain) == len(by) else coarse_grain_dfs).append(
                group_df
            )
    if not full_grain_dfs:
        raise ValueError(
            f"None of the measures can be grouped by all of {', '.join(by)}."
        )
    result_df = _full_outer_join_all(full_grain_dfs, by)
    for group_df in coarse_grain_dfs:
        result_df = with_totals(
            result_df, group_df, [name for name in by if name in group_df.columns]
        )
    measure_cols = [name for name in measures if name in MEASURES]
    if by and measure_cols:
        result_df = result_df.dropna(how="all", subset=measure_cols)
    return result_df.select(*by, *measures)


def _full_outer_join_all(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of DataFrames of the same grain in a single shuffle."""
    union_df = union_all(dfs)
    if len(dfs) == 1:
        return union_df
    value_cols = [name for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(*(F.max(name).alias(name) for name in value_cols))


def _validate_names(kind: str, names: Sequence[str], known: set[str]) -> None:
    if unknown := [name for name in names if name not in known]:
        raise ValueError(
            f"Unknown {kind} {unknown[0]!r}; choose from {', '.join(sorted(known))}."
        )
