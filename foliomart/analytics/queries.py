"""Portfolio analytics queries over a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from foliomart.analytics import (
    activity,
    anomalies,
    cost_basis,
    fees,
    forecast,
    performance,
    positions,
    prices,
    restatement,
    segments,
    valuation,
)
from foliomart.models.catalog import Models
from foliomart.models.facts import published, with_trade_amounts
from foliomart.operators.parallelism import cluster_by
from foliomart.operators.scratch import materialize, scratch_path
from foliomart.sources.raw import open_tables, read_table
from foliomart.sources.schemas import INSTRUMENTS, LEDGER


def _get_signed_trades(models: Models) -> DataFrame:
    """Return ledger trades with signed quantities, for jobs that need no exchange rate."""
    return with_trade_amounts(models.stg_ledger_transactions)


def _get_closing_prices(models: Models) -> DataFrame:
    return prices.closing_prices(models.quotes)


def _get_closes_and_valuation_date(models: Models) -> tuple[DataFrame, date | None]:
    """Return closing prices and the valuation date, parsing the equity feed only once."""
    models.pin("equity_closes")
    return _get_closing_prices(models), models.valuation_date


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running position per client and asset at the end of each trade date."""
    return positions.running_positions(_get_signed_trades(Models.over(spark, data_dir)))


def current_holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's firm-wide net quantity and market value at its latest price."""
    models = Models.over(spark, data_dir)
    return valuation.asset_holdings(
        _get_signed_trades(models), *_get_closes_and_valuation_date(models)
    )


def daily_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market value of each client's open positions for every calendar day."""
    models = Models.over(spark, data_dir)
    return valuation.mark_to_market(
        _get_signed_trades(models), *_get_closes_and_valuation_date(models)
    )


def monthly_client_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly client statements, partitioned by month, and read them back."""
    models = Models.over(spark, data_dir)
    output = output or scratch_path(spark, "statements")
    statements = valuation.monthly_statements(
        models.trades, *_get_closes_and_valuation_date(models)
    )
    writer = cluster_by(statements, "month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output, mode="overwrite", partitionBy="month")
    return published(
        spark.read.schema(valuation.STATEMENTS_SCHEMA).parquet(output),
        valuation.STATEMENTS_SCHEMA,
    )


def statement_restatement(
    spark: SparkSession,
    data_dir: str,
    issued_at: datetime = datetime(2024, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Flag statements to reissue and report the effect of late-arriving trades and new quotes."""
    output = output or scratch_path(spark, "statements")
    return restatement.restate_statements(
        spark, open_tables(spark, data_dir), issued_at, output
    )


def client_currency_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P&L per client and trading currency, split into FX and price effects."""
    models = Models.over(spark, data_dir)
    return valuation.currency_pnl(
        models.trades, _get_closing_prices(models), models.sar_rates
    )


def top_holdings_per_client(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each client's top holdings by market value, with their portfolio weights."""
    models = Models.over(spark, data_dir)
    holdings = valuation.client_holdings(
        _get_signed_trades(models), _get_closing_prices(models)
    )
    return valuation.top_holdings(holdings, top_n)


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's time-weighted return and maximum drawdown."""
    models = Models.over(spark, data_dir)
    return performance.time_weighted_returns(
        _get_signed_trades(models), *_get_closes_and_valuation_date(models)
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's internal rate of return, which accounts for cash flow timing."""
    models = Models.over(spark, data_dir)
    return performance.money_weighted_returns(
        models.trades, *_get_closes_and_valuation_date(models)
    )


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's one-day 95% VaR and expected shortfall by historical simulation."""
    models = Models.over(spark, data_dir)
    closes = materialize(_get_closing_prices(models))
    holdings = valuation.client_holdings(_get_signed_trades(models), closes)
    return performance.value_at_risk(holdings, prices.daily_returns(closes))


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized P&L per position using FIFO lot matching."""
    models = Models.over(spark, data_dir)
    return cost_basis.fifo_pnl(
        cost_basis.lots(models.stg_ledger_transactions, models.sar_rates)
    )


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving-average unit cost of each open position."""
    models = Models.over(spark, data_dir)
    lots = cost_basis.lots(models.stg_ledger_transactions, models.sar_rates)
    return cost_basis.average_cost(lots)


def price_volatility_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily return, 20-day rolling mean and volatility, and drawdown."""
    return prices.price_statistics(_get_closing_prices(Models.over(spark, data_dir)))


def watchlist_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return correlations between the assets in each watchlist."""
    models = Models.over(spark, data_dir)
    returns = prices.daily_returns(_get_closing_prices(models))
    return prices.watchlist_correlations(returns, models.raw(INSTRUMENTS))


def watchlist_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily return correlation with the rest of its watchlist."""
    models = Models.over(spark, data_dir)
    return prices.peer_correlations(
        prices.daily_returns(_get_closing_prices(models)), models.raw(INSTRUMENTS)
    )


def asset_market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = "SPY"
) -> DataFrame:
    """Compute each asset's beta against the benchmark from daily returns."""
    returns = prices.daily_returns(_get_closing_prices(Models.over(spark, data_dir)))
    return prices.market_beta(returns, benchmark)


def approx_trade_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade value percentiles per asset."""
    return activity.trade_value_percentiles(Models.over(spark, data_dir).trades)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and monthly active clients per sector."""
    return activity.active_clients(Models.over(spark, data_dir).stg_ledger_transactions)


def approx_heavy_traders(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the client-asset pairs that are heavy hitters by share of all ledger rows."""
    return activity.heavy_traders(read_table(spark, data_dir, LEDGER), min_share)


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each portfolio's fee curve and count fees that deviate from it by more than 3x."""
    return fees.build_fee_schedule_report(Models.over(spark, data_dir).trades)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's trading profile and assign it to one of four segments."""
    return segments.segment_clients(
        segments.client_profiles(Models.over(spark, data_dir).trades)
    )


def traded_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each asset's daily SAR volume for seven days, with an 80% prediction interval."""
    volumes = forecast.daily_volumes(Models.over(spark, data_dir).trades)
    return forecast.forecast_week(volumes, as_of)


def traded_volume_backtest(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Backtest each asset's volume forecast on the ledger's last week."""
    return forecast.backtest(
        forecast.daily_volumes(Models.over(spark, data_dir).trades), as_of
    )


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade for anomalies in size, price, fee and timing."""
    models = Models.over(spark, data_dir)
    return anomalies.score_trades(models.trades, models.quotes)
