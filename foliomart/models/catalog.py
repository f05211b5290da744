"""Catalog of all warehouse models built from one set of raw tables."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foliomart.functions.times import date_literal
from foliomart.models import dimensions, facts, fx, staging
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import keep, latest
from foliomart.operators.scratch import materialize
from foliomart.sources import schemas
from foliomart.sources.raw import Tables, open_tables


class Models:
    """Exposes each model as a lazy DataFrame that reads only the raw tables it needs."""

    def __init__(self, spark: SparkSession, raw: Tables):
        self.spark = spark
        self.raw = raw
        self._substituted: set[str] = set()

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the models from a directory of input tables."""
        return cls(spark, open_tables(spark, data_dir))

    def table(self, name: str) -> DataFrame:
        """Return a model by name."""
        return getattr(self, name)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Override the named model with ``df`` for downstream models not yet accessed."""
        setattr(self, name, df)
        self._substituted.add(name)
        if name == "stg_equity_prices":
            self.equity_closes = df

    def pin(self, *names: str) -> Self:
        """Materialize the named, independent models for plans that read them repeatedly."""
        dfs = [self.table(name) for name in names]
        for name, df in zip(names, run_concurrently(self.spark, materialize, dfs)):
            self.substitute(name, df)
        return self

    def resolve_clients(self) -> Self:
        """Eagerly find unregistered clients so holdings can skip the full client dimension join."""
        unregistered_df = facts.find_unregistered_clients(
            self.stg_ledger_transactions, self.dim_client
        )
        keyed_df = facts.with_client_key(self.trades, unregistered_df)
        self.substitute("keyed_trades", facts.with_derived_keys(keyed_df))
        return self

    def narrowed(
        self,
        tickers: Column | None,
        clients: Column | None,
        start: date | None,
        end: date | None,
    ) -> "Models":
        """Return models with the given filters pushed down to the trades and equity bars.

        ``tickers`` is a predicate on the ticker column; ``clients`` is one on the client dimension.
        """

        def filter_date_range(df: DataFrame, date_col: str) -> DataFrame:
            lower = date_literal(start or date.min)
            upper = date_literal(end or date.max)
            return keep(df, col(date_col).between(lower, upper)) if start or end else df

        ledger = self.raw(schemas.LEDGER)
        bars = staging.flatten_equity_bars(
            self.raw(schemas.EQUITY_PRICES), staging.CLOSE_ONLY
        )
        if tickers is not None:
            ledger, bars = ledger.filter(tickers), bars.filter(tickers)
        if clients is not None:
            ledger = ledger.join(
                self.dim_client.filter(clients), "client_id", "left_semi"
            )
        models = Models(self.spark, self.raw)
        models.sar_rates = self.sar_rates
        models.stg_ledger_transactions = filter_date_range(
            staging.ledger(ledger), "transaction_date"
        )
        ranking = [name for name in staging.BAR_RANKING if name in bars.columns]
        models.equity_closes = latest(
            filter_date_range(bars, "trade_date"), staging.BAR_KEY, ranking
        )
        return models

    @cached_property
    def stg_ledger_transactions(self) -> DataFrame:
        return staging.ledger(self.raw(schemas.LEDGER))

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.exchange_rates(self.raw(schemas.FX_RATES))

    @cached_property
    def stg_precious_metals(self) -> DataFrame:
        return staging.stage_precious_metals(self.raw(schemas.METAL_PRICES))

    @cached_property
    def stg_equity_prices(self) -> DataFrame:
        return staging.equity_prices(self.raw(schemas.EQUITY_PRICES))

    @cached_property
    def equity_closes(self) -> DataFrame:
        """Staged equity bars with only the close, the one OHLCV value dimensions and facts need."""
        return staging.equity_prices(
            self.raw(schemas.EQUITY_PRICES), staging.CLOSE_ONLY
        )

    @cached_property
    def sar_rates(self) -> DataFrame:
        return fx.rates_to_sar(self.stg_exchange_rates)

    @cached_property
    def trades(self) -> DataFrame:
        """Ledger transactions valued in SAR, with natural keys only."""
        return facts.with_trade_value_sar(self.stg_ledger_transactions, self.sar_rates)

    @cached_property
    def keyed_trades(self) -> DataFrame:
        """The holdings fact together with its natural keys."""
        return facts.with_holding_keys(self.trades, self.dim_client)

    @cached_property
    def quotes(self) -> DataFrame:
        """The market price fact together with its natural keys."""
        return facts.build_market_quotes(
            self.equity_closes, self.stg_precious_metals, self.sar_rates
        )

    @cached_property
    def _days_seen(self) -> DataFrame:
        return dimensions.get_staged_dates(
            self.stg_ledger_transactions,
            self.stg_exchange_rates,
            self.stg_precious_metals,
            self.equity_closes,
        )

    @cached_property
    def valuation_date(self) -> date | None:
        """The latest date in the date dimension. First access triggers a Spark job."""
        return self._days_seen.agg(F.max("full_date")).first()[0]

    @cached_property
    def price_horizon(self) -> date | None:
        """The latest equity load date. First access triggers a Spark job but parses no JSON."""
        return (
            self.raw(schemas.EQUITY_PRICES)
            .agg(F.max("loaded_at").cast("date"))
            .first()[0]
        )

    @cached_property
    def dim_asset(self) -> DataFrame:
        return dimensions.build_dim_asset(self.equity_closes, self.raw(schemas.LEDGER))

    @cached_property
    def dim_client(self) -> DataFrame:
        return dimensions.clients(self.raw(schemas.CLIENTS))

    @cached_property
    def dim_currency(self) -> DataFrame:
        return dimensions.build_dim_currency(
            self.raw(schemas.LEDGER), self.stg_exchange_rates
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dates(self._days_seen)

    @cached_property
    def dim_source(self) -> DataFrame:
        return dimensions.sources(self.spark)

    @cached_property
    def fact_holdings(self) -> DataFrame:
        return facts.published(self.keyed_trades, facts.HOLDINGS_SCHEMA)

    @cached_property
    def fact_market_prices(self) -> DataFrame:
        return facts.published(self.quotes, facts.MARKET_PRICES_SCHEMA)

    @cached_property
    def fact_daily_portfolio_summary(self) -> DataFrame:
        horizon = self.price_horizon
        substituted = [
            name in self._substituted
            for name in ("fact_holdings", "fact_market_prices")
        ]
        if any(substituted):
            holdings = self.fact_holdings
            prices = self.fact_market_prices
            hot_assets = (
                facts.find_hot_assets(holdings, prices, horizon)
                if all(substituted)
                else None
            )
            totals = facts.aggregate_client_days_from_facts(
                holdings, prices, horizon, hot_assets
            )
        else:
            totals = facts.aggregate_client_days(
                self.trades, self.quotes, self.dim_client, horizon
            )
        return facts.published(
            facts.build_daily_summary(totals), facts.DAILY_SUMMARY_SCHEMA
        )
