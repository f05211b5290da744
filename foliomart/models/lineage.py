"""Model lineage: upstream dependencies and the keys that link facts to dimensions."""

from collections.abc import Iterable

from foliomart.sources.schemas import (
    CLIENTS,
    EQUITY_PRICES,
    FX_RATES,
    LEDGER,
    METAL_PRICES,
)

# Models and their inputs, in build order. Models within a level are independent.
MODEL_LEVELS = (
    {
        "stg_ledger_transactions": (LEDGER,),
        "stg_exchange_rates": (FX_RATES,),
        "stg_precious_metals": (METAL_PRICES,),
        "stg_equity_prices": (EQUITY_PRICES,),
        "dim_client": (CLIENTS,),
        "dim_source": (),
    },
    {
        "dim_asset": ("stg_ledger_transactions", "stg_equity_prices"),
        "dim_currency": ("stg_ledger_transactions", "stg_exchange_rates"),
        "dim_date": (
            "stg_ledger_transactions",
            "stg_exchange_rates",
            "stg_precious_metals",
            "stg_equity_prices",
        ),
    },
    {
        "fact_holdings": (
            "stg_ledger_transactions",
            "stg_exchange_rates",
            "dim_asset",
            "dim_client",
            "dim_currency",
            "dim_date",
        ),
        "fact_market_prices": (
            "stg_exchange_rates",
            "stg_precious_metals",
            "stg_equity_prices",
            "dim_asset",
            "dim_currency",
            "dim_date",
            "dim_source",
        ),
    },
    {"fact_daily_portfolio_summary": ("fact_holdings", "fact_market_prices")},
)
MODEL_INPUTS = {
    model: inputs for level in MODEL_LEVELS for model, inputs in level.items()
}
SOURCES = (LEDGER, FX_RATES, METAL_PRICES, EQUITY_PRICES, CLIENTS)

# Primary key column of each dimension and fact.
PRIMARY_KEYS = {
    "dim_asset": "asset_key",
    "dim_client": "client_key",
    "dim_currency": "currency_key",
    "dim_date": "date_key",
    "dim_source": "source_key",
    "fact_holdings": "holding_key",
    "fact_market_prices": "market_price_key",
    "fact_daily_portfolio_summary": "portfolio_summary_key",
}
MODEL_BY_PRIMARY_KEY = {key: model for model, key in PRIMARY_KEYS.items()}

# Fact columns that reference the dimension primary key of the same name.
FOREIGN_KEYS = {
    "fact_holdings": ("date_key", "asset_key", "client_key", "currency_key"),
    "fact_market_prices": ("date_key", "asset_key", "currency_key", "source_key"),
    "fact_daily_portfolio_summary": ("date_key", "client_key"),
}


def layer(model: str) -> str:
    """Return the namespace in which a model is published."""
    return "staging" if model.startswith("stg_") else "analytics"


def get_downstream(names: Iterable[str]) -> set[str]:
    """Return the given sources or models plus all their direct and transitive dependents."""
    downstream = set(names)
    for model, inputs in MODEL_INPUTS.items():
        if downstream.intersection(inputs):
            downstream.add(model)
    return downstream
