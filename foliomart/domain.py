"""Business domain constants shared by all layers."""

REPORTING_CURRENCY = "SAR"
QUOTE_CURRENCY = "USD"
BRIDGE_CURRENCY = "EUR"

BUY = "BUY"
SELL = "SELL"

PORTFOLIOS = tuple(f"P{number:03d}" for number in range(1, 11))

# Currencies required in every exchange-rate response.
FX_SYMBOLS = ("USD", "SAR", "GBP", "CHF")

# Maps each metal ticker to the staging column holding its USD price per ounce.
METALS = {
    "XAU": "gold_usd",
    "XAG": "silver_usd",
    "XPT": "platinum_usd",
    "XPD": "palladium_usd",
}

# Tickers with a known sector; all others are reported under DEFAULT_SECTOR.
SECTORS = {
    "METALS": tuple(METALS),
    "TECHNOLOGY": ("AAPL", "MSFT", "GOOGL", "IBM", "SAP"),
    "TELECOMMUNICATIONS": ("VOD",),
    "CONSUMER": ("NESN.SW",),
    "ENERGY": ("2222.SR",),
    "ETF": ("GLD", "SPY"),
}
DEFAULT_SECTOR = "OTHER"

# Data source names and types used in the source dimension.
LEDGER_SOURCE = "Internal Ledger"
EQUITY_SOURCE = "EQUITY_API"
METAL_SOURCE = "Metal Market Data"
SOURCE_TYPES = {
    LEDGER_SOURCE: "Internal",
    EQUITY_SOURCE: "External",
    METAL_SOURCE: "External",
}

# JSON keys in an equity response, and the provider label for staged OHLCV bars.
EQUITY_METADATA = "Meta Data"
EQUITY_SERIES = "Time Series (Daily)"
OHLCV_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}
EQUITY_PROVIDER = "alpha_vantage_live"

# Trading desks deliver one ledger file per interval; intervals are aligned to midnight.
LEDGER_INTERVAL_MINUTES = 45
# Expected row count for a batch that does not declare one.
LEDGER_BATCH_ROWS = 50_000
