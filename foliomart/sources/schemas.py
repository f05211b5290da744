"""Explicit schemas for all inputs. Schemas are never inferred from files."""

# The columns of a ledger file, in order. The raw table keeps all but the control total.
LEDGER_FIELDS = (
    "transaction_id",
    "client_id",
    "client_name",
    "portfolio_id",
    "ticker",
    "transaction_type",
    "quantity",
    "price",
    "currency",
    "fee_amount",
    "transaction_date",
    "transaction_ts",
)
LEDGER_CSV_FIELDS = (*LEDGER_FIELDS, "total")

# A path can be overwritten, so a landed file is identified by its name and modification time.
FILE_VERSION_KEYS = ("file_name", "modified_at")


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} STRING" for name in names)


LEDGER_CSV_SCHEMA = _string_columns_ddl(*LEDGER_CSV_FIELDS)
DOCUMENT_SCHEMA = "raw STRING, file_name STRING, loaded_at TIMESTAMP_NTZ"

LEDGER = "ledger_transactions_raw"
LEDGER_LINES = "ledger_csv_lines"
FX_RATES = "fx_rates_raw"
METAL_PRICES = "metal_prices_raw"
EQUITY_PRICES = "equity_prices_raw"
CLIENTS = "name_ref"
INSTRUMENTS = "instrument_ref"

FEED_TABLES = {"fx": FX_RATES, "metals": METAL_PRICES, "equity": EQUITY_PRICES}
LOAD_TIME_COLUMNS = {
    LEDGER: "_loaded_at",
    **dict.fromkeys(FEED_TABLES.values(), "loaded_at"),
}

SCHEMAS = {
    LEDGER: f"{_string_columns_ddl(*LEDGER_FIELDS, 'batch_id', 'file_name')}, _loaded_at TIMESTAMP_NTZ",
    LEDGER_LINES: (
        "file_name STRING, modified_at TIMESTAMP_NTZ, line_no BIGINT, expected_rows BIGINT, "
        "csv_line STRING"
    ),
    FX_RATES: DOCUMENT_SCHEMA,
    METAL_PRICES: DOCUMENT_SCHEMA,
    EQUITY_PRICES: DOCUMENT_SCHEMA,
    CLIENTS: _string_columns_ddl("client_id", "client_name"),
    INSTRUMENTS: _string_columns_ddl("ticker", "currency", "watchlist"),
}
