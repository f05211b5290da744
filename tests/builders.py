"""Builders for small test input tables. All names, trades and quotes are synthetic."""

import csv
import io
import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foliomart.domain import OHLCV_FIELDS, EQUITY_SERIES, METALS
from foliomart.models.catalog import Models
from foliomart.sources.raw import table_path
from foliomart.sources.schemas import LEDGER_CSV_FIELDS, SCHEMAS

HEADER = ",".join(LEDGER_CSV_FIELDS)
CLIENTS = [
    {"client_id": "C1", "client_name": "Alder Fund"},
    {"client_id": "C2", "client_name": 'Birch, "B" & Co.'},
]
INSTRUMENTS = [
    {"ticker": "AAPL", "currency": "USD", "watchlist": "w1"},
    {"ticker": "VOD", "currency": "GBP", "watchlist": None},
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

at = datetime.fromisoformat


def trade(day: str = "2024-01-10", loaded: str | None = None, **overrides) -> dict:
    """Build a raw ledger row. By default, C1 buys 10 AAPL at 100 USD."""
    batch_id = day.replace("-", "") + "T090000"
    return {
        "transaction_id": f"T{batch_id}1",
        "client_id": "C1",
        "client_name": "Alder Fund",
        "portfolio_id": "P001",
        "ticker": "AAPL",
        "transaction_type": "BUY",
        "quantity": "10",
        "price": "100",
        "currency": "USD",
        "fee_amount": "1",
        "transaction_date": day,
        "transaction_ts": f"{day}T09:30:00+00:00",
        "batch_id": batch_id,
        "file_name": f"internal_ledger/desk/{batch_id}.csv",
        "_loaded_at": at(loaded or f"{day}T10:00"),
        **overrides,
    }


def csv_line(total: str = "1001.00", **overrides) -> str:
    """Build a :func:`trade` and serialize it as a ledger CSV line."""
    row = {**trade(**overrides), "total": total}
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in LEDGER_CSV_FIELDS
    )
    return buffer.getvalue()


def make_landed_rows(
    file_name: str, modified_at: str, *lines: str, expected: int | None = None
) -> list[dict]:
    """Build the landed rows for one version of a ledger file, including its header."""
    return [
        {
            "file_name": file_name,
            "modified_at": at(modified_at),
            "line_no": line_no,
            "expected_rows": len(lines) if expected is None else expected,
            "csv_line": line,
        }
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]


def make_response(payload: object, file_name: str, loaded: str) -> dict:
    """Build a raw feed row, serializing a dict payload as JSON and leaving others unchanged."""
    raw = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"raw": raw, "file_name": file_name, "loaded_at": at(loaded)}


def fx(day: str, sar: object = 4.0, loaded: str | None = None, **overrides) -> dict:
    """Build an exchange-rate response. By default, 1 USD is 4 SAR and 1 GBP is 8 SAR."""
    rates = {"USD": 1.0, "SAR": sar, "GBP": 0.5, "CHF": 0.8}
    payload = {"success": True, "base": "USD", "date": day, "rates": rates, **overrides}
    return make_response(
        payload, f"exchange_rates/exchange_rates/{day}.json", loaded or f"{day}T23:00"
    )


def metals(
    quote_time: str, gold: float = 2000.0, loaded: str | None = None, **overrides
) -> dict:
    """Build a metals response with the same price for all four metals."""
    rates = {
        **{f"USD{ticker}": gold for ticker in METALS},
        **dict.fromkeys(METALS, 0.0005),
    }
    epoch_seconds = int(at(quote_time).replace(tzinfo=UTC).timestamp())
    payload = {
        "success": True,
        "base": "USD",
        "timestamp": epoch_seconds,
        "rates": rates,
        **overrides,
    }
    return make_response(
        payload,
        f"metal_prices/metal_prices/{quote_time[:10]}.json",
        loaded or quote_time,
    )


def series(closes: Mapping[str, object]) -> dict:
    """Build one ticker's time series for an equity response, with all OHLCV fields set to the close."""
    bars = {
        day: dict.fromkeys(OHLCV_FIELDS.values(), str(close))
        for day, close in closes.items()
    }
    return {EQUITY_SERIES: bars}


def equity(loaded: str, **closes_by_ticker: Mapping[str, object]) -> dict:
    """Build an equity response for watchlist w1 from closing prices by ticker and day."""
    payload = {ticker: series(closes) for ticker, closes in closes_by_ticker.items()}
    return make_response(payload, f"equity_prices/w1/{loaded[:10]}.json", loaded)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of the given input table."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_models(spark: SparkSession, **tables: Iterable[Mapping]) -> Models:
    """Build models from the given rows. Reference tables have defaults; others default to empty."""
    tables = {"name_ref": CLIENTS, "instrument_ref": INSTRUMENTS, **tables}
    return Models(spark, cache(lambda name: make_df(spark, name, tables.get(name, []))))


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def write_landing_file(
    landing_dir: Path, file_name: str, text: str, modified_at: str
) -> None:
    """Write a landing file and set its modification time to the given UTC timestamp."""
    path = landing_dir / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    epoch_seconds = at(modified_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def make_ledger_csv(*lines: str, ending: str = "\n") -> str:
    """Build the contents of a ledger CSV file, including its header."""
    return "".join(line + ending for line in (HEADER, *lines))
