"""Synthetic edge-case and deliberately malformed rows to add to the sample tables."""

from pathlib import Path

import pyarrow.parquet as pq

from foliomart.domain import EQUITY_SERIES
from foliomart.sources import schemas
from foliomart.sources.raw import table_path
from tests.builders import (
    CLIENTS,
    add_rows,
    csv_line,
    equity,
    fx,
    make_landed_rows,
    metals,
    make_response,
    series,
    trade,
)

_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "[]",
    "7",
    '"text"',
    '{"success": true} trailing',
    '{"success": tr',
]


def _build_non_object_responses(folder: str) -> list[dict]:
    return [
        make_response(payload, f"{folder}/odd/unnamed.json", "2024-02-02")
        for payload in _NON_OBJECT_PAYLOADS
    ]


_MALFORMED_EQUITY = {
    "ODD.A": series(
        {"2024-01-10": 5, "2024-02-30": 6, "today": 7, "2024-01-11": "NaN"}
    ),
    "ODD.B": "not an object",
    "ODD.C": {EQUITY_SERIES: ["not", "an", "object"]},
    "ODD.D": {
        EQUITY_SERIES: {
            "2024-01-10": 3,
            "2024-01-11": None,
            "2024-01-12": {"4. close": 2},
        }
    },
    "ODD.E": None,
    "Meta Data": series({"2024-01-10": 1}),
    "": series({"2024-01-10": 0, "2024-01-11": 2.5}),
}
_CONSTANT_PRICE_MONTH = {f"2024-01-{day:02d}": 7 for day in range(1, 31)}

EDGE_CASE_ROWS = {
    schemas.LEDGER: [
        *(trade(**{field: None}) for field in schemas.LEDGER_FIELDS),
        *(trade(**{field: ""}) for field in schemas.LEDGER_FIELDS),
        *[trade(client_id="C2", quantity="0.33335")] * 3,
        *(
            trade(quantity=value)
            for value in ("-4", "0", "1.5e1", " 7 ", "1,000", "NaN", "9" * 40)
        ),
        trade(transaction_type="SELL", quantity="500", ticker="ODD.A"),
        trade("2024-01-12", ticker="ODD.A"),
        trade("2024-03-10", transaction_ts="2024-03-10T02:30:00-08:00"),
        trade("2023-07-01", loaded="2024-03-20"),
        trade(transaction_ts="2024-02-30T10:00:00Z", loaded="2024-03-20"),
        trade(transaction_type="DIVIDEND", currency="usd", batch_id="not a time"),
        trade(batch_id="20240110T091000", transaction_id="no day in this id"),
    ],
    schemas.LEDGER_LINES: [
        *make_landed_rows("internal_ledger/odd/empty.csv", "2024-04-03"),
        *make_landed_rows(
            "internal_ledger/odd/a b+c%.v2.csv",
            "2024-03-10T02:30",
            csv_line(),
            csv_line(),
        ),
        *make_landed_rows(
            "internal_ledger/odd/short.csv", "2024-04-03", csv_line(), expected=2
        ),
        *make_landed_rows(
            "internal_ledger/odd/mended.csv",
            "2024-04-03",
            csv_line(),
            "",
            csv_line() + ',"',
        ),
        *make_landed_rows(
            "internal_ledger/odd/mended.csv", "2024-04-04", csv_line(**CLIENTS[1])
        ),
        *make_landed_rows(
            "internal_ledger/odd/padded.csv",
            "2024-04-04",
            csv_line(ticker=" AAPL", price=""),
        ),
    ],
    schemas.FX_RATES: [
        *_build_non_object_responses("exchange_rates"),
        fx("2024-01-10", "n/a", loaded="2024-03-25"),
        fx("2024-01-11", 3.7654325, loaded="2024-03-25", success="YES"),
        fx("2024-01-12", base=None, timestamp="noon"),
        fx("2024-01-13", rates=[1, 2]),
        fx("2024-01-14", date="14 January"),
    ],
    schemas.METAL_PRICES: [
        *_build_non_object_responses("metal_prices"),
        metals("2023-06-01T12:00"),
        metals("2023-06-01T12:00", loaded="2024-03-25", success="off"),
        metals("2024-01-10T08:00", gold=-1.0),
        metals("2024-01-10T09:00", rates="none"),
    ],
    schemas.EQUITY_PRICES: [
        *_build_non_object_responses("equity_prices"),
        make_response({}, "no_folder.json", "2024-02-02"),
        *[
            make_response(
                _MALFORMED_EQUITY, "equity_prices/odd/2024-02-02.json", "2024-02-02"
            )
        ]
        * 2,
        equity("2024-02-02", FLAT=_CONSTANT_PRICE_MONTH),
        equity("2024-02-02", FLAT={"2024-01-30": 8}),
        equity("2024-03-20", FLAT={"2024-01-29": "None"}),
    ],
    schemas.CLIENTS: [
        *CLIENTS,
        *CLIENTS,
        {"client_id": "C1", "client_name": None},
        {"client_id": "", "client_name": "Alder Fund"},
        {"client_id": None, "client_name": "Nobody"},
    ],
    schemas.INSTRUMENTS: [{"ticker": "FLAT", "currency": "USD", "watchlist": "w1"}],
}


def write_mixed_tables(sample_dir: Path, data_dir: Path) -> str:
    """Write the sample tables plus the edge-case rows to ``data_dir`` and return its path."""
    for table_name, edge_case_rows in EDGE_CASE_ROWS.items():
        add_rows(
            data_dir,
            table_name,
            pq.read_table(table_path(str(sample_dir), table_name)).to_pylist(),
        )
        add_rows(data_dir, table_name, edge_case_rows)
    return str(data_dir)
