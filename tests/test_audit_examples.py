"""Test the audits on a synthetic trading day with one example of each data quality issue.

USD/SAR is 4, quoted on 3 and 8 January. AAPL's 10 January close is revised from 80 to 100, and
VOD is last quoted on 4 January. The 09:00 batch has a valid trade, one with an invalid quantity,
one with an invalid timestamp, and one with an unknown client and currency. It is reloaded with
the first trade's price amended. The 09:45 batch is missing, and the 10:30 batch is a minute late.
"""

from datetime import date

import pytest

from foliomart.registry import get_all_queries
from foliomart.sources import schemas
from tests.builders import CLIENTS, add_rows, at, equity, fx, trade
from tests.compare import assert_same_rows, collect_tuples

DAY = date(2024, 1, 10)
LATE_BATCH = {
    "batch_id": "20240110T103000",
    "file_name": "late.csv",
    "loaded": "2024-01-10T12:01",
}
INPUT_TABLES = {
    schemas.LEDGER: [
        trade(transaction_id="1"),
        trade(transaction_id="2", quantity="N/A"),
        trade(transaction_id="3", transaction_ts="never"),
        trade(transaction_id="4", currency="JPY", ticker="RARE", client_id="C9"),
        trade(transaction_id="1", price="150", loaded="2024-01-11T08:00"),
        trade(transaction_id="5", price="80", **LATE_BATCH),
        trade(transaction_id="6", ticker="VOD", price="1", **LATE_BATCH),
    ],
    schemas.FX_RATES: [fx("2024-01-03"), fx("2024-01-08")],
    schemas.EQUITY_PRICES: [
        equity("2024-01-04", VOD={"2024-01-04": 1}),
        equity(
            "2024-01-10", AAPL={"2024-01-05": 90, "2024-01-08": 95, "2024-01-10": 80}
        ),
        equity("2024-01-11", AAPL={"2024-01-10": 100}),
    ],
    schemas.CLIENTS: CLIENTS,
}
EXPECTED = {
    "source_to_target_reconciliation": [
        ("20240110T090000", 5, 2, 4, 1, 1, 1, 2, 1, 40, 10_000.0),
        ("20240110T103000", 2, 1, 2, 0, 0, 0, 2, 0, 20, 3240.0),
    ],
    "valuation_coverage": [("USD", DAY, 5, 2, 0, 6), ("JPY", DAY, 1, None, 1, None)],
    "market_feed_gaps": [
        *(
            ("fx", currency, date(2024, 1, 3), date(2024, 1, 8), 5)
            for currency in ("USD", "SAR", "GBP", "CHF")
        ),
        ("price", "VOD", date(2024, 1, 4), None, 6),
    ],
    "ledger_batch_timeliness": [
        (at("2024-01-10T09:00"), 5, 1, 1, at("2024-01-10T10:00"), "on_time"),
        (at("2024-01-10T09:45"), 0, 0, 0, None, "missing"),
        (at("2024-01-10T10:30"), 2, 1, 0, at("2024-01-10T12:01"), "late"),
    ],
    "equity_price_revisions": [
        ("AAPL", DAY, 2, 80.0, at("2024-01-10"), 100.0, at("2024-01-11"), 0.25)
    ],
    "off_market_trades": [
        ("1", "C1", "AAPL", DAY, 150, 100.0, 100.0, 0.5),
        ("5", "C1", "AAPL", DAY, 80, 100.0, 100.0, -0.2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("faults")
    for table_name in schemas.SCHEMAS:
        add_rows(folder, table_name, INPUT_TABLES.get(table_name, []))
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_reports_expected_issues(spark, data_dir, name):
    assert_same_rows(
        collect_tuples(get_all_queries()[name](spark, data_dir)), EXPECTED[name]
    )
