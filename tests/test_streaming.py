"""Streams give the same table whatever the order of arrival, the batches and the restarts."""

import shutil

import pytest
from pyspark.sql import DataFrame

from foliomart.cli import main
from foliomart.sources import schemas
from foliomart.sources.files import Folder
from foliomart.sources.landing import LandingZone
from foliomart.specs import Specs
from foliomart.streaming import jobs, queries
from tests.builders import (
    CLIENTS,
    add_rows,
    csv_line,
    write_landing_file,
    equity,
    fx,
    make_landed_rows,
    make_ledger_csv,
    make_response,
    trade,
)
from tests.compare import assert_matches_sql, collect_tuples
from tests.crashes import crash

INITIAL_TABLES = {
    schemas.LEDGER: [
        trade(),
        trade("2024-03-01"),
        trade(client_id=None, transaction_ts=None),
    ],
    schemas.LEDGER_LINES: make_landed_rows(
        "a.csv", "2024-01-11", csv_line(), "made-up, cut-off line"
    ),
    schemas.EQUITY_PRICES: [
        equity("2024-02-02", AAPL={"2024-01-31": 2, "2024-02-01": 2, "?": 2})
    ],
    schemas.FX_RATES: [fx("2024-01-01"), fx("2024-02-01", 5.0)],
    schemas.CLIENTS: CLIENTS,
}
# Resent, amended and very late rows, and documents both older and newer than the first.
UPDATED_TABLES = {
    schemas.LEDGER: [
        *INITIAL_TABLES[schemas.LEDGER],
        trade(price="101"),
        trade("2024-01-02", transaction_type="SELL", ticker="NEW"),
    ],
    schemas.LEDGER_LINES: make_landed_rows(
        "a.csv", "2024-01-10", csv_line(), csv_line(quantity="")
    ),
    schemas.EQUITY_PRICES: [
        equity("2024-02-01", AAPL={"2024-01-30": 1, "2024-01-31": 9}),
        equity("2024-02-03", AAPL={"2024-02-01": "None", "??": 3}),
        make_response("not JSON", "broken.json", "2024-02-04"),
    ],
}


@pytest.mark.parametrize(
    ("query", "updates_in_place"),
    [
        (queries.stream_ledger_ingest, False),
        (queries.stream_holdings_enrich, False),
        (queries.stream_daily_positions, True),
        (queries.stream_equity_price_upsert, True),
        (queries.stream_interval_activity, True),
    ],
)
def test_a_restarted_stream_loses_and_doubles_nothing(
    spark, tmp_path, query, updates_in_place
):
    data_dir = tmp_path / "tables"

    def catch_up() -> DataFrame:
        return query(spark, str(data_dir), str(tmp_path / "target"))

    for name in schemas.SCHEMAS:
        add_rows(data_dir, name, INITIAL_TABLES.get(name, []))
    first_files = set(catch_up().inputFiles())
    for name, rows in UPDATED_TABLES.items():
        add_rows(data_dir, name, rows)
    if updates_in_place:
        for is_logged in (False, True):
            with crash(Folder, "add_entry", after=is_logged):
                catch_up()
    else:
        # The batch reaches the table, but the checkpoint is of the moment before it was noted.
        shutil.copytree(tmp_path / "target", tmp_path / "earlier")
        catch_up()
        (tmp_path / "target" / "checkpoint" / "commits").rename(tmp_path / "commits")
        shutil.copytree(
            *(tmp_path / at / "checkpoint" / "commits" for at in ("earlier", "target"))
        )
    assert first_files < set(catch_up().inputFiles())
    assert_matches_sql(catch_up(), Specs().sql(query.__name__), str(data_dir))


def test_malformed_lines_are_kept_in_quarantine(spark, tmp_path):
    add_rows(tmp_path, schemas.LEDGER_LINES, INITIAL_TABLES[schemas.LEDGER_LINES])
    main(["stream", "stream_ledger_ingest", str(tmp_path), str(tmp_path / "target")])
    quarantined = spark.read.parquet(str(tmp_path / "target" / "table")).filter(
        "quarantined = true"
    )
    assert collect_tuples(quarantined.select("line_no", "csv_line")) == [
        (3, "made-up, cut-off line")
    ]


def test_lines_can_be_streamed_straight_from_csv_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    for name, ending in (("a", "\n"), ("b", "\r\n")):
        text = make_ledger_csv(csv_line(), csv_line(quantity="2"), ending=ending)
        write_landing_file(tmp_path / "landing", f"desk/{name}.csv", text, "2024-01-10")
        table = jobs.ingest_ledger_lines(
            zone.stream_lines(), str(tmp_path / "target")
        ).catch_up()
    assert sorted(
        collect_tuples(table.select("batch_id", "line_no", "quantity", "quarantined"))
    ) == [(name, *line, False) for name in "ab" for line in ((2, 10), (3, 2))]
