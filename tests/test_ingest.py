"""Test landing and loading files on disk, using synthetic valid and malformed content."""

import csv
import json

import pytest

from foliomart.functions.times import utc_now
from foliomart.ingest import documents, inventory, ledger
from foliomart.ingest.rebase import rebase_to_usd
from foliomart.ingest.refusals import RejectedFilesError
from foliomart.operators.parallelism import spread
from foliomart.sources import schemas
from foliomart.sources.files import Folder
from foliomart.sources.landing import LandingZone
from foliomart.sources.listing import list_files
from foliomart.sources.loads import RawTable
from tests.builders import (
    CLIENTS,
    HEADER,
    INSTRUMENTS,
    at,
    csv_line,
    write_landing_file,
    make_df,
    fx,
    make_landed_rows,
    make_ledger_csv,
    make_response,
    trade,
)
from tests.compare import collect_tuples
from tests.crashes import crash


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def zone(spark, root) -> LandingZone:
    return LandingZone(spark, str(root))


@pytest.fixture
def table(spark, tmp_path) -> RawTable:
    return RawTable(spark, str(tmp_path / "raw"), schemas.LEDGER)


def batch(*ids: str, ending: str = "\n") -> str:
    return make_ledger_csv(
        *(csv_line(transaction_id=id_) for id_ in ids), ending=ending
    )


def loaded_ids(table: RawTable) -> list[str]:
    return sorted(
        id_ for (id_,) in collect_tuples(table.read().select("transaction_id"))
    )


def test_files_load_atomically_and_once_per_version(root, zone, table):
    name = "desk [1]/it's 100%+.v1.csv"
    write_landing_file(root, name, batch("a", "a", ending="\r\n"), "2024-03-10T02:30")
    write_landing_file(root, "bad.csv", batch("b") + "cut,off\n", "2024-03-10")
    history = ledger.load_ledger_files(zone, table)
    assert set(
        collect_tuples(
            history.select("file_name", "modified_at", "reason", "first_bad_line")
        )
    ) == {
        (name, at("2024-03-10T02:30"), None, None),
        ("bad.csv", at("2024-03-10"), "malformed", 3),
    }
    assert ledger.load_ledger_files(zone, table).isEmpty()
    load_metadata = table.read().selectExpr("batch_id", "_loaded_at > modified_at")
    assert collect_tuples(load_metadata) == [("it's 100%+", True)] * 2

    write_landing_file(root, "bad.csv", batch("b"), "2024-03-11")
    pending = inventory.list_zone_files(zone, table).select("file_name", "pending")
    assert dict(collect_tuples(pending)) == {name: False, "bad.csv": True}
    ledger.load_ledger_files(zone, table)
    assert loaded_ids(table) == ["a", "a", "b"]


def test_interrupted_load_is_not_committed_and_is_retried(root, zone, table):
    write_landing_file(root, "a.csv", batch("a"), "2024-01-10")
    with crash(Folder, "add_entry"):
        ledger.load_ledger_files(zone, table)
    assert loaded_ids(table) == []
    write_landing_file(root, "b.csv", batch("b"), "2024-01-11")
    ledger.load_ledger_files(zone, table)
    assert (loaded_ids(table), table.last_load()) == (["a", "b"], 1)


def test_bootstrapped_files_reload_only_if_modified_after_load_time(
    spark, root, zone, table
):
    existing_rows = [
        trade(transaction_id="old", file_name=name)
        for name in ("same.csv", "newer.csv")
    ]
    for _ in range(2):
        table.adopt(make_df(spark, schemas.LEDGER, existing_rows))
    write_landing_file(root, "same.csv", batch("same"), "2024-01-10T10:00")
    write_landing_file(root, "newer.csv", batch("newer"), "2024-01-10T10:01")
    ledger.load_ledger_files(zone, table)
    assert loaded_ids(table) == ["newer", "old", "old"]


def test_file_list_limits_load_and_fail_fast_aborts_it(spark, root, zone, table):
    write_landing_file(root, "a[1].csv", batch("a"), "2024-01-10")
    write_landing_file(root, "bad.csv", batch("b") + "\n", "2024-01-10")
    with pytest.raises(RejectedFilesError, match="bad.csv: malformed"):
        ledger.load_ledger_files(zone, table, fail_fast=True)
    assert table.last_load() == 0
    single_file_zone = LandingZone(spark, str(root), names=["a[1].csv"])
    ledger.load_ledger_files(single_file_zone, table, fail_fast=True)
    assert loaded_ids(table) == ["a"]


@pytest.mark.parametrize("split_bytes", [1, 7, 10_000])
def test_lines_are_numbered_across_splits(root, zone, table, split_bytes):
    texts = {
        "ended": "".join(f"é{n}\r\n" for n in range(60)),
        "open": "\n\n" + "long" * 20 + "\n\nlast",
        "empty": "",
    }
    for name, text in texts.items():
        write_landing_file(root, name, text, "2024-01-10")
    lines = (
        table.delivery(zone)
        .lines(split_bytes)
        .select("file_name", "line_no", "csv_line")
    )
    assert spread(lines) is lines
    assert sorted(collect_tuples(lines)) == [
        (name, *line)
        for name, text in sorted(texts.items())
        for line in enumerate(text.splitlines() or [""], start=1)
    ]


def test_empty_and_underscore_prefixed_files_are_listed_and_recorded(root, zone, table):
    files = {"_desk/_a.csv": batch("a"), "empty.csv": "", ".upload/b.csv": batch("b")}
    for name, text in files.items():
        write_landing_file(root, name, text, "2024-01-10")
    listing = inventory.list_zone_files(zone, table).select("file_name", "size_bytes")
    assert dict(collect_tuples(listing)) == {
        "_desk/_a.csv": len(batch("a")),
        "empty.csv": 0,
    }
    history = ledger.load_ledger_files(zone, table).select("file_name", "row_count")
    assert dict(collect_tuples(history)) == {"_desk/_a.csv": 1, "empty.csv": 0}


def test_large_listing_is_distributed_across_tasks(spark, root):
    names = sorted(f"{a}/{b}/{c}.csv" for a in "xyz" for b in "123" for c in "pq")
    for name in [*names, "x/other.txt"]:
        write_landing_file(root, name, "", "2024-01-10")
    listing = list_files(spark, [f"file:{root}"], "*.csv", entries_per_task=2)
    assert sorted(row.uri for row in listing.collect()) == [
        f"file:{root}/{name}" for name in names
    ]


def test_read_fails_if_file_changes_after_listing(root, zone, table):
    write_landing_file(root, "a.csv", batch("a"), "2024-01-10")
    pending_files = table.delivery(zone)
    write_landing_file(root, "a.csv", batch("b"), "2024-01-11")
    with pytest.raises(Exception, match="has changed since it was listed"):
        pending_files.lines().collect()


def test_documents_load_verbatim_and_overwrite_creates_new_version(
    spark, root, zone, tmp_path
):
    table = RawTable(spark, str(tmp_path / "raw"), schemas.FX_RATES)
    texts = ['{\r\n  "note": "é"\r\n}\n', '{"success": false}']
    write_landing_file(root, "broken.json", "<html>", "2024-01-10")
    started_at = utc_now()
    for text, modified_at in zip(texts, ["2024-01-10", "2024-01-11"]):
        write_landing_file(root, "fx/a.json", text, modified_at)
        documents.load_document_files(zone, table)
    assert documents.load_document_files(zone, table).isEmpty()
    stored_rows = table.read().orderBy("loaded_at").collect()
    assert [(row.raw, row.file_name) for row in stored_rows] == [
        (text, "fx/a.json") for text in texts
    ]
    assert all(row.stored_at >= started_at for row in stored_rows)
    rejected_files = (
        table.history().dropna(subset="reason").select("file_name", "reason")
    )
    assert collect_tuples(rejected_files) == [("broken.json", "invalid_json")]


def test_publishing_replaces_only_the_rewritten_batch(spark, root):
    def publish(*lines):
        ledger.publish_batches(
            make_df(spark, schemas.LEDGER_LINES, lines),
            make_df(spark, schemas.CLIENTS, CLIENTS),
            make_df(spark, schemas.INSTRUMENTS, INSTRUMENTS),
            str(root),
        )

    def read_batch_files(name):
        return sorted(
            path.read_text() for path in (root / f"file_name={name}").glob("*.csv")
        )

    edge_case_line = csv_line(transaction_id=" padded\\ ", **CLIENTS[1])
    first, second, third = (csv_line(transaction_id=id_) for id_ in "123")
    publish(
        *make_landed_rows("a", "2024-01-10", first),
        *make_landed_rows("b", "2024-01-10", edge_case_line, first),
    )
    publish(
        *make_landed_rows("a", "2024-01-11", first, second, third),
        *make_landed_rows("b", "2024-01-11", csv_line(total="0")),
    )
    assert read_batch_files("a") == [make_ledger_csv(first, second, third)]
    (text,) = read_batch_files("b")
    assert list(csv.reader(text.splitlines())) == list(
        csv.reader([HEADER, edge_case_line, first])
    )


def test_landing_upserts_responses_by_path(spark, root):
    landing_table = documents.get_landing_table(spark, str(root), "equity")

    def land(*responses):
        documents.land_responses(
            make_df(spark, schemas.EQUITY_PRICES, responses), landing_table
        )

    first_path = "w1/2024-01-10.json"
    second_path = "w2/2024-01-10.json"
    land(
        make_response("old", first_path, "2024-01-10"),
        make_response("kept", second_path, "2024-01-10"),
    )
    land(
        make_response("new", first_path, "2024-01-12"),
        make_response(None, second_path, "2024-01-12"),
    )
    land(make_response("late", first_path, "2024-01-11"))
    assert dict(collect_tuples(landing_table.read().select("file_name", "raw"))) == {
        first_path: "new",
        second_path: "kept",
    }
    assert (root / "equity" / "logical_date=2024-01-10").is_dir()


def test_rebasing_preserves_other_fields_and_is_idempotent(spark):
    eur_rates = {
        "USD": 1.25,
        "SAR": 4.6875,
        "GBP": 1,
        "CHF": 1e0,
        "JPY": "160",
        "XXX": None,
    }
    original = fx(
        "2024-01-10",
        base="EUR",
        rates=eur_rates,
        note={"list": [1, None]},
        nothing=None,
    )
    rebased_df = rebase_to_usd(make_df(spark, schemas.FX_RATES, [original]))
    usd_rates = {"USD": 1, "SAR": 3.75, "GBP": 0.8, "CHF": 0.8}
    expected = json.loads(original["raw"]) | {"base": "USD", "rates": usd_rates}
    assert json.loads(rebased_df.first().raw) == expected
    assert rebase_to_usd(rebased_df).first().raw == rebased_df.first().raw
