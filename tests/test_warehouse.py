"""End-to-end tests of builds and recurring runs, invoked through the CLI as a scheduler would."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from foliomart.cli import main
from foliomart.ingest.documents import load_documents
from foliomart.models import lineage
from foliomart.models.catalog import Models
from foliomart.plans import build, runs
from foliomart.plans.updates import UPDATES
from foliomart.plans.warehouse import Release, Warehouse
from foliomart.report.star import Slicers, StarSchema
from foliomart.report.visuals import PAGES
from foliomart.sources import schemas
from foliomart.sources.files import Folder
from foliomart.sources.loads import RawTable
from tests.builders import (
    CLIENTS,
    INSTRUMENTS,
    add_rows,
    csv_line,
    write_landing_file,
    equity,
    make_df,
    fx,
    make_ledger_csv,
    metals,
    trade,
)
from tests.compare import assert_tables_equal, collect_tuples
from tests.crashes import crash

CLEAN_TABLES = {
    schemas.LEDGER: [trade("2024-01-10")],
    schemas.FX_RATES: [fx("2024-01-10")],
    schemas.METAL_PRICES: [metals("2024-01-10T12:00")],
    schemas.EQUITY_PRICES: [equity("2024-01-10", AAPL={"2024-01-10": 110})],
    schemas.CLIENTS: CLIENTS,
    schemas.INSTRUMENTS: INSTRUMENTS,
}


def run(*args: object, status: int = 0) -> None:
    assert main([str(arg) for arg in args]) == status


def list_parquet_files(root: Path) -> dict[str, set[Path]]:
    return {
        table.name: set(table.rglob("*.parquet"))
        for table in (root / "analytics").iterdir()
    }


def find_rewritten_tables(root: Path, before: dict[str, set[Path]]) -> set[str]:
    return {
        name
        for name, files in list_parquet_files(root).items()
        if files != before[name]
    }


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Path:
    """Build a baseline warehouse from tables that pass all data tests and return its root."""
    data_dir = tmp_path_factory.mktemp("tables")
    root = tmp_path_factory.mktemp("warehouse")
    for name, rows in CLEAN_TABLES.items():
        add_rows(data_dir, name, rows)
    run("import", root, data_dir)
    run("--namespace", "firm", "build", root, "--strict")
    return root


@pytest.fixture
def root(original, tmp_path) -> Path:
    return shutil.copytree(original, tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, str(root))


def test_build_publishes_views_and_tables_and_logs_test_results(spark, warehouse):
    for layer, kind in (("staging", "VIEW"), ("analytics", "EXTERNAL")):
        tables = spark.catalog.listTables(f"firm_{layer}")
        actual = {table.name: table.tableType for table in tables}
        assert actual == {
            name: kind for name in lineage.MODEL_INPUTS if lineage.layer(name) == layer
        }
    joined_df = spark.sql("""
        SELECT close_price, value_sar
        FROM firm_staging.stg_equity_prices
        JOIN firm_analytics.dim_asset USING (ticker)
        JOIN firm_analytics.fact_holdings USING (asset_key)""")
    assert collect_tuples(joined_df) == [(110.0, 4000.0)]
    assert collect_tuples(
        warehouse.log(build.TEST_LOG).groupBy("failures").count()
    ) == [(0, 61)]


def test_build_rejects_namespace_owned_by_another_warehouse(root, capsys):
    run("--namespace", "firm", "build", root, status=2)
    assert "firm_raw belongs to" in capsys.readouterr().err


def test_refuses_to_write_to_directories_with_unmanaged_files(root, tmp_path, capsys):
    write_landing_file(
        tmp_path, "notes/analytics/dim_date/mine.txt", "keep this", "2024-01-10"
    )
    for command in (
        ("build", tmp_path / "notes"),
        ("report", root, tmp_path / "notes"),
    ):
        run(*command, status=2)
        assert "did not write" in capsys.readouterr().err


def test_date_slicer_prunes_week_partitions(warehouse):
    day = date(2024, 1, 10)
    df = StarSchema(warehouse.release().table).rows(
        "fact_holdings", [], Slicers(day, day)
    )
    assert "PartitionFilters: [isnotnull(week" in df._jdf.queryExecution().toString()
    assert df.count() == 1


def test_readers_see_only_committed_loads_and_published_builds(spark, root, warehouse):
    run("--namespace", "again", "build", root)
    batch_df = make_df(
        spark, schemas.LEDGER, [trade("2024-02-10"), trade(transaction_ts=None)]
    )
    rebuild_command = (
        "--namespace",
        "again",
        "build",
        root,
        "--sources",
        schemas.LEDGER,
    )
    old_release = warehouse.release()

    def get_row_counts() -> list[int]:
        spark.sql("REPAIR TABLE again_raw.ledger_transactions_raw")
        names = (
            "again_staging.stg_ledger_transactions",
            "again_analytics.fact_holdings",
        )
        tables = [*map(spark.table, names), warehouse.release().table("fact_holdings")]
        return [table.count() for table in tables]

    with crash(Folder, "add_entry"):
        warehouse.raw_table(schemas.LEDGER).append(
            batch_df, batch_df.select("file_name")
        )
    assert get_row_counts() == [1, 1, 1]
    warehouse.raw_table(schemas.LEDGER).append(batch_df, batch_df.select("file_name"))
    with crash(Warehouse, "publish"):
        run(*rebuild_command)
    assert get_row_counts() == [1, 1, 1]
    run(*rebuild_command)
    assert get_row_counts() == [3, 3, 3]
    assert old_release.table("fact_holdings").count() == 1
    assert old_release.path("fact_holdings") in warehouse.superseded()
    assert old_release.path("dim_client") not in warehouse.superseded()


def test_partial_build_rewrites_only_downstream_tables(root):
    before = list_parquet_files(root)
    run("build", root, "--sources", schemas.CLIENTS)
    downstream_tables = {"dim_client", "fact_holdings", "fact_daily_portfolio_summary"}
    assert find_rewritten_tables(root, before) == downstream_tables


def test_strict_build_skips_tables_downstream_of_failed_test(
    spark, root, warehouse, capsys
):
    batch_df = make_df(spark, schemas.LEDGER, [trade("2024-01-11", currency="usd")])
    warehouse.raw_table(schemas.LEDGER).append(batch_df, batch_df.select("file_name"))
    before = list_parquet_files(root)
    run("build", root, "--strict", status=1)
    assert "accepted_values(dim_currency.currency_code)" in capsys.readouterr().err
    assert find_rewritten_tables(root, before) == {
        name for name in before if name.startswith("dim_")
    }


def test_ledger_run_recovers_from_crash_and_retries_rejections(
    spark, root, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    new_client = {"client_id": "C3", "client_name": "Cedar Trust"}
    write_landing_file(
        landing, "good.csv", make_ledger_csv(csv_line(day="2024-01-11")), "2024-01-11"
    )
    write_landing_file(landing, "short.csv", make_ledger_csv(), "2024-01-11")
    write_landing_file(
        landing,
        "new.csv",
        make_ledger_csv(csv_line(day="2024-01-12", **new_client)),
        "2024-01-12",
    )
    command = ("ledger-run", root, landing, "--expected-rows", 1)
    with crash(Release, "write", after=True):
        run(*command)
    history_df = warehouse.raw_table(schemas.LEDGER).history().filter("load_id > 1")
    assert dict(collect_tuples(history_df.select("file_name", "reason"))) == {
        "good.csv": None,
        "short.csv": "row_count",
        "new.csv": "unknown_client",
    }

    warehouse.import_table(
        schemas.CLIENTS, make_df(spark, schemas.CLIENTS, [*CLIENTS, new_client])
    )
    run(*command, "--retry-rejected")
    summary_df = warehouse.release().table("fact_daily_portfolio_summary")
    summary_df = summary_df.select("date_key", "total_investment")
    assert sorted(collect_tuples(summary_df)) == [
        (20240110, 4000.0),
        (20240111, 4000.0),
        (20240112, 4000.0),
    ]


def test_market_run_loads_accepted_responses_exactly_once(root, warehouse, tmp_path):
    euro_rates = {"USD": 2.0, "SAR": 10.0, "GBP": 1.0, "CHF": 1.0}
    responses = [
        fx("2024-01-11", base="EUR", rates=euro_rates),
        metals("2024-01-11T12:00", success=False),
        equity("2024-01-11", AAPL={"2024-01-11": 120}),
        equity("2024-01-12", OTHER={"2024-01-12": 1}),
    ]
    for row in responses:
        write_landing_file(
            tmp_path / "inbox", row["file_name"], row["raw"], str(row["loaded_at"])
        )
    command = ("market-run", root, tmp_path / "landing", tmp_path / "inbox")
    with crash(RawTable, "append"):
        run(*command)
    with crash(runs, "build"):
        run(*command)
    run(*command)

    assert [warehouse.raw(name).count() for name in schemas.FEED_TABLES.values()] == [
        2,
        1,
        2,
    ]
    new_prices_df = (
        warehouse.release().table("fact_market_prices").filter("date_key > 20240110")
    )
    assert collect_tuples(new_prices_df.select("price_sar")) == [(600.0,)]
    rejected_df = warehouse.log(runs.REJECTION_LOG).select("feed", "reason")
    assert sorted(collect_tuples(rejected_df)) == [
        ("equity", "missing_ticker"),
        ("metals", "not_success"),
    ]


def test_strict_ledger_run_fails_on_invalid_file_or_incomplete_batch(
    root, warehouse, tmp_path, capsys
):
    landing = tmp_path / "landing"
    before = list_parquet_files(root)
    write_landing_file(
        landing, "good.csv", make_ledger_csv(csv_line(day="2024-01-11")), "2024-01-11"
    )
    write_landing_file(landing, "empty.csv", "", "2024-01-12")
    command = ("ledger-run", root, landing, "--strict")
    run(*command, status=1)
    assert "good.csv: row_count" in capsys.readouterr().err
    run(*command, "--expected-rows", 1, status=1)
    assert "Rejected: empty.csv: row_count\n" in capsys.readouterr().err
    assert (
        warehouse.raw(schemas.LEDGER).count(),
        find_rewritten_tables(root, before),
    ) == (1, set())
    run(*command, "--expected-rows", 1, "--files", "good.csv")
    log_df = warehouse.log(runs.RUN_LOG).filter(
        "step IN ('gate_ledger', 'fact_holdings')"
    )
    assert collect_tuples(
        log_df.orderBy("step", "ended_at").select("status", "row_count")
    ) == [
        *[("skipped", None), ("skipped", None), ("passed", 2)],
        *[("failed", 2), ("failed", 1), ("passed", 0)],
    ]


def test_strict_market_run_loads_only_valid_feeds(root, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    before = list_parquet_files(root)
    for row in (fx("2024-01-11", success=False), metals("2024-01-11T12:00")):
        write_landing_file(inbox, row["file_name"], row["raw"], str(row["loaded_at"]))
    run("market-run", root, tmp_path / "landing", inbox, "--strict", status=1)
    assert [warehouse.raw(name).count() for name in schemas.FEED_TABLES.values()] == [
        1,
        2,
        1,
    ]
    assert find_rewritten_tables(root, before) == set()

    extra_files = {
        "metal_prices/2024-01-10.json": "{}",
        "_old/a.json": "",
        "b.json": "[]",
        "c": "{}",
    }
    for name, text in extra_files.items():
        write_landing_file(inbox, f"metal_prices/{name}", text, "2024-01-12")
    run("audit-feeds", root, inbox, "--folder", "metal_prices")
    audit_df = warehouse.spark.read.parquet(f"{root}/audits/feed_folders").orderBy(
        "file_name"
    )
    statuses = [row.status for row in audit_df.collect()]
    assert statuses == ["empty", "invalid", "new", "overwritten", "loaded"]


def test_failing_rows_include_facts_orphaned_by_stale_dimension(spark, root, warehouse):
    release = warehouse.release()
    release.write("dim_asset", release.table("dim_asset").filter("ticker != 'AAPL'"))
    warehouse.publish(release)
    run("failing-rows", root)
    failures_df = spark.read.parquet(f"{root}/audits/failing_rows/fact_holdings")
    assert collect_tuples(failures_df.select("test", "column_name", "value_sar")) == [
        ("relationships", "asset_key", 4000.0)
    ]


def test_incremental_updates_include_late_arriving_documents(spark, root, warehouse):
    for table in ("prices", "summary"):
        run("update", root, table)
    late_documents = {
        schemas.EQUITY_PRICES: equity(
            "2024-01-09", AAPL={"2024-01-09": 90, "2024-01-10": 1}
        ),
        schemas.FX_RATES: fx("2024-01-10", 5.0, loaded="2024-01-11"),
    }
    for name, row in late_documents.items():
        batch_df = make_df(spark, name, [row]).withColumnRenamed(
            "loaded_at", "modified_at"
        )
        load_documents(batch_df, warehouse.raw_table(name))
    rebuilt = Models(spark, warehouse.raw)
    expected = {
        "prices": rebuilt.fact_market_prices,
        "rates": rebuilt.fact_holdings,
        "summary": rebuilt.fact_daily_portfolio_summary,
        "transactions": rebuilt.stg_ledger_transactions.select(
            "transaction_id", "price"
        ),
    }
    for name, update in UPDATES.items():
        assert_tables_equal(update(warehouse).read(), expected[name])


def test_stored_report_matches_report_computed_from_raw_tables(
    spark, root, warehouse, tmp_path
):
    for _ in range(2):
        run("report", root, tmp_path / "report")
    live_star = StarSchema.live(
        Models(spark, warehouse.raw).pin("keyed_trades", "quotes")
    )
    for page, visuals in PAGES.items():
        for name, visual in visuals.items():
            stored_df = spark.read.parquet(str(tmp_path / "report" / page / name))
            assert_tables_equal(stored_df, visual.data(live_star))


def test_cli_ask_list_and_query_commands(spark, root, data_root, tmp_path, capsys):
    output_dir = tmp_path / "answer"
    slicer_args = (
        "--only",
        "sector=TECHNOLOGY",
        "--only",
        "year=2024",
        "--start",
        "2024-01-01",
    )
    query_args = ("buy_value_sar", "avg_price_sar", "--by", "ticker")
    run("ask", root, *query_args, *slicer_args, "--output", output_dir)
    assert collect_tuples(spark.read.parquet(str(output_dir))) == [
        ("AAPL", 4000.0, 440.0)
    ]
    run("list")
    assert "fifo_realized_pnl" in capsys.readouterr().out
    run("query", "dim_currency", data_root / "sf0.001")
    assert "SAR" in capsys.readouterr().out
