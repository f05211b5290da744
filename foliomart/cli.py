"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliomart.domain import LEDGER_BATCH_ROWS
from foliomart.ingest import documents, inventory
from foliomart.models.lineage import SOURCES
from foliomart.plans import audits, runs
from foliomart.plans.build import FailedTestsError, Testing, build
from foliomart.plans.updates import UPDATES
from foliomart.plans.warehouse import Warehouse
from foliomart.registry import get_all_queries, get_module_queries
from foliomart.report.measures import MEASURE_DATES, MEASURES, evaluate_measures
from foliomart.report.star import Slicers, StarSchema
from foliomart.session import get_session
from foliomart.sources.landing import LandingZone
from foliomart.sources.raw import read_table
from foliomart.sources.schemas import INSTRUMENTS, LEDGER
from foliomart.streaming import queries as streams

_IMPORTABLE_TABLES = (*SOURCES, INSTRUMENTS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a strict job fails and 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except FailedTestsError as error:
        _show(error.result.model_outcomes(), options)
        print(error, file=sys.stderr)
        return 1
    except runs.FailedRunError as error:
        _show_run(error.result, options)
        print(error, file=sys.stderr)
        return 1
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _list_queries(_: Namespace) -> None:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    """Run a query over a directory of input tables."""
    _write_or_show(
        get_all_queries()[options.name](_get_spark_session(options), options.data_dir),
        options,
    )


def _import_tables(options: Namespace) -> None:
    """Import tables into a warehouse. Reference tables are replaced; loaded tables are kept."""
    warehouse = _open_warehouse(options)
    for name in options.tables:
        warehouse.import_table(
            name, read_table(warehouse.spark, options.data_dir, name)
        )


def _build_models(options: Namespace) -> None:
    """Rebuild and test the models."""
    test_mode = Testing.GATE if options.strict else Testing.RECORD
    _show(
        build(_open_warehouse(options), options.sources, test_mode).model_outcomes(),
        options,
    )


def _run_ledger_pipeline(options: Namespace) -> None:
    """Validate and load new ledger files, then rebuild downstream models."""
    warehouse = _open_warehouse(options)
    landing_zone = LandingZone(
        warehouse.spark, options.landing, "*.csv", options.files, options.expected_rows
    )
    result = runs.run_ledger_batch(
        landing_zone, warehouse, options.retry_rejected, options.strict
    )
    _show_run(result, options)


def _run_market_pipeline(options: Namespace) -> None:
    """Validate, land and load fetched market responses, then rebuild downstream models."""
    warehouse = _open_warehouse(options)
    responses = documents.read_fetched_responses(warehouse.spark, options.inbox)
    _show_run(
        runs.run_market_daily(responses, options.landing, warehouse, options.strict),
        options,
    )


def _update_incremental_table(options: Namespace) -> None:
    """Merge rows loaded since the last update into an incremental table."""
    print(f"{UPDATES[options.table](_open_warehouse(options)).path} is up to date.")


def _run_stream(options: Namespace) -> None:
    """Run a streaming job to process new files in a directory of input tables."""
    get_module_queries(streams)[options.name](
        _get_spark_session(options), options.data_dir, options.target
    )


def _list_inventory(options: Namespace) -> None:
    """List the ledger files in the landing zone with their load status."""
    warehouse = _open_warehouse(options)
    landing_zone = LandingZone(warehouse.spark, options.landing, "*.csv")
    _write_or_show(
        inventory.list_zone_files(landing_zone, warehouse.raw_table(LEDGER)).orderBy(
            "file_name"
        ),
        options,
    )


def _audit_feeds(options: Namespace) -> None:
    """Reconcile the files in the feed directories with the loaded data."""
    _write_or_show(
        audits.audit_feed_folders(
            options.inbox, _open_warehouse(options), options.folder
        ),
        options,
    )


def _export_failing_rows(options: Namespace) -> None:
    """Store and show the rows that fail a data test."""
    _write_or_show(audits.store_failing_rows(_open_warehouse(options)), options)


def _list_superseded_builds(options: Namespace) -> None:
    """List superseded build directories, which can be deleted once no report reads them."""
    print(*_open_warehouse(options).superseded(), sep="\n")


def _export_report(options: Namespace) -> None:
    """Export the data for every card, chart and table in the report."""
    _show(
        runs.refresh_report(
            _open_warehouse(options), options.output, _build_slicers(options)
        ),
        options,
    )


def _evaluate_measures(options: Namespace) -> None:
    """Evaluate measures, optionally grouped by attributes."""
    star_schema = StarSchema(_open_warehouse(options).release().table)
    result = evaluate_measures(
        star_schema, options.measures, options.by, _build_slicers(options)
    )
    _write_or_show(result.orderBy(options.by) if options.by else result, options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="foliomart", description="Investment analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    parser.add_argument(
        "--namespace", help="publish built models to databases with this prefix"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")

    import_parser = add_command("import", _import_tables, "warehouse", "data_dir")
    import_parser.add_argument(
        "--tables", nargs="+", choices=_IMPORTABLE_TABLES, default=_IMPORTABLE_TABLES
    )

    build_parser = add_command("build", _build_models, "warehouse")
    build_parser.add_argument("--sources", nargs="+", choices=SOURCES, default=())

    ledger_parser = add_command(
        "ledger-run", _run_ledger_pipeline, "warehouse", "landing"
    )
    ledger_parser.add_argument(
        "--files", nargs="+", default=(), help="load only these files"
    )
    ledger_parser.add_argument(
        "--expected-rows",
        type=int,
        default=LEDGER_BATCH_ROWS,
        help="lines that a batch must have",
    )
    ledger_parser.add_argument(
        "--retry-rejected", action="store_true", help="check them once more"
    )

    market_parser = add_command(
        "market-run", _run_market_pipeline, "warehouse", "landing", "inbox"
    )
    for job_parser in (build_parser, ledger_parser, market_parser):
        job_parser.add_argument(
            "--strict", action="store_true", help="stop below a failed gate or test"
        )
    add_command("update", _update_incremental_table, "warehouse").add_argument(
        "table", choices=UPDATES
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=get_module_queries(streams))
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("target")

    inventory_parser = add_command("inventory", _list_inventory, "warehouse", "landing")
    audit_parser = add_command("audit-feeds", _audit_feeds, "warehouse", "inbox")
    audit_parser.add_argument(
        "--folder", default="", help="look only at this folder of the inbox"
    )
    failing_rows_parser = add_command("failing-rows", _export_failing_rows, "warehouse")
    add_command("superseded", _list_superseded_builds, "warehouse")
    report_parser = add_command("report", _export_report, "warehouse", "output")

    ask_parser = add_command("ask", _evaluate_measures, "warehouse")
    ask_parser.add_argument(
        "measures", nargs="+", choices=MEASURES + MEASURE_DATES, metavar="measure"
    )
    ask_parser.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")

    for slicer_parser in (report_parser, ask_parser):
        slicer_parser.add_argument("--start", type=date.fromisoformat, metavar="DATE")
        slicer_parser.add_argument("--end", type=date.fromisoformat, metavar="DATE")
        slicer_parser.add_argument(
            "--only", action="append", default=[], metavar="ATTRIBUTE=VALUE"
        )
    for output_parser in (
        query_parser,
        inventory_parser,
        audit_parser,
        failing_rows_parser,
        ask_parser,
    ):
        output_parser.add_argument(
            "--output", help="write Parquet to this new folder instead"
        )
    return parser


def _get_spark_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(options.master)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(options), options.warehouse, namespace=options.namespace
    )


def _build_slicers(options: Namespace) -> Slicers:
    values_by_attribute = defaultdict(list)
    for filter_arg in options.only:
        attribute, _, value = filter_arg.partition("=")
        values_by_attribute[attribute].append(value)
    return Slicers(options.start, options.end, values_by_attribute)


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.show, truncate=False)


def _show_run(result: runs.RunResult, options: Namespace) -> None:
    print("Rejected:")
    _show(result.rejected, options)
    _show(result.build.model_outcomes(), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df, options)
