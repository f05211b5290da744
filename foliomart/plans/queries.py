"""Run warehouse jobs against a directory of input tables, each in a new scratch warehouse."""

from collections.abc import Iterable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foliomart.models.lineage import PRIMARY_KEYS, SOURCES
from foliomart.operators.rows import union_all
from foliomart.operators.scratch import scratch_path
from foliomart.plans.audits import store_failing_rows
from foliomart.plans.build import FailedTestsError, Testing, build, build_in_levels
from foliomart.plans.runs import refresh_report, run_market_daily
from foliomart.plans.warehouse import Release, Warehouse
from foliomart.sources.raw import read_table, table_path
from foliomart.sources.schemas import CLIENTS, FEED_TABLES, INSTRUMENTS, LEDGER

_SAR_AMOUNTS = {
    "fact_holdings": "value_sar",
    "fact_market_prices": "price_sar",
    "fact_daily_portfolio_summary": "portfolio_value_sar",
}


def _new_warehouse(
    spark: SparkSession,
    data_dir: str,
    external_tables: Iterable[str],
    namespace: str | None = None,
) -> Warehouse:
    paths = {name: table_path(data_dir, name) for name in external_tables}
    return Warehouse(spark, scratch_path(spark, "warehouse"), paths, namespace)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and publish all twelve models; return their row counts and test results."""
    warehouse = _new_warehouse(
        spark, data_dir, SOURCES, namespace=f"build_{uuid4().hex}"
    )
    return build(warehouse).model_outcomes().drop("status")


def strict_build_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build gated on data tests; report which models passed, failed or were skipped."""
    try:
        result = build(_new_warehouse(spark, data_dir, SOURCES), tests=Testing.GATE)
    except FailedTestsError as error:
        result = error.result
    return result.model_outcomes().drop("layer", "tests_run")


def market_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily market job on all feed responses and return ``fact_market_prices``."""
    warehouse = _new_warehouse(spark, data_dir, [LEDGER, CLIENTS, INSTRUMENTS])
    responses = {
        feed: read_table(spark, data_dir, name) for feed, name in FEED_TABLES.items()
    }
    run_market_daily(responses, scratch_path(spark, "landing"), warehouse)
    return warehouse.release().fact_table("fact_market_prices").read()


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write all report datasets and return their row counts."""
    warehouse = _new_warehouse(spark, data_dir, SOURCES)
    build(warehouse, tests=Testing.SKIP)
    return refresh_report(warehouse, scratch_path(spark, "report"))


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then store and report every row that fails a data test."""
    warehouse = _new_warehouse(spark, data_dir, SOURCES)
    build(warehouse, tests=Testing.SKIP)
    return store_failing_rows(warehouse)


def warehouse_atomic_publish(
    spark: SparkSession, data_dir: str, first_build_at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return control totals that show whether releases are published atomically.

    Totals cover the release visible after an interrupted rebuild, a snapshot held during the next
    rebuild, and the newly published release.
    """
    warehouse = _new_warehouse(spark, data_dir, SOURCES)
    build(warehouse, tests=Testing.SKIP, loaded_before=first_build_at)
    for progress in build_in_levels(warehouse):
        if "fact_holdings" in progress.built:
            break
    interrupted_df = _control_totals("interrupted", warehouse.release())
    snapshot = warehouse.release()
    build(warehouse, tests=Testing.SKIP)
    published_df = _control_totals("published", warehouse.release())
    return union_all([interrupted_df, _control_totals("held", snapshot), published_df])


def _control_totals(phase: str, release: Release) -> DataFrame:
    return union_all(
        release.table(model).selectExpr(
            f"'{phase}' AS phase",
            f"'{model}' AS model",
            "count(*) AS row_count",
            f"sum(double({_SAR_AMOUNTS.get(model, 'NULL')})) AS total_sar",
        )
        for model in PRIMARY_KEYS
    )
