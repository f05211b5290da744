"""Recurring ingestion and reporting jobs.

Every step is idempotent, so an interrupted job can simply be rerun. Run only one job at a time per
warehouse.

By default, a run quarantines invalid input and only logs test failures. A *strict* run skips a
feed's entire load if any of its input fails validation, skips models downstream of that feed or of
a failed test, and raises :class:`FailedRunError`.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from foliomart.functions.times import time_literal, utc_now
from foliomart.ingest import documents
from foliomart.ingest.ledger import load_ledger_files
from foliomart.ingest.rebase import rebase_to_usd
from foliomart.ingest.refusals import RejectedFilesError, format_rejected_files
from foliomart.models import lineage
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import create_literal_df, union_all
from foliomart.operators.scratch import materialize
from foliomart.plans.build import BuildResult, FailedTestsError, Testing, build
from foliomart.plans.warehouse import Warehouse
from foliomart.quality import ledger_gate, payload_gates
from foliomart.report.star import NO_SLICERS, Slicers, StarSchema
from foliomart.report.visuals import PAGES
from foliomart.sources.files import Folder
from foliomart.sources.landing import LandingZone
from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import (
    CLIENTS,
    FEED_TABLES,
    FILE_VERSION_KEYS,
    INSTRUMENTS,
    LEDGER,
)

REJECTION_LOG = "rejected_responses"
RUN_LOG = "run_steps"


class RunResult(NamedTuple):
    """A run's rejected files or responses, with reasons, and its build result."""

    rejected: DataFrame
    build: BuildResult


class FailedRunError(Exception):
    """Raised when a strict run rejects input or fails a test. The run log lists skipped steps."""

    def __init__(self, message: str, result: RunResult):
        super().__init__(message)
        self.result = result


class _IngestResult(NamedTuple):
    """Ingestion outcome of a feed. ``loaded`` is the row count, or None if the load was skipped."""

    feed: str
    rejected: DataFrame
    loaded: int | None


def run_ledger_batch(
    landing: LandingZone,
    warehouse: Warehouse,
    retry_rejected: bool = False,
    strict: bool = False,
) -> RunResult:
    """Validate new ledger files, load the valid ones, then rebuild and test downstream models."""
    validator = partial(
        ledger_gate.check_files,
        clients=warehouse.raw(CLIENTS),
        instruments=warehouse.raw(INSTRUMENTS),
    )
    ledger = warehouse.raw_table(LEDGER, utc_now() if retry_rejected else None)
    previous_load_id = ledger.last_load()
    try:
        rejected_df = load_ledger_files(landing, ledger, validator, strict).filter(
            "reason IS NOT NULL"
        )
        row_count = _count_rows_after_load(ledger, previous_load_id)
    except RejectedFilesError as error:
        rejected_df, row_count = error.refused, None
    result = _IngestResult(
        "ledger",
        rejected_df.select(*FILE_VERSION_KEYS, "reason", "first_bad_line"),
        row_count,
    )
    return _finalize_run("ledger", warehouse, [result], [LEDGER, CLIENTS], strict)


def run_market_daily(
    responses: Mapping[str, DataFrame],
    landing_dir: str,
    warehouse: Warehouse,
    strict: bool = False,
) -> RunResult:
    """Validate, land and load each feed's responses, then rebuild and test downstream models.

    ``responses`` maps each feed to a DataFrame of ``raw`` payloads with their ``file_name`` and
    ``loaded_at`` fetch time.
    """
    if not responses:
        raise ValueError("There are no responses of any feed.")
    spark = warehouse.spark
    validators = payload_gates.get_validators_by_feed(warehouse.raw(INSTRUMENTS))

    def ingest_feed(feed: str) -> _IngestResult:
        validated_df = materialize(validators[feed](responses[feed]))
        rejected_df = validated_df.filter("NOT passed").select(
            lit(feed).alias("feed"), "file_name", "loaded_at", "reason"
        )
        if strict and not rejected_df.isEmpty():
            return _IngestResult(feed, rejected_df, None)
        accepted_df = validated_df.filter("passed")
        if feed == "fx":
            accepted_df = rebase_to_usd(accepted_df)
        landing_table = documents.get_landing_table(spark, landing_dir, feed)
        documents.land_responses(accepted_df, landing_table, keep_versions=True)
        raw_table = warehouse.raw_table(FEED_TABLES[feed])
        previous_load_id = raw_table.last_load()
        documents.load_landed_responses(landing_table, raw_table)
        return _IngestResult(
            feed, rejected_df, _count_rows_after_load(raw_table, previous_load_id)
        )

    results = run_concurrently(spark, ingest_feed, responses)
    warehouse.record(
        REJECTION_LOG, union_all(result.rejected for result in results), once=True
    )
    sources = [FEED_TABLES[feed] for feed in responses]
    return _finalize_run("market", warehouse, results, sources, strict)


def _count_rows_after_load(table: RawTable, load_id: int) -> int:
    return table.read().filter(col("load_id") > load_id).count()


def _finalize_run(
    job: str,
    warehouse: Warehouse,
    results: Sequence[_IngestResult],
    sources: Collection[str],
    strict: bool,
) -> RunResult:
    """Run the build unless a load was skipped, log every step, and raise if the run failed."""
    rejected_df = union_all(result.rejected for result in results)
    error_message = None
    downstream = lineage.get_downstream(
        FEED_TABLES.get(result.feed, LEDGER) for result in results
    )
    dependents = [name for name in lineage.MODEL_INPUTS if name in downstream]
    if any(result.loaded is None for result in results):
        build_result = BuildResult(warehouse, dependents)
        error_message = f"Rejected: {format_rejected_files(rejected_df)}"
    else:
        try:
            build_result = build(
                warehouse, sources, Testing.GATE if strict else Testing.RECORD
            )
        except FailedTestsError as error:
            build_result, error_message = error.result, str(error)

    steps = []
    for feed, feed_rejected_df, row_count in results:
        gate_status, load_status = (
            ("failed", "skipped") if row_count is None else ("passed", "passed")
        )
        steps += (f"gate_{feed}", gate_status, feed_rejected_df.count()), (
            f"load_{feed}",
            load_status,
            row_count,
        )
    log_df = create_literal_df(
        warehouse.spark, steps, "step STRING, status STRING, row_count BIGINT"
    )
    outcomes_df = build_result.model_outcomes().filter(col("model").isin(dependents))
    log_df = log_df.union(outcomes_df.select("model", "status", "row_count"))
    audit_cols = {"job": lit(job), "ended_at": time_literal(utc_now())}
    warehouse.record(RUN_LOG, log_df.withColumns(audit_cols))
    if error_message:
        raise FailedRunError(error_message, RunResult(rejected_df, build_result))
    return RunResult(rejected_df, build_result)


def refresh_report(
    warehouse: Warehouse, output: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Write each visual's dataset to ``<output>/<page>/<dataset>`` and return the row counts.

    All visuals read the same release, even if a concurrent build publishes a new one.
    """
    spark = warehouse.spark
    Folder(spark, output).claim()
    star_schema = StarSchema(cache(warehouse.release().table))

    def write_dataset(dataset_key: tuple[str, str]) -> DataFrame:
        page, dataset = dataset_key
        df = PAGES[page][dataset].data(star_schema, slicers)
        path = f"{output}/{page}/{dataset}"
        df.write.mode("overwrite").parquet(path)
        stored_df = spark.read.schema(df.schema).parquet(path)
        return stored_df.agg(
            lit(page).alias("page"),
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
        )

    dataset_keys = [
        (page, dataset) for page, datasets in PAGES.items() for dataset in datasets
    ]
    return union_all(run_concurrently(spark, write_dataset, dataset_keys))
