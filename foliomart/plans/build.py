"""Build, test and publish the warehouse models."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import cache
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from foliomart.functions.times import time_literal, utc_now
from foliomart.models import lineage, staging
from foliomart.models.catalog import Models
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import create_literal_df, union_all
from foliomart.plans.warehouse import Release, Warehouse
from foliomart.quality import data_tests
from foliomart.sources.raw import filter_tables_by_load_time

MODEL_LOG = "model_outcomes"
TEST_LOG = "test_outcomes"


class Testing(StrEnum):
    """How a build handles data tests."""

    RECORD = "record"
    GATE = "gate"
    SKIP = "skip"


class DataTestOutcome(NamedTuple):
    model: str
    test: str
    column_name: str
    failures: int


@dataclass
class BuildResult:
    """Model and test outcomes of a build. A selected model with no row count was skipped."""

    warehouse: Warehouse
    models: Sequence[str]
    started_at: datetime = field(default_factory=utc_now)
    built: list[str] = field(default_factory=list)
    row_counts: dict[str, int] = field(default_factory=dict)
    tests: list[DataTestOutcome] = field(default_factory=list)

    @property
    def failed_tests(self) -> list[DataTestOutcome]:
        return [test for test in self.tests if test.failures]

    def model_outcomes(self) -> DataFrame:
        """Return one row per model selected for the build."""
        schema = """
            model STRING, layer STRING, status STRING, row_count BIGINT, tests_run BIGINT,
            tests_failed BIGINT"""
        return create_literal_df(
            self.warehouse.spark, map(self._outcome, self.models), schema
        )

    def test_outcomes(self) -> DataFrame:
        """Return one row per executed test."""
        schema = "model STRING, test STRING, column_name STRING, failures BIGINT"
        return create_literal_df(self.warehouse.spark, self.tests, schema)

    def _outcome(self, model: str) -> tuple:
        if model not in self.row_counts:
            return model, lineage.layer(model), "skipped", None, None, None
        failed = [test.failures > 0 for test in self.tests if test.model == model]
        status = "failed" if any(failed) else "passed"
        return (
            model,
            lineage.layer(model),
            status,
            self.row_counts[model],
            len(failed),
            sum(failed),
        )


class FailedTestsError(Exception):
    """Raised when tests fail in a gated build. ``result`` lists the built and skipped models."""

    def __init__(self, result: BuildResult):
        names = (
            f"{test.test}({test.model}.{test.column_name})"
            for test in result.failed_tests
        )
        super().__init__(f"Data tests failed: {', '.join(names)}")
        self.result = result


def build(
    warehouse: Warehouse,
    sources: Collection[str] = (),
    tests: Testing = Testing.RECORD,
    loaded_before: datetime | None = None,
) -> BuildResult:
    """Rebuild all models or, if ``sources`` is given, those downstream of them or never built.

    New tables are published atomically at the end; until then, readers see the previous release.
    If ``loaded_before`` is set, the tables reflect the data loaded before that time.

    Outcomes are written to the warehouse logs. With ``Testing.GATE``, each model is tested before
    its dependents are built. Models downstream of a failure keep their existing tables, and the
    build raises :class:`FailedTestsError` after publishing.
    """
    *_, result = build_in_levels(warehouse, sources, tests, loaded_before)
    return result


def build_in_levels(
    warehouse: Warehouse,
    sources: Collection[str] = (),
    tests: Testing = Testing.RECORD,
    loaded_before: datetime | None = None,
) -> Iterator[BuildResult]:
    """Like :func:`build`, but yield after each dependency level.

    Nothing is published unless the generator is exhausted.
    """
    release = warehouse.release()
    result = BuildResult(warehouse, _select_models(release, sources))
    models = Models(
        warehouse.spark,
        cache(filter_tables_by_load_time(warehouse.raw, None, loaded_before)),
    )
    warehouse.create_databases()

    def build_or_reuse(name: str) -> None:
        if name in result.models:
            _build_model(release, models, name)
        else:
            _reuse_model(release, models, name)

    for level in lineage.MODEL_LEVELS:
        blocked = lineage.get_downstream(test.model for test in result.failed_tests)
        ready = [name for name in level if name not in blocked]
        run_concurrently(warehouse.spark, build_or_reuse, ready)
        built = [name for name in ready if name in result.models]
        result.built += built
        if tests is Testing.GATE:
            _count_and_test_models(models, built, tests, result)
        yield result
    if tests is not Testing.GATE:
        _count_and_test_models(models, result.built, tests, result)
    warehouse.publish(release)
    warehouse.update_catalog(result.built)

    audit_cols = {"build_started_at": time_literal(result.started_at)}
    warehouse.record(MODEL_LOG, result.model_outcomes().withColumns(audit_cols))
    warehouse.record(TEST_LOG, result.test_outcomes().withColumns(audit_cols))
    if tests is Testing.GATE and result.failed_tests:
        raise FailedTestsError(result)


def _select_models(release: Release, sources: Collection[str]) -> list[str]:
    if unknown := set(sources).difference(lineage.SOURCES):
        raise ValueError(
            f"Unknown sources {sorted(unknown)}; choose from {lineage.SOURCES}."
        )
    missing = lineage.PRIMARY_KEYS.keys() - release.versions.keys()
    selected = (
        lineage.get_downstream([*sources, *missing])
        if sources
        else lineage.MODEL_INPUTS
    )
    return [name for name in lineage.MODEL_INPUTS if name in selected]


def _build_model(release: Release, models: Models, name: str) -> None:
    if name == "fact_holdings":
        models.resolve_clients()
    if name not in staging.VIEWS:
        release.write(name, models.table(name))
        models.substitute(name, release.table(name))
    elif name != "stg_ledger_transactions":
        # Parse feeds only once per build. The ledger is cheaper to re-read with column pruning.
        models.pin(name)


def _reuse_model(release: Release, models: Models, name: str) -> None:
    if name not in staging.VIEWS:
        models.substitute(name, release.table(name))
    elif name == "stg_equity_prices":
        models.pin("equity_closes")


def _count_and_test_models(
    models: Models, names: Sequence[str], tests: Testing, result: BuildResult
) -> None:
    """Add row counts and test outcomes to ``result``, collecting one row per model or test."""
    queries = (
        []
        if tests is Testing.SKIP
        else data_tests.run_tests_by_kind(models.table, names)
    )
    # The not-null tests already return a row count for every tested model.
    if uncounted := set(names) - (data_tests.TESTED_MODELS if queries else set()):
        model_dfs = (
            models.table(name).select(lit(name).alias("model")) for name in uncounted
        )
        queries.append(
            union_all(model_dfs).groupBy("model").agg(count("*").alias("model_rows"))
        )
    result.row_counts |= dict.fromkeys(names, 0)
    for row in chain(*run_concurrently(models.spark, lambda df: df.collect(), queries)):
        if "model_rows" in row:
            result.row_counts[row.model] = row.model_rows
        if "test" in row:
            result.tests.append(
                DataTestOutcome(*(row[name] for name in DataTestOutcome._fields))
            )
