"""Partitioning and job concurrency utilities for keeping all cores busy."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

# Spark gives a scan task at least 4 MiB, so less than this per core leaves half the cores idle.
_SMALL_BYTES_PER_CORE = 2 * 1024 * 1024
_MAX_CONCURRENT_JOBS = 6
# Covers over a year of weekly partitions. Beyond this limit, a task sorts its remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` are too small to give every core a scan task.

    Plans that read listed files via ``mapInArrow`` are never small, however short the listing is.
    """
    plan = rows._jdf.queryExecution().analyzed()
    if "MapInArrow" in plan.toString():
        return False
    leaves = plan.collectLeaves()
    max_bytes = max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return max_bytes < _SMALL_BYTES_PER_CORE * _default_parallelism(rows)


def spread(rows: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    Large inputs are not shuffled. Streams have no size statistics, so pass a batch DataFrame as
    ``sized_like`` to use its size as the estimate.
    """
    reference_df = rows if sized_like is None else sized_like
    if reference_df.isStreaming or not has_small_input(reference_df):
        return rows
    return rows.repartition(_default_parallelism(rows), *_row_index_columns(rows))


def cluster_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by ``columns``, allowing Spark to split skewed partitions."""
    return rows.hint("rebalance", *columns)


def prepare_partitioned_write(rows: DataFrame, column: str) -> DataFrame:
    """Prepare a write partitioned by ``column`` without shuffling or sorting a large input.

    Each task keeps one file open per partition. This is a session-level setting, so the DataFrame
    is moved to a new session to avoid affecting other writes. Small inputs are rebalanced instead
    to reduce the number of output files.
    """
    if has_small_input(rows):
        return cluster_by(rows, column)
    session = rows.sparkSession.newSession()
    view_name = f"fan_out_{uuid4().hex}"
    settings = rows.sparkSession.conf.getAll | _CONCURRENT_WRITER_CONF
    for name, value in settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _row_index_columns(rows: DataFrame) -> list[Column]:
    """Return the Parquet row index column, if available. Repartitioning by it avoids a sort."""
    try:
        metadata = rows.metadataColumn("_metadata")
        has_row_index = "row_index" in rows.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return []
    return [metadata.row_index] if has_row_index else []
