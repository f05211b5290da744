"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from foliomart.functions.times import epoch_micros, in_time_range
from foliomart.sources.schemas import LOAD_TIME_COLUMNS, SCHEMAS

type Tables = Callable[[str], DataFrame]

# Partition column of warehouse raw tables: a load's latest arrival time in epoch microseconds.
ARRIVED_BY = "arrived_by"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a memoized lookup by table name that opens each table on first access."""
    return cache(partial(read_table, spark, data_dir))


def arrival_time(name: str, df: DataFrame) -> Column:
    """Return each row's ingestion time, preferring the ``stored_at`` of warehouse documents."""
    return coalesce(
        *(
            column
            for column in ("stored_at", LOAD_TIME_COLUMNS[name])
            if column in df.columns
        )
    )


def filter_by_arrival_time(
    name: str, df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter a raw table to the rows ingested in a time range, pruning earlier load partitions."""
    if since is not None and ARRIVED_BY in df.columns:
        df = df.filter(col(ARRIVED_BY) >= epoch_micros(since))
    return df.filter(in_time_range(arrival_time(name, df), since, before))


def filter_tables_by_load_time(
    tables: Tables, since: datetime | None, before: datetime | None
) -> Tables:
    """Filter each table to the rows loaded in a time range. Reference tables are not filtered."""

    def get_filtered_table(name: str) -> DataFrame:
        df = tables(name)
        return (
            filter_by_arrival_time(name, df, since, before)
            if name in LOAD_TIME_COLUMNS
            else df
        )

    return get_filtered_table


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    # A streaming source cannot be a single file's path, but it can be a glob that matches the file.
    path_glob = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path_glob)
