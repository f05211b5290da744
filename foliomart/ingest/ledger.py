"""Publish ledger files and load them into the raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foliomart.functions.keys import file_stem
from foliomart.functions.ledger_lines import CSV_DIALECT, is_data_line, split_line
from foliomart.functions.times import time_literal, utc_now
from foliomart.ingest.refusals import require_no_rejections
from foliomart.operators.scratch import materialize_sized
from foliomart.quality.ledger_gate import check_files, check_syntax
from foliomart.sources.landing import FileBatch, LandingZone
from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import (
    FILE_VERSION_KEYS,
    LEDGER_CSV_SCHEMA,
    LEDGER_CSV_FIELDS,
)
from foliomart.sources.whole_files import write_whole_files

_CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "encoding": "UTF-8", "lineSep": "\n"}


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into string columns and derive ``batch_id`` from the file name."""
    parsed = lines.filter(is_data_line()).withColumn(
        "fields", split_line(col("csv_line"))
    )
    return parsed.select(*lines.columns, "fields.*", file_stem().alias("batch_id"))


def load_ledger_files(
    zone: LandingZone,
    table: RawTable,
    validator: Callable[[DataFrame], DataFrame] = check_syntax,
    fail_fast: bool = False,
) -> DataFrame:
    """Append new CSV files that pass ``validator`` and return the load history for this run.

    All new files are validated first, then written in a single load. A rejected file does not
    block the others unless ``fail_fast`` is set, in which case nothing is written.
    """
    last_load_id = table.last_load()
    delivery = table.delivery(zone)
    if not delivery.files.isEmpty():
        results = materialize_sized(validator(delivery.lines()))
        if fail_fast:
            require_no_rejections(results)
        accepted = delivery.files.join(
            results.filter("passed"), list(FILE_VERSION_KEYS), "left_semi"
        )
        lines = FileBatch(materialize_sized(accepted)).lines()
        now = utc_now()
        table.append(
            parse_ledger_lines(lines).withColumn("_loaded_at", time_literal(now)),
            results.withColumns(
                {"row_count": col("data_rows"), "loaded_at": time_literal(now)}
            ),
            now,
        )
    return table.history().filter(col("load_id") > last_load_id)


def publish_batches(
    lines: DataFrame, clients: DataFrame, instruments: DataFrame, target: str
) -> None:
    """Write the latest valid version of each batch, leaving other batches unchanged.

    Each batch becomes a single CSV file in its own directory, regardless of size. Lines are
    validated, sorted and written in parallel; only the finished part files are concatenated.
    """
    valid_files = check_files(lines, clients, instruments).filter("passed")
    latest = valid_files.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at")
    )
    latest = materialize_sized(latest)
    data_lines = lines.filter(is_data_line()).join(
        latest, list(FILE_VERSION_KEYS), "left_semi"
    )
    headers = latest.select("file_name", lit(1), lit(",".join(LEDGER_CSV_FIELDS)))
    output_lines = data_lines.selectExpr(
        "file_name", "line_no", "csv_line AS text"
    ).union(headers)
    write_whole_files(output_lines, "file_name", target, "batch.csv")


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """Read published batches as string columns, failing on lines that do not match the schema."""
    reader = spark.read.schema(f"{LEDGER_CSV_SCHEMA}, file_name STRING").options(
        **_CSV_OPTIONS
    )
    return reader.csv(target, mode="FAILFAST").select("file_name", *LEDGER_CSV_FIELDS)
