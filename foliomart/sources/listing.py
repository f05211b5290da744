"""Distributed listing and reading of landed files, using Arrow file systems.

Spark's built-in file sources collect every path on the driver and skip files that are empty or
whose names begin with an underscore. Here a listing is a DataFrame of ``uri``, ``size_bytes`` and
``written_at``, and executors read the files that its rows refer to.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from foliomart.operators.rows import create_literal_df, union_all
from foliomart.operators.scratch import materialize_sized

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 * 1024 * 1024
_BYTES_PER_TASK = 8 * SPLIT_BYTES
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 * 1024
_LISTING_SCHEMA = "uri STRING, size_bytes BIGINT, written_at TIMESTAMP_NTZ"


def list_files(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str,
    entries_per_task: int = 20_000,
) -> DataFrame:
    """Recursively list the files in ``paths`` that match ``pattern``, skipping dot-prefixed names.

    Once a task has listed ``entries_per_task`` entries, it defers its unvisited directories to a
    follow-up job, which distributes them across many tasks.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    walk = partial(_walk, pattern=pattern, budget=entries_per_task)
    pending_df = create_literal_df(spark, zip(sorted(set(paths))), "uri STRING")
    file_dfs = []
    while True:
        listing_df = materialize_sized(pending_df.mapInArrow(walk, _LISTING_SCHEMA))
        file_dfs.append(listing_df.filter("size_bytes IS NOT NULL"))
        pending_df = listing_df.filter("size_bytes IS NULL")
        if pending_df.isEmpty():
            return union_all(file_dfs)
        pending_df = pending_df.repartition(num_tasks, "uri")


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the contents of each listed file."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes, offset = [], 0, 0
            for end, row in enumerate(batch.to_pylist(), start=1):
                with _open_listed_file(row) as file:
                    contents.append(file.read())
                buffered_bytes += row["size_bytes"]
                if buffered_bytes >= SPLIT_BYTES or end == len(batch):
                    yield batch[offset:end].append_column(
                        "text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes, offset = [], 0, end

    schema = files_df.withColumn("text", lit(None).cast("binary")).schema
    num_tasks, _ = _get_task_count_and_max_size(files_df)
    repartitioned_df = files_df.repartition(num_tasks, "uri")
    return repartitioned_df.mapInArrow(read_contents, schema).withColumn(
        "text", col("text").cast("string")
    )


def read_lines(
    files_df: DataFrame, passed_on: Sequence[str], split_bytes: int
) -> DataFrame:
    """Return one row per line, with ``line_no``, ``text`` and the file's ``passed_on`` columns.

    Large files are read in splits. Each split owns the lines that follow the newlines within it, so
    line numbers come from the newline count of the preceding splits, without shuffling the lines.
    """
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    split_offsets = sequence(lit(0), last_byte, lit(split_bytes))
    splits_df = files_df.withColumn("start", explode(split_offsets))
    num_tasks, max_file_size = _get_task_count_and_max_size(files_df)

    def add_newline_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def count_newlines(row: dict) -> int:
            with _open_listed_file(row) as file:
                return file.read_at(split_bytes, row["start"] - split_bytes).count(
                    b"\n"
                )

        for batch in batches:
            yield batch.append_column(
                "breaks", [count_newlines(row) for row in batch.to_pylist()]
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                lines = _read_split_lines(row, split_bytes)
                first_line_no = row["breaks"] + 2 if row["start"] else 1
                output = batch.select(passed_on).take(pa.repeat(row_index, len(lines)))
                output = output.append_column(
                    "line_no", pa.arange(first_line_no, first_line_no + len(lines))
                )
                yield output.append_column("text", pa.array(lines, pa.binary()))

    indexed_splits_df = splits_df.filter("start = 0").withColumn(
        "breaks", lit(None).cast("long")
    )
    if max_file_size > split_bytes:
        indexed_splits_df = indexed_splits_df.union(
            splits_df.filter("start > 0")
            .repartition(num_tasks, "uri", "start")
            .mapInArrow(add_newline_counts, indexed_splits_df.schema)
            .withColumn(
                "breaks",
                F.sum("breaks").over(Window.partitionBy("uri").orderBy("start")),
            )
        )
    schema = files_df.selectExpr(*passed_on, "0L AS line_no", "X'' AS text").schema
    repartitioned_df = indexed_splits_df.repartition(num_tasks, "uri", "start")
    return repartitioned_df.mapInArrow(read_splits, schema).withColumn(
        "text", col("text").cast("string")
    )


def _get_task_count_and_max_size(files_df: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks to use and the size of the largest file."""
    size = col("size_bytes")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    cost_bytes, max_size = (
        files_df.agg(F.sum(size + _FILE_OPEN_COST_BYTES), F.max(size)).fillna(0).first()
    )
    return max(cost_bytes // _BYTES_PER_TASK, parallelism), max_size


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _get_mtime_utc(file_info: FileInfo) -> datetime:
    return file_info.mtime.astimezone(UTC).replace(tzinfo=None)


def _walk(
    batches: Iterator[pa.RecordBatch], pattern: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """List files depth-first. Deferred directories are emitted with a null size."""
    fields = {
        "uri": pa.string(),
        "size_bytes": pa.int64(),
        "written_at": pa.timestamp("us"),
    }
    for root_uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        file_system, path = locate(root_uri)
        rows = []
        stack = [(root_uri, file_system.get_file_info(path))]
        while stack:
            uri, entry = stack.pop()
            if entry.is_file:
                if fnmatchcase(entry.base_name, pattern):
                    rows.append((uri, entry.size, _get_mtime_utc(entry)))
            elif uri == root_uri or (entry.type == FileType.Directory and budget > 0):
                children = file_system.get_file_info(FileSelector(entry.path))
                budget -= len(children)
                visible = (
                    child for child in children if not child.base_name.startswith(".")
                )
                stack += ((f"{uri}/{child.base_name}", child) for child in visible)
            elif entry.type == FileType.Directory:
                rows.append((uri, None, None))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


@contextmanager
def _open_listed_file(listed: dict) -> Iterator[pa.NativeFile]:
    file_system, path = locate(listed["uri"])
    with file_system.open_input_file(path) as file:
        yield file
    file_info = file_system.get_file_info(path)
    if (
        file_info.size != listed["size_bytes"]
        or _get_mtime_utc(file_info) != listed["written_at"]
    ):
        raise OSError(
            f"{listed['uri']} has changed since it was listed; start the job again."
        )


def _read_split_lines(split: dict, split_bytes: int) -> list[bytes]:
    with _open_listed_file(split) as file:
        file.seek(split["start"])
        lines = file.read(split_bytes).split(b"\n")[1 if split["start"] else 0 :]
        found_newline = False
        while (
            lines and not found_newline and (chunk := file.read(_FILE_OPEN_COST_BYTES))
        ):
            remainder, found_newline, _ = chunk.partition(b"\n")
            lines[-1] += remainder
    if split["size_bytes"] and lines and not (lines[-1] or found_newline):
        lines.pop()
    return [line.removesuffix(b"\r") for line in lines]
