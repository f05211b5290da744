"""Write each group of lines to a single file without sorting a whole group in one task.

Spark range-partitions and sorts the lines into numbered part files, so a large group is spread
across many tasks. Each group's part files are then concatenated in constant memory.
"""

import shutil
import sys
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from foliomart.operators.scratch import scratch_path
from foliomart.sources.files import Folder
from foliomart.sources.listing import list_files, locate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Captures a Spark part file's partition directory, task number and file number within the task.
_PART_FILE_REGEX = r"/([^/]+)/part-(\d+)-[^/]*\.c(\d+)\.txt$"
_BUFFER_BYTES = 4 * 1024 * 1024


def write_whole_files(
    lines_df: DataFrame, key: str, target: str, file_name: str
) -> None:
    """Write each group's ``text``, ordered by ``line_no``, to ``target/key=value/file_name``.

    Each file atomically replaces its previous version. Files of other groups are left unchanged.
    """
    spark = lines_df.sparkSession
    parts_dir = Folder(spark, scratch_path(spark, "parts")).qualified_path
    sorted_df = lines_df.repartitionByRange(key, "line_no").sortWithinPartitions(
        key, "line_no"
    )
    sorted_df.select(key, "text").write.partitionBy(key).text(
        parts_dir, compression="none"
    )

    partition_dir, *part_numbers = (
        regexp_extract("uri", _PART_FILE_REGEX, group) for group in (1, 2, 3)
    )
    sort_key = array(*part_numbers).cast("array<long>")
    root = Folder(spark, target)
    root.create()
    files_df = (
        list_files(spark, [parts_dir], "part-*")
        .withColumn("folder", concat(lit(f"{root.qualified_path}/"), partition_dir))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "folder")
        .groupBy("folder")
        .agg(sort_array(collect_list(struct(sort_key, "uri"))).uri.alias("parts"))
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _concatenate_parts(row["parts"], row["folder"], file_name)
            yield batch

    files_df.mapInArrow(write_files, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _concatenate_parts(part_uris: list[str], output_dir: str, file_name: str) -> None:
    """Concatenate parts via a hidden temp file per attempt, so tasks can fail or run twice."""
    file_system, path = locate(output_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path) as output_stream:
        for source_fs, part_path in map(locate, part_uris):
            with source_fs.open_input_stream(part_path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
    file_system.move(temp_path, f"{path}/{file_name}")
