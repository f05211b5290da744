"""Landing zones for incoming files.

A file's name is its path relative to the zone, and its version is its modification time. An archive
that stores several versions of one path encodes both as partition folders instead, as Spark's
``partitionBy`` does: ``file_name=<escaped path>/modified_at=<time>/<any file>``. An
``expected_rows=<n>`` folder declares the row count of the ledger batches under it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)

from foliomart.functions.times import to_utc_ntz
from foliomart.sources.files import Folder
from foliomart.sources.listing import (
    SPLIT_BYTES,
    list_files,
    read_lines,
    read_whole_files,
)
from foliomart.sources.schemas import FILE_VERSION_KEYS

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class LandingZone:
    """The files under ``root`` that match ``pattern``, optionally limited to the given ``names``.

    ``expected_rows`` is the default row count for ledger batches that do not declare their own.
    """

    spark: SparkSession
    root: str
    pattern: str = "*"
    names: Sequence[str] = ()
    expected_rows: int | None = None

    def files(self) -> DataFrame:
        """Return one row per file in the zone, including empty files and excluding hidden paths."""
        root = Folder(self.spark, self.root).qualified_path
        paths = [f"{root}/{name}" for name in self.names] or [root]
        return self._identified(list_files(self.spark, paths, self.pattern), root)

    def stream_lines(self) -> DataFrame:
        """Stream the numbered lines of each file that arrives in the zone.

        The stream does not split files and processes each path only once. Use batch loads instead
        if files can be very large or are overwritten.
        """
        root = Folder(self.spark, self.root).qualified_path
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA)
        reader.options(recursiveFileLookup=True, pathGlobFilter=self.pattern)
        stream_df = reader.load(_escape_glob(root), "binaryFile").withColumns(
            {"uri": col("path"), "written_at": to_utc_ntz("modificationTime")}
        )
        files_df = self._identified(stream_df, root)
        text = regexp_replace(col("content").cast("string"), r"\r?\n\z", "")
        lines_df = files_df.select(
            "*", posexplode(split(text, r"\r?\n")).alias("index", "csv_line")
        )
        return lines_df.selectExpr(
            *FILE_VERSION_KEYS, "index + 1L AS line_no", "expected_rows", "csv_line"
        )

    def _identified(self, files_df: DataFrame, root: str) -> DataFrame:
        relative_path = substr("uri", lit(len(root) + 2))
        batch_size = coalesce(
            _path_partition_value("expected_rows").cast("long"), lit(self.expected_rows)
        )
        return files_df.withColumns(
            {
                "file_name": coalesce(
                    _path_partition_value("file_name"), relative_path
                ),
                "modified_at": coalesce(
                    _path_partition_value("modified_at").cast("timestamp_ntz"),
                    "written_at",
                ),
                "expected_rows": batch_size,
            }
        )


@dataclass(frozen=True)
class FileBatch:
    """A subset of a landing zone's ``files``. Reading a file modified since it was listed fails."""

    files: DataFrame

    def documents(self) -> DataFrame:
        """Read each file as one row, with its text in the ``raw`` column."""
        return read_whole_files(self.files).withColumnRenamed("text", "raw")

    def lines(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read one row per line, with its ``line_no``. An empty file yields one empty line."""
        lines_df = read_lines(
            self.files, [*FILE_VERSION_KEYS, "expected_rows"], split_bytes
        )
        return lines_df.selectExpr(
            *FILE_VERSION_KEYS, "line_no", "expected_rows", "text AS csv_line"
        )


def _path_partition_value(name: str) -> Column:
    """Extract the value of a ``name=value`` partition folder from the file path, or null if absent."""
    escaped = get(regexp_extract_all("uri", lit(f"/{name}=([^/]*)/")), 0)
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
