"""Read and write small metadata files on the Hadoop file system that stores the tables."""

import json
from bisect import bisect_left
from collections.abc import Mapping
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession

_OWNER_MARKER = "_foliomart"


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme, as Spark reports it."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def claim(self) -> None:
        """Create the folder with an ownership marker so that jobs may overwrite tables in it.

        Raises ``FileExistsError`` if the folder already has content but no marker.
        """
        if self.has(_OWNER_MARKER):
            return
        if self.names():
            raise FileExistsError(
                f"{self.path} holds files that foliomart did not write."
            )
        self.write_text(_OWNER_MARKER)

    def has(self, name: str = "") -> bool:
        """Check whether the named entry exists, or the folder itself if no name is given."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the folder or a subfolder in sorted order, skipping hidden entries as Spark does."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        statuses = self._files.globStatus(self._at(pattern)) or ()
        root = self.qualified_path
        return [
            status.getPath().toString().removeprefix(f"{root}/") for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._at(name).getParent())
        if self.has(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise OSError(
                f"Cannot create {self.path}/{name}; is another job writing there?"
            )

    def entries(self, log_dir: str) -> int:
        """Count a log's numbered files, using binary search since the log is append-only."""

        def is_missing(entry_number: int) -> bool:
            return not self.has(f"{log_dir}/{entry_number:012d}")

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def last_entry(self, log_dir: str) -> dict:
        """Return the latest log entry, or an empty dict if there is none."""
        entry_number = self.entries(log_dir)
        return (
            json.loads(self.read_text(f"{log_dir}/{entry_number:012d}"))
            if entry_number
            else {}
        )

    def add_entry(self, log_dir: str, entry: Mapping) -> None:
        """Atomically append an entry to a log."""
        self.write_text(
            f"{log_dir}/{self.entries(log_dir) + 1:012d}",
            json.dumps(entry, sort_keys=True),
        )
