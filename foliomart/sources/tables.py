"""Partitioned Parquet tables that jobs update in atomic steps, backed by a commit log.

A step writes its rows once, to new ``<column>=<value>/write=<id>`` directories, then appends one
log entry listing all active directories. Readers use the latest entry, so they get snapshot
isolation and never see a partial or aborted step. Nothing is overwritten or deleted. Only one job
may write to a table at a time.

By default a step clusters rows by partition to minimize the file count. Steps that write much of a
large table pass ``gather=False`` to skip that shuffle and write up to one file per task and
partition.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from foliomart.operators.parallelism import cluster_by, prepare_partitioned_write
from foliomart.operators.rows import create_empty_df
from foliomart.operators.scratch import materialize
from foliomart.sources.files import Folder

_LOG_DIR = "_log"
_EARLIER_STEPS = "_steps"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Zstandard halves the size of hexadecimal keys, which Snappy does not compress.
COMPRESSION = "zstd"
# Parquet's default dictionary page fills up at 29,000 keys, then falls back to plain encoding.
_FILE_OPTIONS = {
    "compression": COMPRESSION,
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
}

# Maps each partition name to the IDs of the writes that make up the partition.
type Layout = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL ``expression`` that derives it from the table's columns."""

    column: str
    expression: str
    kind: str = "DATE"

    @classmethod
    def by_date(cls, column: str) -> Self:
        """Partition by the value of a date column."""
        return cls(column, column)

    @classmethod
    def by_week(cls, date_expr: str) -> Self:
        """Partition by ``week``, identified by the date of its Monday.

        Trades can be booked weeks late, so a load touches a range of recent days anyway. Weekly
        partitions rewrite little more data than daily ones, with a seventh of the files.
        """
        return cls("week", f"trunc({date_expr}, 'week')")


class PartitionedTable:
    """A table with the given ``schema``. Use a low-cardinality partition key, such as a date."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partitioning = partitioning
        partition_ddl = f", {partitioning.column} {partitioning.kind}"
        self.stored_schema = (
            schema if partitioning.column in self.columns else schema + partition_ddl
        )
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def layout(self) -> Layout:
        """Return the layout of the current snapshot."""
        return self._folder.last_entry(_LOG_DIR).get("layout", {})

    def folders(self, layout: Layout) -> list[str]:
        """Return the data directories of a layout. Any Parquet reader can open them."""
        prefix = f"{self.path}/{self.partitioning.column}"
        return [
            f"{prefix}={name}/write={write_id}"
            for name in layout
            for write_id in layout[name]
        ]

    def superseded(self) -> list[str]:
        """Return the directories not in the current snapshot, for a retention job to remove."""
        all_dirs = (f"{self.path}/{name}" for name in self._folder.matches("*/write=*"))
        return sorted(set(all_dirs).difference(self.folders(self.layout())))

    def scan(self) -> DataFrame:
        """Read the table with its partition column, so that filters can prune partitions."""
        return self._open(self.layout())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, which may include the null one."""
        layout = self.layout()
        names = (
            layout
            if partitions is None
            else _partition_names(partitions) & layout.keys()
        )
        return self._open({name: layout[name] for name in names}).selectExpr(
            *self.columns
        )

    def falls_into(self, partitions: Collection) -> Column:
        """Return a predicate for whether an incoming row belongs to one of the partitions."""
        return _is_in_null_safe(expr(self.partitioning.expression), partitions)

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values of ``df``."""
        values_df = df.selectExpr(self.partitioning.expression).distinct()
        return {value for (value,) in values_df.collect()}

    def has_applied(self, step_id: str) -> bool:
        """Return whether the step has been committed."""
        return step_id == self.last_step() or self._folder.has(
            f"{_EARLIER_STEPS}/{step_id}"
        )

    def last_step(self) -> str | None:
        """Return the ID of the last committed step."""
        return self._folder.last_entry(_LOG_DIR).get("step")

    def overwrite(self, df: DataFrame, gather: bool = True) -> None:
        """Replace the whole table."""
        self._commit("overwrite", self._write(df, gather))

    def append(self, step_id: str, df: DataFrame, gather: bool = True) -> None:
        """Append rows without rewriting existing data. Idempotent per ``step_id``."""
        if not self.has_applied(step_id):
            layout = self.layout()
            new_writes = self._write(df, gather)
            updated = {
                name: [*layout.get(name, ()), *ids] for name, ids in new_writes.items()
            }
            self._commit(step_id, {**layout, **updated})

    def merge(
        self,
        step_id: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions of ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        ``existing_df`` holds the current rows of only those partitions. Idempotent per ``step_id``.
        """
        if self.has_applied(step_id):
            return
        partitions = set()
        if self.layout():
            changes_df = materialize(changes_df)
            partitions = self.partitions_of(changes_df)
        self.replace(step_id, merge_fn(self.read(partitions), changes_df), partitions)

    def replace(
        self,
        step_id: str,
        df: DataFrame,
        partitions: Collection = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions in ``df`` plus ``partitions``. Idempotent per ``step_id``."""
        if not self.has_applied(step_id):
            layout = self.layout()
            retained = {
                name: layout[name]
                for name in layout.keys() - _partition_names(partitions)
            }
            self._commit(step_id, {**retained, **self._write(df, gather)})

    def _open(self, layout: Layout) -> DataFrame:
        if not layout:
            return create_empty_df(self.spark, self.stored_schema)
        reader = self.spark.read.schema(f"{self.stored_schema}, write STRING")
        return (
            reader.option("basePath", self.path)
            .parquet(*self.folders(layout))
            .drop("write")
        )

    def _write(self, df: DataFrame, gather: bool) -> Layout:
        column = self.partitioning.column
        write_id = uuid4().hex
        output_df = df.selectExpr(*self.columns).withColumn(
            column, expr(self.partitioning.expression)
        )
        output_df = (
            cluster_by(output_df, column)
            if gather
            else prepare_partitioned_write(output_df, column)
        )
        writer = output_df.withColumn("write", lit(write_id)).write.options(
            **_FILE_OPTIONS
        )
        writer.parquet(self.path, mode="append", partitionBy=[column, "write"])
        folders = self._folder.matches(f"{column}=*/write={write_id}")
        return {
            folder.removeprefix(f"{column}=").partition("/")[0]: [write_id]
            for folder in folders
        }

    def _commit(self, step_id: str, layout: Layout) -> None:
        last_step_id = self.last_step()
        if last_step_id is not None and not self._folder.has(
            f"{_EARLIER_STEPS}/{last_step_id}"
        ):
            self._folder.write_text(f"{_EARLIER_STEPS}/{last_step_id}")
        self._folder.add_entry(_LOG_DIR, {"step": step_id, "layout": layout})


class AccumulatingTable(PartitionedTable):
    """A merge-on-read table for frequent small appends.

    ``reduce_fn`` merges rows into one per key. It must be associative and must not move a row to
    another partition. A partition is compacted once it has more than ``max_parts`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        reduce_fn: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        super().__init__(spark, path, schema, partitioning)
        self._reduce = reduce_fn
        self._max_parts = max_parts

    def append(self, step_id: str, df: DataFrame, gather: bool = True) -> None:
        super().append(step_id, self._reduce(df), gather)
        if to_compact := [
            name for name, ids in self.layout().items() if len(ids) > self._max_parts
        ]:
            self.replace(f"{step_id}-compacted", self.read(to_compact), to_compact)

    def _open(self, layout: Layout) -> DataFrame:
        to_merge = {name: ids for name, ids in layout.items() if len(ids) > 1}
        compacted_df = super()._open(
            {name: layout[name] for name in layout if name not in to_merge}
        )
        if not to_merge:
            return compacted_df
        merged_df = self._reduce(super()._open(to_merge).selectExpr(*self.columns))
        column = self.partitioning.column
        expression = self.partitioning.expression
        return compacted_df.unionByName(merged_df.withColumn(column, expr(expression)))


def _partition_names(partitions: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}


def _is_in_null_safe(column: Column, values: Collection) -> Column:
    is_in_values = column.isin([str(value) for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values
