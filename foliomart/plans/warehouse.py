"""Warehouse storage: raw tables, analytics tables and logs under one root directory."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foliomart.functions.documents import allow_duplicate_json_keys
from foliomart.models import dimensions, facts, lineage, staging
from foliomart.sources.files import Folder
from foliomart.sources.loads import LOAD_COLUMNS, RawTable
from foliomart.sources.schemas import LOAD_TIME_COLUMNS, SCHEMAS
from foliomart.sources.tables import NULL_PARTITION, PartitionedTable

_RELEASES_DIR = "releases"


class Release:
    """A snapshot of the dimension and fact tables after a build, unaffected by later builds."""

    def __init__(self, spark: SparkSession, root: str, versions: Mapping[str, str]):
        self._spark = spark
        self._root = root
        self.versions = dict(versions)

    def path(self, name: str) -> str:
        """Return the directory of a dimension or fact table in this release."""
        if name not in self.versions:
            raise FileNotFoundError(f"{name} has not been built in {self._root}.")
        return f"{self._root}/analytics/{name}/{self.versions[name]}"

    def fact_table(self, name: str) -> PartitionedTable:
        """Return a fact table that incremental jobs can update."""
        schema = facts.SCHEMAS[name]
        return PartitionedTable(
            self._spark, self.path(name), schema, facts.PARTITIONING
        )

    def table(self, name: str) -> DataFrame:
        """Read a dimension or fact table. Fact tables include their partition column."""
        if name in facts.SCHEMAS:
            return self.fact_table(name).scan()
        return self._spark.read.schema(dimensions.SCHEMAS[name]).parquet(
            self.path(name)
        )

    def write(self, name: str, rows: DataFrame) -> None:
        """Write a new version of a dimension or fact table, hidden from readers until published."""
        self.versions[name] = uuid4().hex
        if name in facts.SCHEMAS:
            self.fact_table(name).overwrite(rows, gather=False)
        else:
            rows.write.parquet(self.path(name))


class Warehouse:
    """Manages the tables under ``root``, which must be new, empty or an existing warehouse.

    ``external_paths`` maps input tables to external locations, where they are read in place. If
    ``namespace`` is set, builds also publish to the catalog databases ``<namespace>_raw``,
    ``<namespace>_staging`` and ``<namespace>_analytics``, for SQL and BI tools.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        external_paths: Mapping[str, str] | None = None,
        namespace: str | None = None,
    ):
        if namespace is not None and not namespace.isidentifier():
            raise ValueError(f"{namespace!r} cannot be part of a database name.")
        self.spark = spark
        self.namespace = namespace
        self._folder = Folder(spark, root)
        self._folder.claim()
        self.root = self._folder.qualified_path
        self._external = dict(external_paths or {})

    def raw_table(
        self, name: str, retry_rejected_before: datetime | None = None
    ) -> RawTable:
        """Return the raw table that ledger or feed files are loaded into."""
        if name in self._external:
            raise ValueError(
                f"{name} is an external table, to which nothing can be loaded."
            )
        return RawTable(
            self.spark, f"{self.root}/raw/{name}", name, retry_rejected_before
        )

    def raw(self, name: str) -> DataFrame:
        """Read an input table: the ledger, a feed or a reference table."""
        if name in LOAD_TIME_COLUMNS and name not in self._external:
            return self.raw_table(name).read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._raw_path(name))

    def import_table(self, name: str, rows: DataFrame) -> None:
        """Overwrite a reference table, or seed the ledger or a feed with rows loaded elsewhere."""
        if name in LOAD_TIME_COLUMNS:
            self.raw_table(name).adopt(rows)
        else:
            rows.write.mode("overwrite").parquet(f"{self.root}/raw/{name}")

    def release(self) -> Release:
        """Return the latest published release."""
        return Release(self.spark, self.root, self._folder.last_entry(_RELEASES_DIR))

    def publish(self, release: Release) -> None:
        """Atomically make all table versions in ``release`` current."""
        self._folder.add_entry(_RELEASES_DIR, release.versions)

    def superseded(self) -> list[str]:
        """List directories used only by old releases or interrupted builds, for a retention job."""
        release = self.release()
        version_paths = {
            f"{self.root}/{name}" for name in self._folder.matches("analytics/*/*")
        }
        return sorted(version_paths.difference(map(release.path, release.versions)))

    def record(self, log_name: str, entries_df: DataFrame, once: bool = False) -> None:
        """Append entries to a log. If ``once`` is set, skip entries that are already logged."""
        if once and self._folder.names(f"logs/{log_name}"):
            entries_df = entries_df.join(
                self.log(log_name), entries_df.columns, "left_anti"
            )
        entries_df.write.mode("append").parquet(f"{self.root}/logs/{log_name}")

    def log(self, log_name: str) -> DataFrame:
        """Read all entries in a log."""
        return self.spark.read.parquet(f"{self.root}/logs/{log_name}")

    def create_databases(self) -> None:
        """Create the namespace's databases if missing, and verify they belong to this warehouse."""
        for layer in ("raw", "staging", "analytics") if self.namespace else ():
            name = f"{self.namespace}_{layer}"
            location = f"{self.root}/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
            )
            metadata = dict(self.spark.sql(f"DESCRIBE DATABASE {name}").collect())
            if metadata["Location"] != location:
                raise ValueError(
                    f"The database {name} belongs to {metadata['Location']}."
                )

    def update_catalog(self, models: Iterable[str]) -> None:
        """Register published models in the catalog: staging models as views, others as tables."""
        release = self.release()
        for model in models if self.namespace else ():
            name = f"{self.namespace}_{lineage.layer(model)}.{model}"
            if model in staging.VIEWS:
                allow_duplicate_json_keys(self.spark)
                source = self._declare_raw(*lineage.MODEL_INPUTS[model])
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {name} AS {staging.VIEWS[model](source)}"
                )
            elif model in facts.SCHEMAS:
                self._declare_fact(name, release.fact_table(model))
            else:
                self._declare(name, dimensions.SCHEMAS[model], release.path(model))

    def _declare_raw(self, source: str) -> str:
        """Register an input table and return a SQL relation covering only its completed loads."""
        name = f"{self.namespace}_raw.{source}"
        path = self._raw_path(source)
        if source in self._external:
            self._declare(name, SCHEMAS[source], path)
            return name
        self._declare(name, SCHEMAS[source], path, f"PARTITIONED BY ({LOAD_COLUMNS})")
        if last_load_id := self.raw_table(source).last_load():
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        return f"(SELECT * FROM {name} WHERE load_id <= {last_load_id})"

    def _declare_fact(self, name: str, table: PartitionedTable) -> None:
        """Register a fact table via a temporary name so no query sees a partial partition list."""
        column = table.partitioning.column
        temp_name = f"{name}_{uuid4().hex}"
        self._declare(
            temp_name, table.stored_schema, table.path, f"PARTITIONED BY ({column})"
        )
        partitions = [
            f"PARTITION ({column} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(folder)}"
            for value, writes in table.layout().items()
            for folder in table.folders({value: writes})
        ]
        if partitions:
            partitions_sql = " ".join(partitions).replace(
                f"= {_quote_sql_string(NULL_PARTITION)}", "= NULL"
            )
            self.spark.sql(f"ALTER TABLE {temp_name} ADD {partitions_sql}")
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"The table {name} was not declared by foliomart.")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")

    def _declare(
        self, name: str, schema: str, path: str, partition_clause: str = ""
    ) -> None:
        location = f"LOCATION {_quote_sql_string(path)}"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} {location}"
            )

    def _raw_path(self, name: str) -> str:
        if name in self._external:
            return Folder(self.spark, self._external[name]).qualified_path
        return (
            self.raw_table(name).rows_path
            if name in LOAD_TIME_COLUMNS
            else f"{self.root}/raw/{name}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
