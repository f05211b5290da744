"""Append-only raw tables with a load history of the files they have processed.

A load writes its rows and history entries to directories named after its load ID, then writes a
commit marker. Readers see only committed loads, and an interrupted load is retried under the same
ID. This keeps rows and history consistent, so no file is lost or loaded twice.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from foliomart.functions.times import epoch_micros, time_literal, utc_now
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import create_empty_df
from foliomart.operators.scratch import materialize_sized
from foliomart.sources.files import Folder
from foliomart.sources.landing import FileBatch, LandingZone
from foliomart.sources.raw import ARRIVED_BY, arrival_time
from foliomart.sources.schemas import LEDGER, LOAD_TIME_COLUMNS, SCHEMAS
from foliomart.sources.tables import COMPRESSION

# ``reason`` records why a file version was rejected. ``modified_at`` is null for adopted files.
LOAD_HISTORY_SCHEMA = """
    file_name STRING, modified_at TIMESTAMP_NTZ, uri STRING, content_md5 STRING,
    row_count BIGINT, reason STRING, first_bad_line BIGINT, loaded_at TIMESTAMP_NTZ"""
# Partition columns of the row data.
LOAD_COLUMNS = f"load_id INT, {ARRIVED_BY} BIGINT"


class RawTable:
    """The raw table ``name``, stored at ``path``.

    A rejected file version is retried only if it was rejected before ``retry_refused_before``. Set
    this after fixing the reference data used for validation, such as the client reference table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        retry_refused_before: datetime | None = None,
    ):
        self.spark = spark
        self.name = name
        # Ledger rows have a load time and add the file's mtime; for documents it is the reverse.
        extra_time_column = "modified_at" if name == LEDGER else "stored_at"
        self.schema = f"{SCHEMAS[name]}, {extra_time_column} TIMESTAMP_NTZ"
        self._folder = Folder(spark, path)
        self.rows_path = f"{self._folder.path}/rows"
        self._retry_refused_before = retry_refused_before

    def last_load(self) -> int:
        """Return the ID of the last committed load, starting at 1, or 0 for a new table."""
        return self._folder.entries("loads")

    def read(self) -> DataFrame:
        """Return all committed rows with their ``load_id`` and that load's ``arrived_by``."""
        return self._committed("rows", f"{self.schema}, {LOAD_COLUMNS}")

    def history(self) -> DataFrame:
        """Return the load history: one row per file version and ``load_id`` that processed it."""
        return self._committed("history", f"{LOAD_HISTORY_SCHEMA}, load_id INT")

    def append(
        self, df: DataFrame, history_df: DataFrame, arrived_at: datetime | None = None
    ) -> None:
        """Append rows and their load history entries in a single commit.

        ``arrived_at`` is the arrival timestamp of the rows, if the caller already knows it.
        """
        load_id = self.last_load() + 1
        df = df.to(StructType.fromDDL(self.schema))
        arrived_at = (
            arrived_at
            or df.agg(F.max(arrival_time(self.name, df))).first()[0]
            or utc_now()
        )
        df = df.withColumn(ARRIVED_BY, lit(epoch_micros(arrived_at)))
        writers = {
            "rows": df.write.partitionBy(ARRIVED_BY).option("compression", COMPRESSION),
            "history": history_df.to(StructType.fromDDL(LOAD_HISTORY_SCHEMA)).write,
        }

        def write(subdir: str) -> None:
            writers[subdir].parquet(
                f"{self._folder.path}/{subdir}/load_id={load_id}", mode="overwrite"
            )

        run_concurrently(self.spark, write, writers)
        self._folder.add_entry("loads", {"arrived": arrived_at.isoformat()})

    def adopt(self, df: DataFrame) -> None:
        """Bootstrap a new table from rows loaded elsewhere. Do nothing if it already has a load.

        Every version of their source files, up to each file's last load time, counts as loaded.
        """
        if self.last_load() == 0:
            history_df = df.groupBy("file_name").agg(
                count("*").alias("row_count"),
                F.max(LOAD_TIME_COLUMNS[self.name]).alias("loaded_at"),
            )
            self.append(df, history_df)

    def unseen(self, versions_df: DataFrame) -> DataFrame:
        """Return unprocessed file versions. Also match on ``uri`` or ``content_md5`` if present."""
        history_df = self.history()
        if self._retry_refused_before is not None:
            is_recent = col("loaded_at") >= time_literal(self._retry_refused_before)
            history_df = history_df.filter(col("reason").isNull() | is_recent)
        seen_df = history_df.toDF(*(f"seen_{name}" for name in history_df.columns))
        path_condition = "file_name = seen_file_name"
        version_conditions = [path_condition, "modified_at = seen_modified_at"] + [
            f"coalesce({name} = seen_{name}, true)"
            for name in ("uri", "content_md5")
            if name in versions_df.columns
        ]
        adopted_df = seen_df.filter("seen_modified_at IS NULL")
        new_df = versions_df.join(
            seen_df, expr(" AND ".join(version_conditions)), "left_anti"
        )
        is_already_loaded = expr(f"{path_condition} AND modified_at <= seen_loaded_at")
        return new_df.join(adopted_df, is_already_loaded, "left_anti")

    def delivery(self, zone: LandingZone) -> FileBatch:
        """Return all unprocessed files in a landing zone, based on a single listing."""
        return FileBatch(materialize_sized(self.unseen(zone.files())))

    def _committed(self, subdir: str, schema: str) -> DataFrame:
        last_load_id = self.last_load()
        if last_load_id == 0:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(f"{self._folder.path}/{subdir}")
        return df.filter(col("load_id") <= last_load_id)
