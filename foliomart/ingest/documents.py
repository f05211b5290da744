"""Land feed responses by feed and logical date, and load them into the raw tables."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, md5, when

from foliomart.functions import parsing
from foliomart.functions.documents import allow_duplicate_json_keys, is_json_object
from foliomart.functions.keys import file_stem
from foliomart.functions.times import time_literal, utc_now
from foliomart.ingest.refusals import require_no_rejections
from foliomart.operators.rows import latest
from foliomart.operators.scratch import materialize
from foliomart.quality.payload_gates import INVALID_JSON
from foliomart.sources.files import Folder
from foliomart.sources.landing import FileBatch, LandingZone
from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import DOCUMENT_SCHEMA, FILE_VERSION_KEYS
from foliomart.sources.tables import PartitionedTable, Partitioning

# Top-level directory for each feed.
FEED_FOLDERS = {
    "fx": "exchange_rates",
    "metals": "metal_prices",
    "equity": "equity_prices",
}

_VERSION_COLUMNS = (*FILE_VERSION_KEYS, "content_md5")


def find_feed_zones(
    spark: SparkSession, root: str, folder: str = ""
) -> dict[str, LandingZone]:
    """Return a landing zone for each feed found under ``root``, optionally limited to ``folder``."""
    zones = {}
    for feed, feed_folder in FEED_FOLDERS.items():
        prefix = folder.strip("/") or feed_folder
        if prefix.partition("/")[0] == feed_folder and Folder(spark, root).has(prefix):
            zones[feed] = LandingZone(spark, root, names=[prefix])
    return zones


def read_fetched_responses(spark: SparkSession, inbox: str) -> dict[str, DataFrame]:
    """Read fetched JSON files under ``inbox`` by feed, using modification time as ``loaded_at``.

    Files from earlier runs are harmless but get reread, so use a separate inbox for each day.
    """
    return {
        feed: FileBatch(replace(zone, pattern="*.json").files())
        .documents()
        .selectExpr("raw", "file_name", "modified_at AS loaded_at")
        for feed, zone in find_feed_zones(spark, inbox).items()
    }


def get_landing_table(
    spark: SparkSession, landing_dir: str, feed: str
) -> PartitionedTable:
    """Return a feed's landing table, partitioned by logical date.

    Documents for the same date share Parquet files to avoid creating millions of small files.
    """
    schema = f"{DOCUMENT_SCHEMA}, content_md5 STRING, logical_date DATE"
    partitioning = Partitioning.by_date("logical_date")
    return PartitionedTable(spark, f"{landing_dir}/{feed}", schema, partitioning)


def land_responses(
    responses: DataFrame, landing_table: PartitionedTable, keep_versions: bool = False
) -> None:
    """Idempotently upsert responses into the landing table by path, leaving other paths unchanged.

    Only the latest response per path is retained unless ``keep_versions`` is set. The logical date
    comes from the path and may differ from the date in the payload.
    """
    incoming = (
        responses.dropna(subset="raw")
        .select("raw", "file_name", "loaded_at", file_stem().alias("logical_date"))
        .withColumns(
            {
                "content_md5": md5("raw"),
                "logical_date": expr(parsing.to_date("logical_date")),
            }
        )
    )
    merge_keys = (
        ["file_name", "loaded_at", "content_md5"] if keep_versions else ["file_name"]
    )

    def merge_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return latest(stored.unionByName(new), merge_keys, ["loaded_at", "raw"])

    landing_table.merge(uuid4().hex, incoming, merge_latest)


def load_documents(
    documents: DataFrame,
    table: RawTable,
    fail_fast: bool = False,
    may_repeat: bool = True,
) -> None:
    """Append each new version (``raw``, ``file_name``, ``modified_at``) that is a valid JSON object.

    Staging keeps the latest ``loaded_at``, which is set to the version's modification time so that
    a backlog can be loaded in any order; ``stored_at`` records the actual ingestion time.
    Payloads are shuffled for deduplication only if ``may_repeat`` is set.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    reason = when(~is_json_object("raw"), INVALID_JSON)
    candidates = materialize(
        documents.withColumns({"content_md5": md5("raw"), "reason": reason})
    )
    if fail_fast:
        require_no_rejections(candidates)
    now = utc_now()
    new_versions = table.unseen(
        candidates.filter("reason IS NULL").select("raw", *_VERSION_COLUMNS)
    )
    if may_repeat:
        new_versions = new_versions.dropDuplicates(list(_VERSION_COLUMNS))
    table.append(
        new_versions.withColumns(
            {"loaded_at": col("modified_at"), "stored_at": time_literal(now)}
        ),
        candidates.withColumns({"row_count": lit(1), "loaded_at": time_literal(now)}),
        now,
    )


def load_document_files(
    zone: LandingZone, table: RawTable, fail_fast: bool = False
) -> DataFrame:
    """Load each new JSON file in ``zone`` as one row and return this run's load history."""
    last_load_id = table.last_load()
    batch = table.delivery(zone)
    if not batch.files.isEmpty():
        load_documents(batch.documents(), table, fail_fast)
    return table.history().filter(col("load_id") > last_load_id)


def load_landed_responses(landing_table: PartitionedTable, table: RawTable) -> None:
    """Load rows added by :func:`land_responses`, reading payloads only for dates with new data."""

    def read_pending(dates: set | None) -> DataFrame:
        return table.unseen(
            landing_table.read(dates).withColumnRenamed("loaded_at", "modified_at")
        )

    # The landing table is already deduplicated by version.
    if table.last_load() == 0:
        load_documents(read_pending(None), table, may_repeat=False)
    elif pending_dates := landing_table.partitions_of(read_pending(None)):
        load_documents(read_pending(pending_dates), table, may_repeat=False)
