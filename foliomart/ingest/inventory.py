"""List landing zone files and their load status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, octet_length, sha2, when

from foliomart.functions.arithmetic import or_zero
from foliomart.functions.documents import allow_duplicate_json_keys, is_json_object
from foliomart.operators.joins import lookup_join
from foliomart.operators.scratch import materialize_sized
from foliomart.sources.landing import FileBatch, LandingZone
from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import FILE_VERSION_KEYS


def _latest_per_path(files: DataFrame) -> DataFrame:
    """Return one row per path with its version count and the latest version's metadata."""
    return files.groupBy("file_name").agg(
        count("*").alias("versions"),
        F.max("modified_at").alias("modified_at"),
        max_by("size_bytes", "modified_at").alias("size_bytes"),
    )


def list_zone_files(zone: LandingZone, table: RawTable) -> DataFrame:
    """List a zone's files without opening them, flagging those missing from the load history."""
    versions = (
        zone.files()
        .groupBy(*FILE_VERSION_KEYS)
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    paths = _latest_per_path(versions)
    pending = table.unseen(paths).select("file_name", lit(True).alias("pending"))
    return lookup_join(paths, pending, ["file_name"]).fillna({"pending": False})


def audit_documents(zone: LandingZone, stored: DataFrame) -> DataFrame:
    """Compare the content of each file in a feed's zone with the ``stored`` versions of its path.

    ``status`` is the first match among ``empty``, ``invalid``, ``new``, ``loaded`` and
    ``overwritten``. Payloads are hashed as they are read, so they are never shuffled.
    """
    allow_duplicate_json_keys(zone.spark)
    digest = sha2("raw", 256).alias("digest")
    versions = materialize_sized(stored.groupBy("file_name", digest).count())
    paths = versions.groupBy("file_name").agg(F.sum("count").alias("loaded_versions"))
    files = FileBatch(zone.files()).documents()
    files = files.select(
        *FILE_VERSION_KEYS, "size_bytes", digest, is_json_object("raw").alias("valid")
    )
    status = (
        when(col("size_bytes") == 0, "empty")
        .when(~col("valid"), "invalid")
        .when(col("loaded_versions").isNull(), "new")
        .when(col("count").isNotNull(), "loaded")
        .otherwise("overwritten")
    )
    return lookup_join(
        lookup_join(files, paths, ["file_name"]), versions, ["file_name", "digest"]
    ).select(
        *FILE_VERSION_KEYS,
        "size_bytes",
        or_zero("loaded_versions").alias("loaded_versions"),
        status.alias("status"),
    )


def list_ledger_files(lines: DataFrame, raw_ledger: DataFrame) -> DataFrame:
    """List the source files of landed ``lines``, flagging those not loaded since last modified."""
    size = F.sum(octet_length("csv_line") + 1).alias("size_bytes")
    loads = raw_ledger.groupBy("file_name").agg(F.max("_loaded_at").alias("last_load"))
    is_loaded = col("last_load") >= col("modified_at")
    paths = lookup_join(
        _latest_per_path(lines.groupBy(*FILE_VERSION_KEYS).agg(size)),
        loads,
        ["file_name"],
    )
    return paths.withColumn("pending", ~is_loaded.eqNullSafe(True)).drop("last_load")


def list_document_files(raw_documents: DataFrame) -> DataFrame:
    """List the source files of a raw feed table; ``pending`` is always false."""
    size = F.max(or_zero(octet_length("raw"))).cast("long").alias("size_bytes")
    versions = raw_documents.groupBy(
        "file_name", col("loaded_at").alias("modified_at")
    ).agg(size)
    return _latest_per_path(versions).withColumn("pending", lit(False))
