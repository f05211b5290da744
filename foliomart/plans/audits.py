"""Warehouse audits. Each overwrites its previous results and leaves the audited data unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foliomart.ingest import documents, inventory
from foliomart.models import staging
from foliomart.models.catalog import Models
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import union_all
from foliomart.plans.warehouse import Warehouse
from foliomart.quality import data_tests
from foliomart.quality.failing_rows import FAILURE_COLUMNS, failing_rows
from foliomart.sources.schemas import FEED_TABLES
from foliomart.sources.tables import PartitionedTable, Partitioning


def store_failing_rows(warehouse: Warehouse) -> DataFrame:
    """Test the published models and write their failing rows to ``audits/failing_rows/<model>``.

    The stored rows include all of the model's columns. Returns failure details for all models.
    """
    release = warehouse.release()
    models = Models(warehouse.spark, warehouse.raw)
    models.pin(*data_tests.TESTED_MODELS.intersection(staging.VIEWS))
    for name in data_tests.TESTED_MODELS.difference(staging.VIEWS):
        models.substitute(name, release.table(name))

    def audit_model(model: str) -> DataFrame:
        failing_df = failing_rows(models.table, model)
        stored_df = _write_findings(
            warehouse, f"failing_rows/{model}", failing_df, by="test"
        )
        return stored_df.select(lit(model).alias("model"), *FAILURE_COLUMNS)

    return union_all(
        run_concurrently(warehouse.spark, audit_model, sorted(data_tests.TESTED_MODELS))
    )


def audit_feed_folders(
    landing_dir: str, warehouse: Warehouse, folder: str = ""
) -> DataFrame:
    """Reconcile the files under ``landing_dir``, or one of its subfolders, with the raw tables."""
    zones = documents.find_feed_zones(warehouse.spark, landing_dir, folder)
    if not zones:
        raise FileNotFoundError(f"{landing_dir}/{folder} holds no feed.")

    def audit_feed(feed: str) -> DataFrame:
        files_df = inventory.audit_documents(
            zones[feed], warehouse.raw(FEED_TABLES[feed])
        )
        return files_df.select(lit(feed).alias("feed"), "*")

    findings_df = union_all(run_concurrently(warehouse.spark, audit_feed, zones))
    return _write_findings(warehouse, "feed_folders", findings_df, by="feed")


def _write_findings(
    warehouse: Warehouse, name: str, findings_df: DataFrame, by: str
) -> DataFrame:
    schema = ", ".join(f"{column} {dtype}" for column, dtype in findings_df.dtypes)
    path = f"{warehouse.root}/audits/{name}"
    table = PartitionedTable(
        warehouse.spark, path, schema, Partitioning(by, by, "STRING")
    )
    table.overwrite(findings_df)
    return table.read()
