import pyarrow.parquet as pq

from foliomart.models import facts
from foliomart.plans.build import build
from foliomart.sources.schemas import LEDGER
from tests.builders import add_rows, trade
from tests.compare import assert_tables_equal


def test_catalog_reads_partition_written_by_multiple_tasks(
    warehouse, models, tmp_path, written
):
    add_rows(tmp_path / "tables", LEDGER, [trade("2024-01-10")])
    warehouse.namespace = "fanned_out"
    result = build(warehouse)
    files = (tmp_path / "warehouse").glob(
        "analytics/fact_holdings/*/week=2024-01-08/*/*.parquet"
    )
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ]
    assert codecs == ["ZSTD"] * 2
    for name in facts.SCHEMAS:
        published_df = warehouse.spark.table(f"fanned_out_analytics.{name}")
        assert_tables_equal(published_df, models.table(name))
        assert result.row_counts[name] == published_df.count()
