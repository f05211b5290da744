import pyarrow.parquet as pq

from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import LEDGER
from tests.compare import assert_tables_equal


def test_raw_table_uses_zstd_compression(spark, models, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"), LEDGER)
    table.adopt(models.raw(LEDGER))
    footers = map(pq.read_metadata, (tmp_path / "raw" / "rows").rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert_tables_equal(table.read(), models.raw(LEDGER))
