from foliomart.ingest import documents
from foliomart.sources.loads import RawTable
from foliomart.sources.schemas import FX_RATES
from tests.builders import make_df, fx
from tests.compare import assert_tables_equal


def test_landed_documents_load_exactly_once_without_extra_shuffle(
    spark, tmp_path, written
):
    versions = [fx("2024-01-01"), fx("2024-01-02"), fx("2024-01-01", 5.0, "2024-01-03")]
    landing_table = documents.get_landing_table(spark, str(tmp_path / "landing"), "fx")
    raw_table = RawTable(spark, str(tmp_path / "raw"), FX_RATES)
    for responses in (versions[:2], versions):
        documents.land_responses(
            make_df(spark, FX_RATES, responses * 2), landing_table, keep_versions=True
        )
        documents.load_landed_responses(landing_table, raw_table)
    assert "Exchange hashpartitioning" not in written("raw/rows")
    assert_tables_equal(raw_table.read(), make_df(spark, FX_RATES, versions))
