from foliomart.incremental.summary import IncrementalSummary
from tests.builders import at
from tests.compare import assert_tables_equal


def test_incremental_step_replicates_prices_only_up_to_cutoff(
    spark, models, tmp_path, written
):
    summary = IncrementalSummary(spark, str(tmp_path / "stored"))
    models.pin("sar_rates", "quotes")
    for cutoff in ("2024-02-01", "2024-03-01"):
        summary.advance(models, at(cutoff))
    assert ", 2024-02-01)" in written("/stored")
    assert "REBALANCE" not in written("/stored")
    assert_tables_equal(summary.table.read(), models.fact_daily_portfolio_summary)
