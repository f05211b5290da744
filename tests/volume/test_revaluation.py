import pytest

from foliomart.incremental import revaluation, summary
from tests.builders import at
from tests.compare import assert_tables_equal


def full_sieve(rows, others, keys, how="left_semi"):
    return rows if how == "left_semi" else rows.limit(0)


@pytest.mark.parametrize("is_full", [False, True])
def test_revaluation_matches_rebuild_without_rebalance(
    spark, models, tmp_path, written, is_full
):
    revalued_summary = revaluation.RevaluedSummary(spark, str(tmp_path / "stored"))
    with pytest.MonkeyPatch.context() as patch:
        for module in (revaluation, summary) if is_full else ():
            patch.setattr(module, "sieve", full_sieve)
        for cutoff in ("2024-02-01", "2024-03-01"):
            revalued_summary.advance(models.raw, at(cutoff))
    assert "REBALANCE" not in written("/stored")
    assert_tables_equal(
        revalued_summary.table.read(), models.fact_daily_portfolio_summary
    )
