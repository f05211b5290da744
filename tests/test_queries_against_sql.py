"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from foliomart.registry import get_all_queries
from foliomart.specs import Specs
from tests.compare import assert_declared_columns, assert_matches_sql, get_tolerances
from tests.odd_rows import write_mixed_tables

SPECS = Specs()
QUERIES = get_all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in SPECS]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    return write_mixed_tables(data_root / "sf0.001", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, in_parallel):
    def compare_with_sql(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_declared_columns(name, result_df)
        if name == "fact_daily_portfolio_summary":
            result_df = result_df.drop("portfolio_summary_key")
        assert_matches_sql(result_df, SPECS.sql(name), data_dir, get_tolerances(name))

    return in_parallel(compare_with_sql)


@pytest.mark.parametrize("query", QUERIES_WITH_SPECS)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_only_estimates_and_fitted_models_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SPECS) == {
        "approx_active_clients",
        "approx_trade_value_percentiles",
        "client_segments",
        "money_weighted_return",
        "trade_anomaly_scores",
        "traded_volume_backtest",
        "traded_volume_forecast",
    }
