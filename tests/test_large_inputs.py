"""Test large-table query plans on small data, disabling size-based repartitioning and broadcasts."""

import pytest

from foliomart.operators import parallelism
from foliomart.registry import get_all_queries
from foliomart.specs import Specs
from tests.compare import assert_matches_sql, get_tolerances

# One query per join and partitioning strategy.
QUERIES = (
    "daily_mark_to_market",
    "equity_payload_gate",
    "historical_value_at_risk",
    "ledger_csv_landing",
    "monthly_client_statement",
    "report_adhoc_query",
    "stream_equity_price_upsert",
    "stream_holdings_enrich",
    "watchlist_return_correlation",
)


@pytest.fixture(scope="module")
def comparisons(spark, data_root, in_parallel):
    session = spark.newSession()
    data_dir = str(data_root / "sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check_query(name: str) -> None:
        result = get_all_queries()[name](session, data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_sql(result, Specs().sql(name), data_dir, get_tolerances(name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parallelism, "has_small_input", lambda df: False)
        yield in_parallel(check_query)


@pytest.mark.parametrize("query", QUERIES)
def test_large_input_plans_match_reference_sql(comparisons, query):
    comparisons[query].result()
