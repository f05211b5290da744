import pytest

from foliomart.operators.rows import create_literal_df
from foliomart.quality import data_tests

# Distinct synthetic keys that would collide under a naive binary encoding.
KEYS = [
    "",
    "0",
    "00",
    "1",
    "01",
    "10",
    "-1",
    "a",
    "A",
    "0a",
    "a\n",
    "41",
    "\x01A",
    "\x1a",
    "é",
]


@pytest.fixture
def tables(spark):
    keys = {"fact_holdings": [*KEYS, "0a", None], "dim_client": ["0", "a", "41"]}
    return lambda name: create_literal_df(
        spark, [[key] for key in keys[name]], "client_key STRING"
    )


@pytest.mark.parametrize(
    "run, failures", [(data_tests.unique, 1), (data_tests.relationships, len(KEYS) - 2)]
)
def test_keys_are_shuffled_as_binary_without_collisions(tables, run, failures):
    results_df = run(tables, {"fact_holdings": ["client_key"]})
    assert "unhex" in results_df._jdf.queryExecution().executedPlan().toString()
    assert [row.failures for row in results_df.collect()] == [failures]
