"""Fixtures that force large-input query plans on small tables to inspect shuffles and writes."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from foliomart.models.catalog import Models
from foliomart.operators import parallelism
from foliomart.plans.warehouse import Warehouse
from foliomart.sources import schemas
from foliomart.sources.raw import table_path
from tests.builders import CLIENTS, add_rows, equity, fx, metals, trade

TABLES = {
    schemas.LEDGER: [
        trade(day, loaded, client_id=client, quantity=day[-2:], **overrides)
        for client in ("C1", "unregistered", "", None)
        for day, loaded, overrides in (
            ("2024-01-03", None, {}),
            ("2024-01-03", None, {"transaction_ts": None}),
            ("2024-01-10", "2024-02-15", {}),
            ("2024-01-24", None, {}),
            ("2024-01-31", None, {}),
            ("2024-01-31", "2024-02-15", {}),
            ("2024-01-31", "2024-02-15", {"transaction_ts": None}),
        )
    ],
    schemas.FX_RATES: [fx("2024-01-01")],
    schemas.METAL_PRICES: [metals("2024-01-10T12:00")],
    schemas.EQUITY_PRICES: [
        equity("2024-01-01", AAPL={"2024-01-01": 100}),
        equity("2024-02-15", AAPL={"2024-01-30": 120}),
    ],
    schemas.CLIENTS: CLIENTS,
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    for name, rows in TABLES.items():
        add_rows(tmp_path / "tables", name, rows)
    return str(tmp_path / "tables")


@pytest.fixture
def models(spark, data_dir) -> Models:
    return Models.over(spark, data_dir)


@pytest.fixture
def warehouse(spark, data_dir, tmp_path) -> Warehouse:
    paths = {name: table_path(data_dir, name) for name in TABLES}
    return Warehouse(spark, str(tmp_path / "warehouse"), paths)


@pytest.fixture
def written(monkeypatch) -> Callable[[str], str]:
    """Capture the physical plans of Parquet writes and return a lookup by path substring."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, **options)

    def get_plans(path_fragment: str) -> str:
        matching_plans = [plan for path, plan in plans if path_fragment in path]
        assert matching_plans
        return "\n".join(matching_plans)

    monkeypatch.setattr(parallelism, "has_small_input", lambda df: False)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_plans
