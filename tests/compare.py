"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foliomart.report.visuals import PAGES

# These summary columns are rounded to a fixed scale, and engines may round ties differently.
ROUNDING_TOLERANCES = {
    "total_investment": 1.1e-4,
    "portfolio_value_sar": 1.1e-4,
    "currency_exposure_sar": 1.1e-4,
    "pnl_sar": 1.1e-4,
    "daily_return": 1.1e-6,
}
# Reports sum many of those rounded values, so the error accumulates.
ROUNDED_SUM_TOLERANCES = {
    "portfolio_value_sar": 1e-2,
    "total_investment_sar": 1e-2,
    "currency_exposure_sar": 1e-2,
    "pnl_sar": 1e-2,
    "return_ratio": 1e-6,
    "avg_daily_return": 1e-6,
}
# Subtracting large sums leaves floating-point error where the result should be 0.
DIFFERENCE_TOLERANCES = dict.fromkeys(
    (
        "open_cost_sar",
        "realized_pnl_sar",
        "market_value_sar",
        "fx_effect_sar",
        "price_effect_sar",
    ),
    1e-6,
)

_RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
_SUMMARY_QUERIES = {
    "client_register_merge",
    "fact_daily_portfolio_summary",
    "ledger_batch_run",
    "summary_incremental_merge",
    "summary_reprice_merge",
}
_SUMMARY_REPORTS = {*PAGES["overview"], "overview_page_sliced", "report_adhoc_query"}


def get_tolerances(query: str) -> Mapping[str, float]:
    """Return the per-column absolute tolerances for comparing a query across engines."""
    if query in _SUMMARY_QUERIES:
        return ROUNDING_TOLERANCES
    return (
        ROUNDED_SUM_TOLERANCES if query in _SUMMARY_REPORTS else DIFFERENCE_TOLERANCES
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    columns: Sequence[str] = (),
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert multiset equality, comparing floats within 1e-9 or the column's absolute tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    abs_tols = {
        index: (tolerances or {}).get(name, 1e-9) for index, name in enumerate(columns)
    }
    for actual_row, expected_row in zip(actual, expected):
        for index, (left, right) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            if isinstance(left, float) and isinstance(right, float):
                is_equal = math.isclose(
                    left, right, rel_tol=1e-9, abs_tol=abs_tols.get(index, 1e-9)
                )
            else:
                is_equal = left == right
            assert (
                is_equal
            ), f"column {columns[index] if columns else index}: {actual_row} instead of {expected_row}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_tables_equal(
    actual: DataFrame,
    expected: DataFrame,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that the DataFrames match on the columns of ``expected``, ignoring row order."""
    columns = expected.columns
    assert_same_rows(
        collect_tuples(actual.select(columns)),
        collect_tuples(expected),
        columns,
        tolerances,
    )


def assert_declared_columns(query: str, actual: DataFrame) -> None:
    """Assert that column names and types match the query's schema contract, if one is declared."""
    if expected_ddl := _RESULT_COLUMNS.get(query):
        assert (
            actual.schema.simpleString()
            == StructType.fromDDL(expected_ddl).simpleString()
        )


def assert_matches_sql(
    actual: DataFrame,
    sql: str,
    data_dir: str,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(
            collect_tuples(actual), expected.fetchall(), actual.columns, tolerances
        )
