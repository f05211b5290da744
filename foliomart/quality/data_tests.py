"""Warehouse data test definitions and runners.

All tests of one kind run as a single aggregation. Each model is scanned once per kind, regardless
of how many tests it has, and counts are partially aggregated before the shuffle.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    get,
    lit,
    when,
)

from foliomart.functions.arithmetic import or_zero
from foliomart.functions.keys import to_compact_bytes
from foliomart.models.lineage import FOREIGN_KEYS, MODEL_BY_PRIMARY_KEY, PRIMARY_KEYS
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import create_literal_df, union_all
from foliomart.sources.raw import Tables

# Non-nullable columns of each model.
NOT_NULL = {
    "stg_precious_metals": (
        "success",
        "base_currency",
        "api_timestamp",
        "gold_usd",
        "silver_usd",
        "platinum_usd",
        "palladium_usd",
        "file_name",
        "loaded_at",
    ),
    "stg_equity_prices": (
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "file_name",
        "loaded_at",
    ),
    **{
        model: (key, *FOREIGN_KEYS.get(model, ()))
        for model, key in PRIMARY_KEYS.items()
    },
}

# Comma-separated columns form a composite unique key.
UNIQUE = {
    "stg_precious_metals": ("api_timestamp",),
    "stg_equity_prices": ("ticker,trade_date",),
    **{model: (key,) for model, key in PRIMARY_KEYS.items()},
}

# Accepted values of each categorical column.
ACCEPTED_VALUES = {
    "stg_precious_metals": {"base_currency": ("USD",)},
    "dim_asset": {"asset_type": ("EQUITY", "ETF", "METAL")},
    "dim_currency": {"currency_code": ("CHF", "EUR", "GBP", "SAR", "USD")},
    "dim_source": {"source_type": ("External", "Internal")},
    "fact_holdings": {"transaction_type": ("BUY", "SELL")},
}

TEST_KEY_COLUMNS = ("model", "column_name")

type Suite = Mapping[str, Collection[str]]
type Lists = Mapping[str, Mapping[str, Sequence[str]]]


def not_null(tables: Tables, suite: Suite = NOT_NULL) -> DataFrame:
    """Count all rows (``checked_rows``) and null values (``failures``) per test."""

    def count_nulls(model: str) -> DataFrame:
        structs_sql = ", ".join(
            f"('{model}' AS model, '{column}' AS column_name, count(*) AS checked_rows, "
            f"count(*) - count({column}) AS failures)"
            for column in suite[model]
        )
        return tables(model).selectExpr(f"inline(array({structs_sql}))")

    return union_all(map(count_nulls, suite))


def unique(tables: Tables, suite: Suite = UNIQUE) -> DataFrame:
    """Count duplicated values (``failures``) per test. Nulls count only within composite keys."""
    is_duplicate = col("rows") > 1
    return _aggregate_test_results(
        suite,
        _value_counts(
            _unpivot_tested_columns(tables, suite).withColumn(
                "value", to_compact_bytes("value")
            )
        ),
        distinct_values=count("*"),
        failures=count_if(is_duplicate),
        failing_rows=F.sum(when(is_duplicate, col("rows"))),
    )


def accepted_values(tables: Tables, suite: Lists = ACCEPTED_VALUES) -> DataFrame:
    """Count distinct unaccepted values (``failures``) per test. Null is always accepted."""
    return _aggregate_test_results(
        suite,
        _count_unaccepted_values(tables, suite),
        failures=count("*"),
        failing_rows=F.sum("rows"),
        bad_values=array_join(array_sort(collect_list("value")), "|"),
    )


def find_unaccepted_values(tables: Tables, suite: Lists = ACCEPTED_VALUES) -> DataFrame:
    """Return one row per test and ``bad_value``, which scales to any number of bad values."""
    unaccepted = _count_unaccepted_values(tables, suite)
    joined = lookup_join(
        unaccepted, _numbered_tests(unaccepted.sparkSession, suite), ["test"]
    )
    return joined.selectExpr(
        *TEST_KEY_COLUMNS, "value AS bad_value", "rows AS failing_rows"
    )


def relationships(
    tables: Tables, suite: Suite = FOREIGN_KEYS, **also: Tables
) -> DataFrame:
    """Count rows with an orphaned foreign key (``failures``) per test. Null keys pass.

    Each extra keyword supplies another dimension snapshot and names its orphan count column.
    """
    test_dimensions = [MODEL_BY_PRIMARY_KEY[column] for _, column in _list_tests(suite)]
    snapshots = {"failures": tables, **also}

    def get_dimension_keys(snapshot: str, dimension: str) -> DataFrame:
        test_ids = [
            test_id for test_id, name in enumerate(test_dimensions) if name == dimension
        ]
        return snapshots[snapshot](dimension).selectExpr(
            f"explode(array({', '.join(map(str, test_ids))})) AS test",
            f"{_to_string_sql(PRIMARY_KEYS[dimension])} AS value",
            f"true AS {snapshot}",
        )

    # Union and group the dimension keys with the fact keys to avoid a join.
    dimension_keys = [
        get_dimension_keys(snapshot, dimension)
        for snapshot in snapshots
        for dimension in dict.fromkeys(test_dimensions)
    ]
    keys = (
        union_all([_unpivot_tested_columns(tables, suite), *dimension_keys])
        .withColumn("value", to_compact_bytes("value"))
        .groupBy("test", "value")
        .agg(
            F.sum("rows").alias("rows"),
            *(F.max(snapshot).alias(snapshot) for snapshot in snapshots),
        )
    )
    orphan_counts = {
        snapshot: F.sum(when(col(snapshot).isNull(), col("rows")))
        for snapshot in snapshots
    }
    dimension_by_key = create_map(
        *(lit(name) for pair in MODEL_BY_PRIMARY_KEY.items() for name in pair)
    )
    return _aggregate_test_results(
        suite, keys, checked_rows=F.sum("rows"), **orphan_counts
    ).select(
        *TEST_KEY_COLUMNS,
        dimension_by_key[col("column_name")].alias("dimension"),
        "checked_rows",
        *snapshots,
    )


TEST_KINDS = {
    "not_null": (not_null, NOT_NULL),
    "unique": (unique, UNIQUE),
    "accepted_values": (accepted_values, ACCEPTED_VALUES),
    "relationships": (relationships, FOREIGN_KEYS),
}
TESTED_MODELS = frozenset(model for _, suite in TEST_KINDS.values() for model in suite)


def run_tests_by_kind(
    tables: Tables, models: Collection[str] = TESTED_MODELS
) -> list[DataFrame]:
    """Run all tests on the given models and return one DataFrame of ``failures`` per test kind.

    The not-null results also include each model's row count as ``model_rows``.
    """
    result_dfs = []
    for kind, (test_fn, suite) in TEST_KINDS.items():
        if selected_tests := {
            model: tests for model, tests in suite.items() if model in models
        }:
            results = test_fn(tables, selected_tests).withColumn("test", lit(kind))
            extra_cols = ["checked_rows AS model_rows"] if test_fn is not_null else []
            result_dfs.append(
                results.selectExpr(
                    "model", "test", "column_name", "failures", *extra_cols
                )
            )
    return result_dfs


def _list_tests(suite: Suite) -> list[tuple[str, str]]:
    """List the (model, column) pair of each test. The list index serves as the test ID."""
    return [(model, column) for model, columns in suite.items() for column in columns]


def _to_string_sql(column_name: str) -> str:
    return (
        f"to_json(struct({column_name}))"
        if "," in column_name
        else f"string({column_name})"
    )


def _unpivot_tested_columns(tables: Tables, suite: Suite) -> DataFrame:
    """Unpivot the tested columns into rows of ``test`` ID and non-null ``value``.

    The ``rows`` weight is 1 unless the model is pre-aggregated and already has that column.
    """
    tests = _list_tests(suite)

    def unpivot_model(model: str, columns: Iterable[str]) -> DataFrame:
        structs_sql = ", ".join(
            f"({tests.index((model, column))} AS test, {_to_string_sql(column)} AS value)"
            for column in columns
        )
        df = tables(model)
        weight = "rows" if "rows" in df.columns else "1L AS rows"
        return df.selectExpr(f"inline(array({structs_sql}))", weight)

    return union_all(unpivot_model(*entry) for entry in suite.items()).filter(
        "value IS NOT NULL"
    )


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("test", "value").agg(F.sum("rows").alias("rows"))


def _count_unaccepted_values(tables: Tables, suite: Lists) -> DataFrame:
    accepted_by_test = array(
        *(lit(list(suite[model][column])) for model, column in _list_tests(suite))
    )
    is_accepted = array_contains(get(accepted_by_test, "test"), col("value"))
    return _value_counts(_unpivot_tested_columns(tables, suite)).filter(~is_accepted)


def _numbered_tests(spark: SparkSession, suite: Suite) -> DataFrame:
    tests = [(test_id, *test) for test_id, test in enumerate(_list_tests(suite))]
    return create_literal_df(spark, tests, "test INT, model STRING, column_name STRING")


def _aggregate_test_results(
    suite: Suite, values: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per test in the suite. Counts default to 0 for tests with no values."""
    tests = _numbered_tests(values.sparkSession, suite)
    totals = values.groupBy("test").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    counts = {name: or_zero(name) for name, dtype in totals.dtypes if dtype == "bigint"}
    return lookup_join(tests, totals, ["test"]).withColumns(counts).drop("test")
