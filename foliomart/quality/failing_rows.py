"""Row-level details of data test failures."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from foliomart.models.facts import CLIENT_DAY_KEYS
from foliomart.models.lineage import FOREIGN_KEYS, MODEL_BY_PRIMARY_KEY
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import filter_by_keys, sieve
from foliomart.operators.scratch import materialize_sized
from foliomart.quality.data_tests import ACCEPTED_VALUES, NOT_NULL, UNIQUE
from foliomart.sources.raw import Tables

FAILURE_COLUMNS = ("test", "column_name", "row_key", "bad_value")


def failing_rows(tables: Tables, model: str) -> DataFrame:
    """Return each row of a model once per test it fails, with ``FAILURE_COLUMNS`` added.

    Failing keys are found first from the key columns alone to avoid shuffling valid rows.
    """
    df, checks = tables(model), []
    (key,) = UNIQUE[model]
    key_cols = key.split(",")
    keyed_rows = df if len(key_cols) > 1 else df.filter(col(key).isNotNull())
    duplicate_keys = materialize_sized(
        keyed_rows.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    flagged = df
    duplicates = filter_by_keys(
        sieve(keyed_rows, duplicate_keys, key_cols), duplicate_keys, key_cols
    )
    checks += (("not_null", name, col(name).isNull()) for name in NOT_NULL[model])
    for name, accepted in ACCEPTED_VALUES.get(model, {}).items():
        checks.append(("accepted_values", name, ~col(name).isin(*accepted)))
    for name in FOREIGN_KEYS.get(model, ()):
        # Join only the orphan keys. There are usually few, which avoids shuffling the fact table.
        orphan_keys = (
            df.select(name)
            .distinct()
            .join(tables(MODEL_BY_PRIMARY_KEY[name]), name, "left_anti")
        )
        orphan_keys = materialize_sized(orphan_keys)
        flagged = lookup_join(
            flagged, orphan_keys.withColumn(f"lacks_{name}", lit(True)), [name]
        )
        checks.append(("relationships", name, col(f"lacks_{name}")))

    row_key = _concat_as_string(
        CLIENT_DAY_KEYS if model == "fact_daily_portfolio_summary" else key_cols
    )

    def build_failure(test: str, name: str, is_failure: Column) -> Column:
        value = (
            lit(None).cast("string")
            if test == "not_null"
            else _concat_as_string(name.split(","))
        )
        fields = zip((lit(test), lit(name), row_key, value), FAILURE_COLUMNS)
        return when(
            is_failure, struct(*(field.alias(label) for field, label in fields))
        )

    failures = array_compact(array(*(build_failure(*check) for check in checks)))
    duplicates = duplicates.select(
        *df.columns, inline(array(build_failure("unique", key, lit(True))))
    )
    return flagged.select(*df.columns, inline(failures)).unionByName(duplicates)


def _concat_as_string(columns: Iterable[str]) -> Column:
    string_cols = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return concat_ws("|", *string_cols)
