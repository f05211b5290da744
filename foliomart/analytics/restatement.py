"""Restatement of monthly statements affected by late-arriving data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct

from foliomart.analytics import prices, valuation
from foliomart.functions.arithmetic import or_zero
from foliomart.functions.times import date_literal
from foliomart.models.catalog import Models
from foliomart.operators.joins import lookup_join
from foliomart.operators.scratch import materialize
from foliomart.sources.raw import Tables, filter_tables_by_load_time
from foliomart.sources.schemas import LEDGER
from foliomart.sources.tables import PartitionedTable, Partitioning

_KEY = ["client_id", "month"]
_TOLERANCE_SAR = 0.01


def restate_statements(
    spark: SparkSession, raw_tables: Tables, issued_at: datetime, output: str
) -> DataFrame:
    """Compare statements for months that had ended by ``issued_at`` against current data.

    The closing value is reported as issued, *rebooked* (late trades with the original quotes) and
    *restated* (late trades with current quotes). ``<output>/issued`` is written only once;
    ``<output>/reissued`` is overwritten with restatements that are new or differ by more than 0.01.
    """
    tables_at_issue = filter_tables_by_load_time(raw_tables, None, issued_at)
    issued_models = (
        Models(spark, tables_at_issue).pin("equity_closes", "sar_rates").pin("quotes")
    )
    rebooked_models = Models(
        spark,
        lambda name: raw_tables(name) if name == LEDGER else tables_at_issue(name),
    )
    for name in ("equity_closes", "sar_rates", "quotes"):
        rebooked_models.substitute(name, issued_models.table(name))
    current_models = Models(spark, raw_tables).pin("equity_closes", "sar_rates")

    def build_statements(models: Models) -> DataFrame:
        closes = prices.closing_prices(models.quotes)
        statements = valuation.monthly_statements(
            models.trades, closes, models.valuation_date
        )
        return statements.filter(
            col("month") < date_literal(issued_at.date().replace(day=1))
        )

    issued_table, reissued_table = (
        PartitionedTable(
            spark, path, valuation.STATEMENTS_SCHEMA, Partitioning.by_date("month")
        )
        for path in (f"{output}/issued", f"{output}/reissued")
    )
    issued_table.append("issue", build_statements(issued_models))
    value_columns = [name for name in issued_table.columns if name not in _KEY]
    comparison = lookup_join(
        build_statements(current_models),
        issued_table.read().select(*_KEY, struct(*value_columns).alias("issued")),
        _KEY,
    )
    rebooked_values = build_statements(rebooked_models).selectExpr(
        *_KEY, "closing_value_sar AS rebooked_value_sar"
    )
    needs_reissue = col("issued").isNull() | greatest(*map(_has_changed, value_columns))
    comparison = materialize(
        lookup_join(comparison, rebooked_values, _KEY).withColumn(
            "reissue", needs_reissue
        )
    )
    reissued_table.overwrite(comparison.filter("reissue"))
    return comparison.select(
        *_KEY,
        col("issued.closing_value_sar").alias("issued_value_sar"),
        "rebooked_value_sar",
        col("closing_value_sar").alias("restated_value_sar"),
        (col("trades") - or_zero("issued.trades")).alias("late_trades"),
        "reissue",
    )


def _has_changed(figure: str) -> Column:
    new = col(figure)
    old = col(f"issued.{figure}")
    return coalesce(F.abs(new - old) > _TOLERANCE_SAR, ~new.eqNullSafe(old))
