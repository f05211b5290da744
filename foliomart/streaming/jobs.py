"""Streaming jobs that reuse the transformations of the batch models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from foliomart.domain import BUY, SELL
from foliomart.functions.arithmetic import amount_sum, or_zero
from foliomart.functions.ledger_lines import is_well_formed
from foliomart.functions.times import interval_start
from foliomart.ingest.ledger import parse_ledger_lines
from foliomart.models import facts, staging
from foliomart.operators.rows import all_not_null, keep, latest
from foliomart.operators.scratch import materialize, materialize_sized
from foliomart.sources.schemas import FILE_VERSION_KEYS
from foliomart.sources.tables import AccumulatingTable, Partitioning
from foliomart.streaming.sinks import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)

_POSITION_DAY_KEYS = ("client_id", "transaction_date", "ticker")
_POSITIONS_SCHEMA = """
    client_id STRING, transaction_date DATE, ticker STRING, transactions BIGINT,
    total_quantity DECIMAL(38,4), net_quantity DECIMAL(38,4), total_investment DOUBLE,
    total_fees DECIMAL(38,4)"""
_BARS_SCHEMA = """
    ticker STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE,
    close_price DOUBLE, volume BIGINT, file_name STRING, loaded_at TIMESTAMP_NTZ"""
_DISTINCT_TRADES_SCHEMA = """
    transaction_id STRING, transaction_type STRING, ticker STRING, currency_code STRING,
    quantity DECIMAL(38,4), price DECIMAL(38,4), transaction_ts TIMESTAMP_NTZ,
    interval_start TIMESTAMP_NTZ"""
_INTERVALS_SCHEMA = """
    interval_start TIMESTAMP_NTZ, ticker STRING, currency_code STRING, trades BIGINT,
    buy_quantity DECIMAL(38,4), sell_quantity DECIMAL(38,4), units DOUBLE, turnover DOUBLE"""


def ingest_ledger_lines(lines_df: DataFrame, target: str) -> StreamJob:
    """Parse CSV lines into typed rows, keeping malformed ones as is in a ``quarantined`` partition.

    Valid and malformed lines share one table, so a single commit covers every line of a batch.
    """
    line_keys = (*FILE_VERSION_KEYS, "line_no")
    typed_df = staging.ledger(
        parse_ledger_lines(lines_df), passed_on=("batch_id", *line_keys, "csv_line")
    )
    value_columns = [name for name in typed_df.columns if name not in line_keys]
    output_df = (
        typed_df.select(*line_keys, *value_columns)
        .withColumn("quarantined", ~is_well_formed(col("csv_line")))
        .withColumn("csv_line", when(col("quarantined"), col("csv_line")))
    )
    return create_append_job(output_df, target, partition_by=["quarantined"])


def enrich_holdings(
    raw_ledger_df: DataFrame, rates_df: DataFrame, clients: DataFrame, target: str
) -> StreamJob:
    """Append incoming ledger rows to a holdings fact table, at each trade date's FX rate."""
    trades_df = facts.with_trade_value_sar(staging.ledger(raw_ledger_df), rates_df)
    holdings_df = facts.published(
        facts.with_holding_keys(trades_df, clients), facts.HOLDINGS_SCHEMA
    )
    return create_append_job(holdings_df, target)


def aggregate_daily_positions(
    raw_ledger_df: DataFrame, rates_df: DataFrame, target: str
) -> StreamJob:
    """Append each batch's partial aggregates per client, day and ticker, to be summed on read."""

    def sum_positions(rows: DataFrame) -> DataFrame:
        measures = (name for name in rows.columns if name not in _POSITION_DAY_KEYS)
        return rows.groupBy(*_POSITION_DAY_KEYS).agg(
            *(amount_sum(name).alias(name) for name in measures)
        )

    table = _create_accumulating_table(
        raw_ledger_df,
        f"{target}/table",
        _POSITIONS_SCHEMA,
        "transaction_date",
        sum_positions,
    )

    def process_batch(step_id: str, batch_df: DataFrame) -> None:
        measures_df = facts.with_trade_value_sar(
            staging.ledger(batch_df), rates_df
        ).select(
            *_POSITION_DAY_KEYS,
            lit(1).alias("transactions"),
            col("quantity").alias("total_quantity"),
            col("signed_quantity").alias("net_quantity"),
            col("value_sar").alias("total_investment"),
            col("fees").alias("total_fees"),
        )
        table.append(step_id, measures_df)

    return create_foreach_batch_job(raw_ledger_df, target, table.read, process_batch)


def upsert_equity_bars(responses_df: DataFrame, target: str) -> StreamJob:
    """Upsert bars from incoming documents, keeping the highest-ranked bar per key."""
    deduplicate = partial(latest, keys=staging.BAR_KEY, ranking=staging.BAR_RANKING)
    table = _create_accumulating_table(
        responses_df, f"{target}/table", _BARS_SCHEMA, "trade_date", deduplicate
    )

    def process_batch(step_id: str, batch_df: DataFrame) -> None:
        table.append(step_id, staging.flatten_equity_bars(batch_df))

    return create_foreach_batch_job(responses_df, target, table.read, process_batch)


def aggregate_interval_activity(raw_ledger_df: DataFrame, target: str) -> StreamJob:
    """Maintain trade counts, quantities and average prices per ledger interval and asset.

    A line can be resent at any time, so each batch is deduplicated against a table of seen trades.
    The aggregates are committed first, so a replayed batch identifies the same trades as new.
    """
    date_expr = "date(interval_start)"
    seen_table = _create_accumulating_table(
        raw_ledger_df,
        f"{target}/trades",
        _DISTINCT_TRADES_SCHEMA,
        date_expr,
        lambda rows: rows,
    )
    totals_table = _create_accumulating_table(
        raw_ledger_df,
        f"{target}/table",
        _INTERVALS_SCHEMA,
        date_expr,
        _sum_interval_totals,
    )
    quantity = col("quantity")
    is_buy = col("transaction_type") == BUY
    is_valid = (
        col("transaction_type").isin(BUY, SELL)
        & (quantity > 0)
        & (col("price") > 0)
        & all_not_null("transaction_id", "ticker", "currency_code", "transaction_ts")
    )
    measures = {
        "trades": lit(1),
        "buy_quantity": or_zero(when(is_buy, quantity)),
        "sell_quantity": or_zero(when(~is_buy, quantity)),
        "units": quantity.cast("double"),
        "turnover": quantity.cast("double") * col("price").cast("double"),
    }

    def process_batch(step_id: str, batch_df: DataFrame) -> None:
        trades_df = materialize(
            keep(staging.ledger(batch_df), is_valid)
            .withColumn("interval_start", interval_start(col("transaction_ts")))
            .select(seen_table.columns)
            .distinct()
        )
        if seen_table.layout():
            intervals_df = materialize_sized(
                trades_df.select("interval_start").distinct()
            )
            existing_df = seen_table.read(seen_table.partitions_of(intervals_df))
            existing_df = existing_df.join(intervals_df, "interval_start", "left_semi")
            trades_df = materialize(
                trades_df.join(existing_df, seen_table.columns, "left_anti")
            )
        totals_table.append(step_id, trades_df.withColumns(measures))
        seen_table.append(step_id, trades_df)

    def read_activity() -> DataFrame:
        activity_df = totals_table.read().withColumn(
            "average_price", col("turnover") / col("units")
        )
        return activity_df.drop("turnover", "units")

    return create_foreach_batch_job(raw_ledger_df, target, read_activity, process_batch)


def _sum_interval_totals(rows: DataFrame) -> DataFrame:
    measures = ("trades", "buy_quantity", "sell_quantity", "units", "turnover")
    return rows.groupBy("interval_start", "ticker", "currency_code").agg(
        *(amount_sum(name).alias(name) for name in measures)
    )


def _create_accumulating_table(
    stream_df: DataFrame,
    path: str,
    schema: str,
    date_expr: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> AccumulatingTable:
    return AccumulatingTable(
        stream_df.sparkSession, path, schema, Partitioning.by_week(date_expr), reduce_fn
    )
