"""Data quality audits of the loaded data and the valuations derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    timestamp_add,
    when,
)

from foliomart.domain import BUY, LEDGER_INTERVAL_MINUTES, QUOTE_CURRENCY, SELL
from foliomart.functions.arithmetic import amount_sum, or_zero, relative_change
from foliomart.functions.times import batch_start, ledger_interval_start, interval_start
from foliomart.models import facts, staging
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import all_not_null, keep
from foliomart.operators.scratch import materialize

_INTERVALS_PER_DAY = 24 * 60 // LEDGER_INTERVAL_MINUTES


def reconcile_batches(
    raw_ledger: DataFrame, rates: DataFrame, clients: DataFrame
) -> DataFrame:
    """Reconcile each raw batch with the holdings fact, reporting row counts and control totals."""
    ledger = staging.ledger(
        raw_ledger, passed_on=("batch_id", "file_name", "_loaded_at")
    )
    holdings = facts.with_holding_keys(
        facts.with_trade_value_sar(ledger, rates), clients
    )
    has_amounts = all_not_null("quantity", "price")
    has_date = all_not_null("transaction_date")
    return holdings.groupBy("batch_id").agg(
        count("*").alias("raw_rows"),
        count_distinct("file_name", "_loaded_at").alias("loads"),
        count_distinct("transaction_id").alias("distinct_ids"),
        count_if(~has_amounts).alias("bad_amount_rows"),
        count_if(has_amounts & ~has_date).alias("undated_rows"),
        count_if(has_amounts & has_date & ~all_not_null("exchange_rate")).alias(
            "no_rate_rows"
        ),
        count("value_sar").alias("valued_rows"),
        count_if(~all_not_null("client_key")).alias("unknown_client_rows"),
        amount_sum("quantity").alias("total_quantity"),
        F.sum("value_sar").alias("value_sar"),
    )


def valuation_coverage(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Report stale or missing valuation rates and prices per currency and trade date."""
    date_col = "transaction_date"
    trade_counts = (
        keep(trades, all_not_null(date_col))
        .groupBy("currency_code", date_col, "fx_rate_date", "ticker")
        .agg(count("*").alias("transactions"))
    )
    is_priced = all_not_null("price_sar")
    return (
        facts.with_market_price(trade_counts, quotes)
        .groupBy("currency_code", date_col)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max(datediff(date_col, "fx_rate_date")).alias("rate_age_days"),
            or_zero(F.sum(when(~is_priced, col("transactions")))).alias("unpriced"),
            F.max(when(is_priced, datediff(date_col, "price_date"))).alias(
                "max_price_age_days"
            ),
        )
    )


def find_feed_gaps(
    rates: DataFrame, quotes: DataFrame, max_gap_days: int = 3
) -> DataFrame:
    """Find gaps longer than ``max_gap_days`` in each rate or price series.

    The gap at the end of a series is measured against the latest date across all series.
    """
    fx_days = rates.select(lit("fx"), "currency_code", "rate_date")
    price_days = quotes.filter(all_not_null("price")).select(
        lit("price"), "ticker", "full_date"
    )
    series_window = Window.partitionBy("kind", "symbol").orderBy("last_date")
    # A date quoted by two sources gives a zero-day gap, which the threshold filters out.
    candidates = materialize(
        fx_days.union(price_days)
        .toDF("kind", "symbol", "last_date")
        .withColumn("next_date", lead("last_date").over(series_window))
        .filter(
            ~all_not_null("next_date")
            | (datediff("next_date", "last_date") > max_gap_days)
        )
    )
    latest_date = candidates.agg(F.max("last_date")).scalar()
    gap = datediff(coalesce("next_date", latest_date), "last_date")
    return candidates.withColumn("gap_days", gap).filter(col("gap_days") > max_gap_days)


def audit_batch_timeliness(raw_ledger: DataFrame) -> DataFrame:
    """Classify each ledger interval in the loaded range as on time, late or missing.

    An interval is late if its first load occurred after the following interval ended.
    """
    start = col("interval_start")
    batches = (
        raw_ledger.groupBy("batch_id", "file_name")
        .agg(
            count_distinct("_loaded_at").alias("loads"),
            count("*").alias("rows"),
            F.min("_loaded_at").alias("first_loaded_at"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("raw_rows"),
            count("*").alias("files"),
            F.sum(col("loads") - 1).alias("reloads"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .withColumn("interval_start", batch_start())
    )
    loaded = materialize(keep(batches, start == interval_start(start)).drop("batch_id"))
    deadline = timestamp_add("MINUTE", lit(2 * LEDGER_INTERVAL_MINUTES), start)
    status = (
        when(~all_not_null("first_loaded_at"), "missing")
        .when(col("first_loaded_at") > deadline, "late")
        .otherwise("on_time")
    )
    schedule = _generate_expected_intervals(loaded)
    return (
        schedule.join(loaded, "interval_start", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _generate_expected_intervals(loaded: DataFrame) -> DataFrame:
    first, last = col("first"), col("last")
    return (
        loaded.agg(
            F.min("interval_start").alias("first"),
            F.max("interval_start").alias("last"),
        )
        .withColumn("day", explode(sequence(first.cast("date"), last.cast("date"))))
        .repartition("day")
        .withColumn("number", explode(sequence(lit(0), lit(_INTERVALS_PER_DAY - 1))))
        .withColumn("interval_start", ledger_interval_start(col("day"), col("number")))
        .filter(col("interval_start").between(first, last))
        .select("interval_start")
    )


def find_price_revisions(bars: DataFrame) -> DataFrame:
    """Return the first and final close of each ticker-day whose close changed between pulls."""
    version = struct("loaded_at", "file_name", "close_price")
    closes = (
        keep(bars, all_not_null("trade_date"))
        .groupBy(*staging.BAR_KEY, "close_price")
        .agg(F.min(version).alias("first"), F.max(version).alias("final"))
    )
    first, final = col("first"), col("final")
    return (
        closes.groupBy(*staging.BAR_KEY)
        .agg(
            count("*").alias("versions"),
            F.min(first).alias("first"),
            F.max(final).alias("final"),
        )
        .filter("versions > 1")
        .select(
            *staging.BAR_KEY,
            "versions",
            first.close_price.alias("first_close"),
            first.loaded_at.alias("first_loaded_at"),
            final.close_price.alias("final_close"),
            final.loaded_at.alias("final_loaded_at"),
            relative_change(final.close_price, first.close_price).alias(
                "relative_change"
            ),
        )
    )


def off_market_trades(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Find USD trades outside the daily price range, with the relative deviation from the bound."""
    low = col("low_price")
    high = col("high_price")
    price = col("price").cast("double")
    price_ranges = bars.filter((low > 0) & (high >= low)).select(
        "ticker", col("trade_date").alias("transaction_date"), low, high
    )
    usd_trades = ledger.filter(
        (col("currency_code") == QUOTE_CURRENCY)
        & col("transaction_type").isin(BUY, SELL)
    ).select("transaction_id", "client_id", "ticker", "transaction_date", "price")
    crossed_bound = when(price < low, low).when(price > high, high)
    joined = lookup_join(usd_trades, price_ranges, ["ticker", "transaction_date"])
    return keep(joined, crossed_bound.isNotNull()).withColumn(
        "deviation", relative_change(price, crossed_bound)
    )
