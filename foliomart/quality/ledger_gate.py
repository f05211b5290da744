"""Pre-load validation of ledger files.

The functions take landed lines: ``file_name``, ``modified_at``, ``line_no``, ``expected_rows`` and
``csv_line``. Each version of a file is validated independently.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    min_by,
    sign,
    try_add,
    try_multiply,
    when,
)

from foliomart.domain import BUY, LEDGER_BATCH_ROWS, PORTFOLIOS, SELL
from foliomart.functions import parsing
from foliomart.functions.ledger_lines import is_data_line, is_well_formed, split_line
from foliomart.operators.joins import lookup_join
from foliomart.operators.parallelism import spread
from foliomart.operators.rows import all_not_null, keep
from foliomart.sources.schemas import FILE_VERSION_KEYS, LEDGER_CSV_FIELDS

MALFORMED = "malformed"
ROW_COUNT = "row_count"

_AMOUNT_COLUMNS = ("quantity", "price", "fee_amount")
_HALF_CENT = Decimal("0.005")


def _is_total_valid() -> Column:
    """Check that ``total`` equals the line's net cash amount, rounded half away from zero to cents.

    The product of two amounts exceeds Spark's decimal precision, so the integer and fractional
    parts are multiplied separately, and the total is subtracted before the smallest term is added.
    """
    quantity = col("quantity")
    price = col("price")
    total = col("total")
    signed_qty = when(col("fields.transaction_type") == BUY, quantity).otherwise(
        0 - quantity
    )
    qty_frac, price_frac = (
        (factor % 1).cast("decimal(4,4)") for factor in (signed_qty, price)
    )
    qty_int, price_int = (
        (factor - factor % 1).cast("decimal(34,0)") for factor in (signed_qty, price)
    )
    terms = (col("fee_amount"), qty_frac * price_int, 0 - total)
    partial_diff = reduce(try_add, terms, try_multiply(qty_int, price))
    diff = partial_diff.try_cast("decimal(6,4)") + qty_frac * price_frac
    is_within_tolerance = (F.abs(diff) < _HALF_CENT) | (
        diff * sign(total).cast("int") == -_HALF_CENT
    )
    return is_within_tolerance & (total % (2 * _HALF_CENT) == 0)


def _first_failure_reason() -> Column:
    """Return the reason code of the first validation rule that a line fails."""
    fields = col("fields")
    rules = {
        MALFORMED: fields.isNotNull(),
        "missing_field": all_not_null(
            *(f"fields.{name}" for name in LEDGER_CSV_FIELDS)
        ),
        "unknown_client": col("is_client"),
        "name_mismatch": col("is_clients_name"),
        "unknown_portfolio": fields.portfolio_id.isin(*PORTFOLIOS),
        "unknown_ticker": all_not_null("listed_currency"),
        "currency_mismatch": fields.currency == col("listed_currency"),
        "unknown_type": fields.transaction_type.isin(BUY, SELL),
        "bad_amount": all_not_null(*_AMOUNT_COLUMNS) & (least(*_AMOUNT_COLUMNS) > 0),
        "total_mismatch": _is_total_valid(),
    }
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def validate_lines(
    lines: DataFrame, clients: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add a failure ``reason`` column, which is null for valid lines and headers."""
    client_ids = (
        clients.select("client_id").distinct().withColumn("is_client", lit(True))
    )
    client_names = clients.distinct().withColumn("is_clients_name", lit(True))
    listings = instruments.select("ticker", col("currency").alias("listed_currency"))
    amount_exprs = [
        f"{parsing.to_amount(f'fields.{name}')} AS {name}"
        for name in (*_AMOUNT_COLUMNS, "total")
    ]
    parsed = (
        spread(lines)
        .withColumn("fields", split_line(col("csv_line")))
        .selectExpr(
            "*",
            "fields.client_id",
            "fields.client_name",
            "fields.ticker",
            *amount_exprs,
        )
    )
    parsed = lookup_join(parsed, client_ids, ["client_id"])
    parsed = lookup_join(parsed, client_names, ["client_id", "client_name"])
    parsed = lookup_join(parsed, listings, ["ticker"])
    return parsed.select(
        *lines.columns, when(is_data_line(), _first_failure_reason()).alias("reason")
    )


def find_failing_lines(
    lines: DataFrame, clients: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return the file version, line number and failure reason of each invalid line."""
    invalid_lines = keep(
        validate_lines(lines, clients, instruments), all_not_null("reason")
    )
    return invalid_lines.select(*FILE_VERSION_KEYS, "line_no", "reason")


def check_files(
    lines: DataFrame, clients: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Check that each file version has the expected row count and no invalid lines.

    The expected count defaults to ``LEDGER_BATCH_ROWS`` if the file does not declare one.
    """
    validated = validate_lines(lines, clients, instruments)
    return _summarize_file_validation(
        validated.fillna({"expected_rows": LEDGER_BATCH_ROWS})
    )


def check_syntax(lines: DataFrame) -> DataFrame:
    """Return per-file results like :func:`check_files`, checking only that every line parses."""
    is_malformed = is_data_line() & ~is_well_formed(col("csv_line"))
    return _summarize_file_validation(
        lines.withColumns(
            {
                "reason": when(is_malformed, MALFORMED),
                "expected_rows": lit(None).cast("long"),
            }
        )
    )


def _summarize_file_validation(validated_lines: DataFrame) -> DataFrame:
    by_reason = validated_lines.groupBy(*FILE_VERSION_KEYS, "reason").agg(
        count_if(is_data_line()).alias("lines"),
        F.max("expected_rows").alias("expected_rows"),
        F.min(when(all_not_null("reason"), col("line_no"))).alias("bad_line"),
    )
    files = by_reason.groupBy(*FILE_VERSION_KEYS).agg(
        F.sum("lines").alias("data_rows"),
        F.max("expected_rows").alias("expected_rows"),
        F.sum(when(all_not_null("reason"), col("lines")).otherwise(0)).alias(
            "bad_rows"
        ),
        F.min("bad_line").alias("first_bad_line"),
        min_by("reason", "bad_line").alias("reason"),
    )
    has_count_mismatch = col("data_rows") != col("expected_rows")
    reason = when(has_count_mismatch, ROW_COUNT).otherwise(col("reason"))
    return files.withColumns({"reason": reason, "passed": reason.isNull()})
