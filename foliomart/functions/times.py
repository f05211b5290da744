"""UTC date and timestamp helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    unix_micros,
    when,
)

from foliomart.domain import LEDGER_INTERVAL_MINUTES

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to microseconds since the Unix epoch."""
    return (timestamp - EPOCH) // MICROSECOND


def time_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Return a DATE literal, or a typed null if ``day`` is None."""
    return lit(day and day.isoformat()).cast("date")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), time_literal(EPOCH))


def in_time_range(
    timestamp: Column | str, since: datetime | None, before: datetime | None
) -> Column:
    """Return the predicate ``since <= timestamp < before``, treating None as unbounded."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    condition = lit(True)
    if since is not None:
        condition &= timestamp >= time_literal(since)
    if before is not None:
        condition &= timestamp < time_literal(before)
    return condition


def ledger_interval_start(day: Column, index: Column) -> Column:
    """Return the start of the ledger interval at the zero-based ``index`` within ``day``."""
    return timestamp_add(
        "MINUTE", index * LEDGER_INTERVAL_MINUTES, day.cast("timestamp_ntz")
    )


def interval_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its ledger interval."""
    minutes = hour(timestamp) * 60 + minute(timestamp)
    return ledger_interval_start(
        timestamp.cast("date"), floor(minutes / LEDGER_INTERVAL_MINUTES)
    )


def batch_start() -> Column:
    """Parse the ``batch_id`` column as a yyyyMMddTHHmmss timestamp, returning null if invalid."""
    has_valid_format = col("batch_id").rlike(
        r"^(?!0000)\d{8}T(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\z"
    )
    fields = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
    parts = ", ".join(
        f"int(substr(batch_id, {start}, {length}))" for start, length in fields
    )
    return when(has_valid_format, expr(f"try_make_timestamp_ntz({parts})"))
