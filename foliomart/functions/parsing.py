"""String parsers that return null for invalid input instead of raising an error.

Each function maps a SQL expression to a SQL expression, so that catalog views and DataFrames
share one definition. Spark's casts are too permissive (``NaN``, ``1d``, non-ASCII digits, a
bare year as a date), so input is validated with a regex before casting.
"""

_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^ *+{_DECIMAL_PATTERN} *+\z"
_NUMBER_PATTERN = rf"^ *+{_DECIMAL_PATTERN}(?:[eE][+-]?+\d++)?+ *+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?+"
_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}[T ]{_TIME_PATTERN})(?:[+-]\d\d:\d\d|Z)?+\z"

# Valid range in epoch seconds, from the start of year 1 to the last second of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Accepted boolean literals, in lowercase.
_TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def to_decimal(text: str, scale: int) -> str:
    """Parse a number as ``DECIMAL(38, scale)``, rounding half away from zero; null on overflow."""
    decimal_type = f"DECIMAL(38, {scale})"
    # Check the magnitude as a double first: a decimal cast would fully expand an extreme exponent.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN try_cast({text} AS {decimal_type})
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN CASE
            WHEN {magnitude} < 1e-40 THEN CAST(0 AS {decimal_type})
            WHEN {magnitude} < 1e40 THEN try_cast({text} AS {decimal_type})
        END
    END"""


def to_amount(text: str) -> str:
    """Parse a ledger quantity, price or fee to four decimal places."""
    return to_decimal(text, 4)


def to_integer(text: str) -> str:
    """Parse a number as a 64-bit integer, rounding half away from zero; null on overflow."""
    return f"try_cast({to_decimal(text, 0)} AS BIGINT)"


def to_double(text: str) -> str:
    """Parse a finite number as a double."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"""CASE
        WHEN octet_length({text}) < 300 AND {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {value}
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('Infinity') THEN {value}
    END"""


def to_boolean(text: str) -> str:
    """Parse common boolean literals, ignoring case."""
    return rf"""CASE
        WHEN {text} RLIKE r'(?i)^({"|".join(_TRUE_VALUES)})\z' THEN true
        WHEN {text} RLIKE r'(?i)^({"|".join(_FALSE_VALUES)})\z' THEN false
    END"""


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def wall_clock(text: str) -> str:
    """Strip an ISO timestamp's offset without applying it; return an empty string for other text.

    Use ``try_cast`` to convert the result to a timestamp or date; invalid dates become null.
    """
    return f"regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', 1)"


def from_epoch(seconds: str) -> str:
    """Convert integer epoch seconds to a UTC timestamp, regardless of the session time zone."""
    min_seconds, max_seconds = _EPOCH_RANGE
    return f"""CASE WHEN {seconds} BETWEEN {min_seconds} AND {max_seconds}
        THEN timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')
    END"""
