"""CSV dialect and line parsing for ledger files delivered by the trading desks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, from_csv, when

from foliomart.sources.schemas import LEDGER_CSV_SCHEMA, LEDGER_CSV_FIELDS

CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LEDGER_CSV_FIELDS) - 1}}}\z"
)


def is_data_line() -> Column:
    """Return true for every line except the header."""
    return col("line_no") > 1


def is_well_formed(line: Column) -> Column:
    """Check whether a line has the expected field count and no unterminated quoted fields.

    Spark's CSV parser silently accepts unterminated quotes, so a separate check is needed.
    """
    return line.rlike(_LINE_PATTERN)


def split_line(line: Column) -> Column:
    """Parse a line into a struct of unquoted fields. Empty fields and malformed lines become null."""
    return when(is_well_formed(line), from_csv(line, LEDGER_CSV_SCHEMA, CSV_DIALECT))
