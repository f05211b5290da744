"""Arithmetic expressions that follow the reports' null-handling rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_sum

# Report colours for negative and non-negative values.
LOSS_COLOR = "#A4262C"
GAIN_COLOR = "#2b6136"


def amount_sum(amount: Column | str) -> Column:
    """Sum ledger amounts exactly. As with a single amount, overflow returns null."""
    return try_sum(amount)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def net(left: str, right: str) -> Column:
    """Return ``left - right``, treating a null operand as 0; null if both are null."""
    return expr(f"coalesce({left} - {right}, {left}, 0 - {right})")


def relative_change(new: Column, old: Column) -> Column:
    """Return the change as a fraction of ``old``; null if ``old`` is 0 or either input is null."""
    return try_divide(new - old, old)


def rates_differ(old: Column, new: Column) -> Column:
    """Check whether two exchange rates differ beyond floating-point tolerance; false for nulls."""
    return coalesce(F.abs(new - old) > F.abs(old) * 1e-9, lit(False))


def round_half_up(value: str, scale: int) -> Column:
    """Round a SQL double half away from zero, avoiding the string conversion in ``F.round``."""
    scaled = f"({value}) * 1e{scale}"
    rounded = f"bigint({scaled} + sign({value}) / 2) / 1e{scale}"
    return expr(f"if(abs({scaled}) < {2**52}, {rounded}, {value})")


def sign_color(column: str) -> Column:
    """Return the report colour for the column's sign, or null for a null value."""
    return expr(
        f"CASE WHEN {column} < 0 THEN '{LOSS_COLOR}' WHEN {column} >= 0 THEN '{GAIN_COLOR}' END"
    )


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values. This aggregate is exact, unlike variance."""
    return F.min(column) < F.max(column)
