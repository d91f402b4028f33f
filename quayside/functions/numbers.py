"""Expressions for parsing, rounding and dividing measures. Invalid values never raise, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, nanvl, try_divide, when
from pyspark.sql.types import DecimalType

from quayside.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts Java literals such as `5d`, `2f` and `0x1p3`, which are not valid measures.
_JAVA_LITERAL = "[0-9.][dDfFxX]"


def lenient_double(column: ColumnOrName) -> Column:
    """Parse text as a double, allowing a sign, exponent and padding. Values like `1,234.5` or `n/a` return null."""
    text = as_column(column).cast("string")
    return when(~text.rlike(_JAVA_LITERAL), text.try_cast("double"))


def lenient_int(column: ColumnOrName) -> Column:
    """Parse text as an int, truncating toward zero. Malformed text, NaN and overflow return null."""
    return lenient_double(column).try_cast("int")


def round_measure(column: ColumnOrName, scale: int = 2) -> Column:
    """Round a measure half-up, keeping it a double."""
    return F.round(as_column(column), scale)


def rounded_sum(column: ColumnOrName) -> Column:
    """Sum a column and round only the total, following the convention used by all marts."""
    return round_measure(F.sum(column))


def rounded_sum_where(condition: Column, column: ColumnOrName) -> Column:
    """Return the rounded sum of the rows matching `condition`, or 0 if none match."""
    return rounded_sum(when(condition, as_column(column)).otherwise(0.0))


def to_decimal(column: ColumnOrName, precision: int = 15, scale: int = 2) -> Column:
    """Cast a measure to a decimal for reporting, returning null on overflow."""
    return as_column(column).try_cast(DecimalType(precision, scale))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(column), lit(None).cast("double"))


def is_finite(column: ColumnOrName) -> Column:
    """Return true if the value is neither infinite nor NaN."""
    return F.abs(as_column(column)) < float("inf")


def is_positive(column: ColumnOrName) -> Column:
    """Return true if the value is positive. Spark sorts NaN above every number, so `> 0` alone would accept it."""
    return (as_column(column) > 0) & ~isnan(column)


def share_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide `numerator` by `denominator`, returning null unless the denominator is positive."""
    return when(is_positive(denominator), try_divide(numerator, denominator))
