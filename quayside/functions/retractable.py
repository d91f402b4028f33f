"""Sum aggregates that support retractions.

A single infinite or very large value permanently corrupts a plain running sum, even after a
correction retracts it. Storing the sum as several additive components tracks such values
separately from ordinary ones, so they leave no residual error once they are all retracted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DoubleType, LongType

from quayside.functions.columns import ColumnOrName, as_column
from quayside.functions.numbers import is_finite

SUM_COMPONENTS = {
    "fact_rows": LongType(),
    "ordinary_sum": DoubleType(),
    "outsized_rows": LongType(),
    "outsized_sum": DoubleType(),
    "plus_infinities": LongType(),
    "minus_infinities": LongType(),
}

# Above this magnitude, adding and then subtracting a double causes precision loss in the remaining sum.
_LARGE_VALUE_THRESHOLD = 1e10
_INFINITY = float("inf")


def to_sum_components(column: ColumnOrName) -> dict[str, Column]:
    """Return a value's contribution to each sum component."""
    value = as_column(column)
    is_ordinary = F.abs(value) < _LARGE_VALUE_THRESHOLD
    is_large = ~is_ordinary & is_finite(value)
    return {
        "fact_rows": lit(1),
        "ordinary_sum": when(is_ordinary, value).otherwise(0.0),
        "outsized_rows": is_large.cast("int"),
        "outsized_sum": when(is_large, value).otherwise(0.0),
        "plus_infinities": (value == _INFINITY).cast("int"),
        "minus_infinities": (value == -_INFINITY).cast("int"),
    }


def signed_component_sums(column: ColumnOrName, sign: Column | int = 1) -> list[Column]:
    """Return per-component aggregates that add values where `sign` is 1 and retract them where it is -1."""
    return [
        F.sum(component * sign).alias(name)
        for name, component in to_sum_components(column).items()
    ]


def merge_sum_components() -> list[Column]:
    """Return aggregates that merge rows of precomputed sum components."""
    return [F.sum(name).alias(name) for name in SUM_COMPONENTS]


def total_from_components() -> Column:
    """Compute the total, net of retractions, from a row's sum components."""

    def amount_if_present(count_col: str, amount: Column | float) -> Column:
        return when(col(count_col) > 0, amount).otherwise(0.0)

    return (
        col("ordinary_sum")
        + amount_if_present("outsized_rows", col("outsized_sum"))
        + amount_if_present("plus_infinities", _INFINITY)
        + amount_if_present("minus_infinities", -_INFINITY)
    )
