"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from quayside.operators.running import running_sums


def ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct `value` of `column`.

    `copies` is the value's frequency, `reached` the inclusive cumulative count,
    `reached_total` the group's row count and `mean` its average. Nulls are excluded.
    """
    grouped = df.filter(col(column).isNotNull()).groupBy(
        *keys, col(column).alias("value")
    )
    measures = {"reached": col("copies"), "sum": col("copies") * col("value")}
    ranked = running_sums(
        grouped.agg(count("*").alias("copies")), keys, ["value"], measures
    )
    return ranked.withColumn("mean", col("sum_total") / col("reached_total")).drop(
        "sum", "sum_total"
    )


def percentile_of_ranked(fraction: float) -> Column:
    """Return an aggregate over `ranked_values` that interpolates the value at position `fraction` * (n - 1)."""

    def value_at(index: Column) -> Column:
        contains_index = (col("reached") - col("copies") <= index) & (
            index < col("reached")
        )
        return F.max(when(contains_index, col("value")))

    position = (col("reached_total") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of `column` grouped by `keys`, with one output column per entry in `fractions`."""
    percentiles = [
        percentile_of_ranked(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return ranked_values(df, keys, column).groupBy(*keys).agg(*percentiles)
