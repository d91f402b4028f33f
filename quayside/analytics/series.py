"""Yearly time series by commodity and country.

Rows are summed per year before any window function runs, so a window holds at most one row per year.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from quayside.functions.numbers import round_measure
from quayside.operators.marts import TOTAL, commodity_totals


def series_window() -> WindowSpec:
    """Return a per-series window ordered by year. Years are cast to long so range bounds cannot overflow."""
    return Window.partitionBy("commodity", "country").orderBy(
        col("yearnum").cast("long")
    )


def fill_series_gaps(
    silver: DataFrame, first_year: int = 1900, last_year: int = 2100
) -> DataFrame:
    """Return linearly interpolated values for missing years within each series."""
    intervals = commodity_totals(silver, "country", "yearnum").select(
        "commodity",
        "country",
        col("yearnum").alias("previous_year"),
        lead("yearnum").over(series_window()).alias("next_year"),
        col(TOTAL).alias("start"),
        lead(TOTAL).over(series_window()).alias("end"),
    )
    prev_year = col("previous_year").cast("long")
    next_year = col("next_year").cast("long")
    first = greatest(prev_year + 1, lit(first_year))
    last = least(next_year - 1, lit(last_year))
    gaps = intervals.filter(next_year.isNotNull() & (first <= last)).withColumn(
        "year", explode(sequence(first, last))
    )
    filled = col("start") + (col("end") - col("start")) * (col("year") - prev_year) / (
        next_year - prev_year
    )
    return gaps.select(
        "commodity",
        "country",
        col("year").cast("int").alias("yearnum"),
        "previous_year",
        "next_year",
        filled.alias("filled_value"),
    )


def moving_series_totals(silver: DataFrame, years: int = 3) -> DataFrame:
    """Compute yearly totals with a moving average over the last `years` calendar years and a running total."""
    return commodity_totals(silver, "country", "yearnum").withColumns(
        {
            "moving_average": avg(TOTAL).over(
                series_window().rangeBetween(1 - years, 0)
            ),
            "running_total": round_measure(F.sum(TOTAL).over(series_window())),
        }
    )


def fit_series_trends(silver: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each series and return its slope, next-year projection and R-squared."""
    year = col("yearnum").cast("double")
    slope = regr_slope(TOTAL, year)
    return (
        commodity_totals(silver, "country", "yearnum")
        .groupBy("commodity", "country")
        .agg(
            count("*").alias("year_count"),
            slope.alias("slope"),
            (avg(TOTAL) + slope * (F.max(year) + 1 - avg(year))).alias("next_value"),
            when(F.min(TOTAL) != F.max(TOTAL), regr_r2(TOTAL, year)).alias("r_squared"),
        )
        .filter(col("year_count") >= min_years)
    )
