"""Detect outliers within a series, such as values with a misplaced decimal point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, try_divide

from quayside.functions.numbers import is_finite
from quayside.operators.joins import ROWS_PER_TASK, spread_join
from quayside.operators.quantiles import exact_percentiles
from quayside.runtime.scratch import materialise, materialise_with_metric

SERIES_KEYS = ["commodity", "country"]

# Scales the median absolute deviation (MAD) to a standard deviation (Iglewicz and Hoaglin, 1993).
_MODIFIED_Z_SCALE = 0.6745


def _absolute_deviation() -> Column:
    return F.abs(col("foodvalue") - col("series_median"))


def _median_and_mad_by_window(series_df: DataFrame) -> DataFrame:
    """Add the row count, median and MAD in a single shuffle, for series that fit in one task."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    with_median = series_df.withColumns(
        {
            "series_rows": count("*").over(series_window),
            "series_median": median("foodvalue").over(series_window),
        }
    )
    return with_median.withColumn(
        "series_mad", median(_absolute_deviation()).over(series_window)
    )


def _median_and_mad_by_ranking(series_df: DataFrame) -> DataFrame:
    """Add the median and MAD using distributed ranking, for series too large for one task."""

    def add_median(df: DataFrame, column: str, output_column: str) -> DataFrame:
        return spread_join(
            df,
            materialise(
                exact_percentiles(df, SERIES_KEYS, column, {output_column: 0.5}),
                "medians",
            ),
            SERIES_KEYS,
        )

    with_deviation = add_median(series_df, "foodvalue", "series_median").withColumn(
        "deviation", _absolute_deviation()
    )
    return add_median(with_deviation, "deviation", "series_mad").drop("deviation")


def flag_value_outliers(
    silver: DataFrame,
    threshold: float = 3.5,
    min_rows: int = 5,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return rows whose absolute modified z-score within their commodity and country exceeds `threshold`.

    Medians are exact. A series with more than `rows_per_task` rows is ranked across tasks rather
    than in a single partition. Series with fewer than `min_rows` rows or a MAD of 0 are never flagged.
    """
    valid_df = silver.filter(
        col("commodity").isNotNull() & is_finite("foodvalue")
    ).select("record_id", *SERIES_KEYS, "yearnum", "foodvalue")
    series_sizes = valid_df.groupBy(*SERIES_KEYS).agg(count("*").alias("series_rows"))
    hot_keys, hot_key_count = materialise_with_metric(
        series_sizes.filter(col("series_rows") > rows_per_task), "large", count("*")
    )
    if hot_key_count:
        hot_key_stats = _median_and_mad_by_ranking(
            materialise(spread_join(valid_df, hot_keys, SERIES_KEYS), "large-rows")
        )
        with_stats = _median_and_mad_by_window(
            spread_join(valid_df, hot_keys, SERIES_KEYS, "left_anti")
        ).unionByName(hot_key_stats)
    else:
        with_stats = _median_and_mad_by_window(valid_df)
    score = try_divide(
        _MODIFIED_Z_SCALE * (col("foodvalue") - col("series_median")), col("series_mad")
    )
    return with_stats.filter(
        (col("series_rows") >= min_rows) & (F.abs(score) > threshold)
    ).select(*valid_df.columns, "series_median", "series_mad", score.alias("score"))
