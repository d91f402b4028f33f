"""Gold-layer aggregates. Map-side partial aggregation keeps hot keys from causing skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from quayside.functions.numbers import is_finite, round_measure, rounded_sum
from quayside.operators.ordering import (
    sort_by_keys,
    sort_by_measure,
    sort_within_period,
)

# Published mart column names; dashboards depend on their exact spelling.
COUNTRY_TOTAL = "TotalValue_MillionUSD"
YEARLY_TOTAL = "YearlyValue_MillionUSD"
CATEGORY_AVERAGE = "Promedio_Millones_USD"
TREND_KEYS = ("YearNum", "Country", "Category")

TOTAL = "total_millionusd"


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame. Sinks count on write and do not need this extra pass."""
    return df.agg(count("*").alias("row_count"))


def totals_by(
    silver: DataFrame, keys: Sequence[str], output_col: str = TOTAL
) -> DataFrame:
    """Return rounded totals grouped by `keys`, including null keys."""
    return silver.groupBy(*keys).agg(rounded_sum("foodvalue").alias(output_col))


def commodity_totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Return rounded totals grouped by non-null commodity and any additional `keys`."""
    return totals_by(silver.filter(col("commodity").isNotNull()), ["commodity", *keys])


def commodity_weights(silver: DataFrame, *keys: str) -> DataFrame:
    """Return the positive, finite `commodity_totals` for use as feature weights."""
    return commodity_totals(silver, *keys).filter((col(TOTAL) > 0) & is_finite(TOTAL))


def total_by_country(silver: DataFrame) -> DataFrame:
    """Sum import value per country over all years, in descending order."""
    return sort_by_measure(totals_by(silver, ["Country"], COUNTRY_TOTAL), COUNTRY_TOTAL)


def total_by_year_category(silver: DataFrame) -> DataFrame:
    """Sum import value per year and category, sorted by year and then by descending total."""
    totals = totals_by(silver, ["YearNum", "Category"], YEARLY_TOTAL)
    return sort_within_period(totals, "YearNum", YEARLY_TOTAL)


def average_by_category(silver: DataFrame) -> DataFrame:
    """Return the unweighted mean value per category, in descending order."""
    averages = silver.groupBy("Category").agg(
        round_measure(avg("foodvalue")).alias(CATEGORY_AVERAGE)
    )
    return sort_by_measure(averages, CATEGORY_AVERAGE)


def yearly_trend(silver: DataFrame) -> DataFrame:
    """Sum import value per year, country and category, sorted by those keys."""
    return sort_by_keys(totals_by(silver, TREND_KEYS, YEARLY_TOTAL), TREND_KEYS)


def summary_stats(mart: DataFrame, measure: str = COUNTRY_TOTAL) -> DataFrame:
    """Return one row of summary statistics for the country mart. An empty mart gives 0 and four nulls."""
    return mart.agg(
        count("*").alias("total_countries"),
        F.sum(measure).alias("total_imports_million_usd"),
        avg(measure).alias("avg_imports_million_usd"),
        F.max(measure).alias("max_imports_million_usd"),
        F.min(measure).alias("min_imports_million_usd"),
    )
