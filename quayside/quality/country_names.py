"""Fuzzy-match corrupted or misspelt country names to their official names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quayside.functions.numbers import rounded_sum
from quayside.operators.marts import TOTAL
from quayside.operators.spelling import fuzzy_match_names
from quayside.runtime.scratch import materialise


def repair_country_names(
    silver: DataFrame, countries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each name not in `countries` to the closest official name within an edit distance of `max_distance`."""
    country_totals = (
        silver.filter(col("country") != "")
        .groupBy("country")
        .agg(count("*").alias("fact_rows"), rounded_sum("foodvalue").alias(TOTAL))
    )
    official_names = countries.select(col("country").alias("listed_name"))
    unmatched = materialise(country_totals, "spellings").join(
        official_names, col("country") == col("listed_name"), "left_anti"
    )
    matches = fuzzy_match_names(
        unmatched.select(col("country").alias("name")), official_names, max_distance
    )
    return unmatched.join(
        matches.toDF("country", "matched_country", "edit_distance"), "country", "left"
    )
