"""Reports by supplier country and world region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, rank, when

from quayside.functions.numbers import round_measure, rounded_sum, share_of
from quayside.operators.graphs import chain_ends
from quayside.operators.marts import TOTAL, totals_by


def country_yearly_growth(silver: DataFrame) -> DataFrame:
    """Compute each country's yearly value and rank, and compare them with the previous calendar year."""
    country_window = Window.partitionBy("country").orderBy("yearnum")

    def previous_year_value(column: str) -> Column:
        is_consecutive = (
            lag("yearnum").over(country_window) == col("yearnum").cast("long") - 1
        )
        return when(is_consecutive, lag(column).over(country_window))

    return (
        totals_by(silver, ["country", "yearnum"])
        .withColumn(
            "year_rank", rank().over(Window.partitionBy("yearnum").orderBy(desc(TOTAL)))
        )
        .withColumns(
            {
                "previous_total": previous_year_value(TOTAL),
                "previous_rank": previous_year_value("year_rank"),
            }
        )
        .withColumn(
            "growth", share_of(col(TOTAL) - col("previous_total"), "previous_total")
        )
    )


def region_category_shares(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each region's share of imports per category and year. Unmatched countries get a null region."""
    by_country = silver.groupBy("yearnum", "category", "country").agg(
        F.sum("foodvalue").alias("amount")
    )
    by_region = (
        by_country.join(countries.select("country", "region_name"), "country", "left")
        .groupBy("yearnum", "category", "region_name")
        .agg(F.sum("amount").alias("amount"))
    )
    category_total = round_measure(
        F.sum("amount").over(Window.partitionBy("yearnum", "category"))
    )
    return (
        by_region.withColumns({TOTAL: round_measure("amount"), "whole": category_total})
        .withColumn("share", share_of(TOTAL, "whole"))
        .drop("amount", "whole")
    )


def resolve_current_names(countries: DataFrame) -> DataFrame:
    """Map each former `country` to its `present_name`, omitting successor chains that lead to a cycle."""
    successor_edges = countries.filter(col("successor").isNotNull()).select(
        "country", "successor"
    )
    return chain_ends(successor_edges.toDF("node", "target")).toDF(
        "country", "present_name"
    )


def successor_country_totals(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute yearly totals by current country name. Countries with cyclic successor chains keep their name."""
    return (
        silver.groupBy("country", "yearnum")
        .agg(count("*").alias("rows"), F.sum("foodvalue").alias("amount"))
        .join(resolve_current_names(countries), "country", "left")
        .groupBy(
            coalesce("present_name", "country").alias("current_country"), "yearnum"
        )
        .agg(
            count("*").alias("source_names"),
            F.sum("rows").alias("fact_rows"),
            rounded_sum("amount").alias(TOTAL),
        )
    )
