"""Supplier reports: rankings, concentration, specialisation, turnover and similarity.

Windows over commodity-level rows are always partitioned by commodity, so they span only its countries or years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from quayside.functions.numbers import is_positive, rounded_sum_where
from quayside.operators.cleaning import WORLD_PATTERN
from quayside.operators.joins import spread_join
from quayside.operators.marts import TOTAL, commodity_totals, commodity_weights
from quayside.operators.ordering import top_k_per_group
from quayside.operators.rows import exclude_like
from quayside.operators.similarity import gram_matrix, build_sparse_vectors
from quayside.runtime.scratch import materialise


def _positive_totals(silver: DataFrame) -> DataFrame:
    return commodity_totals(silver, "country", "yearnum").filter(is_positive(TOTAL))


def top_suppliers_per_commodity(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` supplier countries by value per commodity and year."""
    totals = commodity_totals(
        exclude_like(silver, "country", WORLD_PATTERN), "yearnum", "country"
    )
    ranked = top_k_per_group(
        totals, ["commodity", "yearnum"], [desc(TOTAL), "country"], k, "supplier_rank"
    )
    return ranked.select("commodity", "yearnum", "supplier_rank", "country", TOTAL)


def supplier_concentration(silver: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top supplier per commodity and year."""
    total, scaled_total = col(TOTAL), col("part")
    return (
        _positive_totals(silver)
        # Scale by the group maximum to avoid overflow when squaring.
        .withColumn(
            "part",
            total / F.max(total).over(Window.partitionBy("commodity", "yearnum")),
        )
        .groupBy("commodity", "yearnum")
        .agg(
            count("*").alias("supplier_count"),
            (
                F.sum(scaled_total * scaled_total)
                / (F.sum(scaled_total) * F.sum(scaled_total))
            ).alias("hhi"),
            F.min(struct(-total, "country"))["country"].alias("top_country"),
            (1 / F.sum(scaled_total)).alias("top_share"),
        )
    )


def country_specialisation(silver: DataFrame) -> DataFrame:
    """Compute revealed comparative advantage: a country's share of a commodity over its share of all imports."""
    market_share = col(TOTAL) / F.sum(TOTAL).over(
        Window.partitionBy("commodity", "yearnum")
    )
    totals = materialise(
        _positive_totals(silver).withColumn("market_share", market_share), "cells"
    )
    overall_share = F.sum(TOTAL) / F.sum(F.sum(TOTAL)).over(
        Window.partitionBy("yearnum")
    )
    by_country = materialise(
        totals.groupBy("yearnum", "country").agg(overall_share.alias("overall_share")),
        "shares",
    )
    advantage = try_divide("market_share", "overall_share").alias("advantage")
    return spread_join(totals, by_country, ["yearnum", "country"]).select(
        "yearnum", "country", "commodity", TOTAL, "market_share", advantage
    )


def supplier_turnover(silver: DataFrame) -> DataFrame:
    """Break down each category's year-over-year change by new, lost and retained supplier relationships.

    A year is reported only if silver has rows for both that year and the previous one.
    """
    relationship_keys = ["category", "commodity", "country"]
    window = Window.partitionBy(*relationship_keys).orderBy("year")
    year = col("year")
    current = col("now")
    previous = col("before")
    active = (
        silver.groupBy(*relationship_keys, col("yearnum").cast("long").alias("year"))
        .agg(F.sum("foodvalue").alias("now"))
        .withColumns(
            {
                "before": when(
                    lag(year).over(window) == year - 1, lag(current).over(window)
                ),
                "continues": lead(year).over(window).eqNullSafe(year + 1),
            }
        )
    )
    churn = struct(
        (year + 1).alias("year"),
        lit(None).cast("double").alias("now"),
        current.alias("before"),
    )
    events = active.select(
        "category",
        inline(array(struct(year, current, previous), when(~col("continues"), churn))),
    )

    is_new = previous.isNull()
    is_lost = current.isNull()
    turnover = (
        events.filter(year.isNotNull())
        .groupBy("category", "year")
        .agg(
            count_if(is_new).alias("new_count"),
            count_if(is_lost).alias("lost_count"),
            count_if(~is_new & ~is_lost).alias("kept_count"),
            rounded_sum_where(is_new, current).alias("new_value"),
            rounded_sum_where(is_lost, previous).alias("lost_value"),
            rounded_sum_where(~is_new & ~is_lost, current - previous).alias(
                "kept_change"
            ),
        )
    )

    def has_relationships(count_col: str) -> Column:
        return (
            F.sum(col(count_col) + col("kept_count")).over(Window.partitionBy("year"))
            > 0
        )

    flagged = turnover.withColumn(
        "both_years", has_relationships("new_count") & has_relationships("lost_count")
    )
    measures = turnover.drop("category", "year").columns
    return flagged.filter("both_years").select(
        "category", year.try_cast("int").alias("yearnum"), *measures
    )


def similar_suppliers(silver: DataFrame, k: int = 5) -> DataFrame:
    """Find each country's `k` nearest neighbours by exact cosine similarity of their commodity vectors."""
    totals = materialise(commodity_weights(silver, "country"), "totals")
    max_totals = totals.groupBy("country").agg(F.max(TOTAL).alias("largest"))
    # Keep weights in [1e-150, 1] so that pairwise products neither overflow nor underflow.
    weight = greatest(col(TOTAL) / col("largest"), lit(1e-150))
    vectors = build_sparse_vectors(
        spread_join(totals, max_totals, ["country"]), "commodity", "country", weight
    )
    dot_products = gram_matrix(vectors).toDF("country", "other_country", "product")
    is_self_pair = col("country") == col("other_country")
    norms = dot_products.filter(is_self_pair).select(
        "country", sqrt("product").alias("length")
    )
    similarities = (
        dot_products.filter(~is_self_pair)
        .join(norms, "country")
        .join(norms.toDF("other_country", "other_length"), "other_country")
        .withColumn(
            "similarity", col("product") / (col("length") * col("other_length"))
        )
    )
    sort_cols = [F.round("similarity", 9).desc(), "other_country"]
    return top_k_per_group(
        similarities, ["country"], sort_cols, k, "similarity_rank"
    ).select("country", "similarity_rank", "other_country", "similarity")
