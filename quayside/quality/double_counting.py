"""Measure double counting from subtotals and duplicates in the marts, and reconcile against source totals."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quayside.analytics.commodities import commodity_tree_rollup
from quayside.functions.numbers import round_measure, rounded_sum, rounded_sum_where
from quayside.operators.cleaning import (
    MONEY_RULES,
    REST_OF_WORLD,
    WORLD,
    CleaningRules,
    clean,
)
from quayside.operators.joins import ROWS_PER_TASK, salt_hot_keys
from quayside.operators.marts import TOTAL, totals_by

SUBTOTAL_PREFIX = "Total "


def is_subtotal(prefix: str = SUBTOTAL_PREFIX) -> Column:
    """Return whether the commodity is a subtotal row. A null commodity evaluates to false."""
    return coalesce(col("commodity").startswith(prefix), lit(False))


def totals_without_subtotals(
    silver: DataFrame, subtotal_prefix: str = SUBTOTAL_PREFIX
) -> DataFrame:
    """Return each country's total with and without commodity subtotals, which double count their detail rows."""
    subtotal = is_subtotal(subtotal_prefix)
    return silver.groupBy("country").agg(
        rounded_sum("foodvalue").alias("gross_total"),
        rounded_sum_where(~subtotal, "foodvalue").alias("net_total"),
        count_if(subtotal).alias("subtotal_rows"),
    )


def filing_sort_key() -> Column:
    """Return a struct that orders filings by report time, record ID and value. The maximum is the latest."""
    return struct("reported_at", "record_id", "foodvalue")


def _deduplicate_filings(filings: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the `latest` filing per key and add the superseded values to its `overcount`."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(desc("latest")))
    with_superseded = filings.withColumn(
        "superseded", when(row_num > 1, col("latest.foodvalue")).otherwise(0.0)
    )
    return with_superseded.groupBy(*keys).agg(
        F.max("latest").alias("latest"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum(col("overcount") + col("superseded")).alias("overcount"),
    )


def latest_figures(silver: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return the latest figure per commodity, country and year, with the overcount from superseded filings.

    Keys with more than `rows_per_task` rows are salted and pre-aggregated to handle skew.
    """
    keys = ["commodity", "country", "yearnum"]
    filings = silver.filter(col("commodity").isNotNull()).select(
        *keys,
        filing_sort_key().alias("latest"),
        lit(1).alias("fact_rows"),
        lit(0.0).alias("overcount")
    )
    filings, salted_keys = salt_hot_keys(filings, keys, rows_per_task)
    deduplicated = _deduplicate_filings(
        filings if salted_keys == keys else _deduplicate_filings(filings, salted_keys),
        keys,
    )
    overcount = round_measure("overcount").alias("overcount")
    return deduplicated.select(
        *keys, "latest.record_id", "latest.foodvalue", "fact_rows", overcount
    )


def reconcile_world_totals(
    raw: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Compare the source's world total for each commodity and year with the sum of its country rows."""
    rollups = tuple(
        name for name in rules.rollups if name not in (WORLD, REST_OF_WORLD)
    )
    is_world = col("country") == WORLD
    is_rest_of_world = col("country") == REST_OF_WORLD
    return (
        clean(raw, replace(rules, rollups=rollups))
        .filter(col("commodity").isNotNull())
        .groupBy("commodity", "yearnum")
        .agg(
            rounded_sum(when(is_world, col("foodvalue"))).alias("world_total"),
            rounded_sum_where(is_rest_of_world, "foodvalue").alias("rest_total"),
            rounded_sum_where(~is_world & ~is_rest_of_world, "foodvalue").alias(
                "country_total"
            ),
        )
        .filter(col("world_total").isNotNull())
        .withColumn(
            "gap",
            round_measure(
                col("world_total") - col("rest_total") - col("country_total")
            ),
        )
    )


def reconcile_subtotals(silver: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compare each parent commodity's reported subtotal with the sum of the product rows below it."""
    keys = ["commodity_id", "country", "yearnum"]
    parent_ids = commodities.select(col("parent_id").alias("commodity_id")).distinct()
    valid_parent_ids = parent_ids.join(commodities, "commodity_id", "left_semi")
    return (
        totals_by(silver.dropna(subset="commodity_id"), keys, "stated_total")
        .join(valid_parent_ids, "commodity_id", "left_semi")
        .join(commodity_tree_rollup(silver, commodities, by=keys[1:]), keys, "left")
        .select(*keys, "stated_total", zeroifnull(TOTAL).alias("lines_total"))
        .withColumn("gap", round_measure(col("stated_total") - col("lines_total")))
    )
