"""Yearly country totals with all known source data quality issues corrected in sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from quayside.analytics.countries import resolve_current_names
from quayside.functions.numbers import rounded_sum
from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.joins import spread_join
from quayside.operators.revisions import is_withdrawal, get_latest_revisions
from quayside.quality.country_names import repair_country_names
from quayside.quality.double_counting import filing_sort_key, is_subtotal
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.sources.parquet import parquet_sink

_GROUP_KEYS = ["country", "yearnum"]
_STEPS = ("silver", "revised", "repaired", "net", "latest", "corrected")


def _aggregate_with_revisions(
    silver: DataFrame, revisions: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Compute the `silver` sum and any `revised` sum and `latest` filing per commodity, country and year."""
    latest = materialise(get_latest_revisions(revisions), "winners")
    columns = ["commodity", *_GROUP_KEYS, "record_id", "reported_at", "foodvalue"]
    replaced_ids = latest.select("record_id", lit(True).alias("replaced"))
    originals = spread_join(silver.select(columns), replaced_ids, ["record_id"], "left")
    added = (
        clean(latest.filter(~is_withdrawal()), rules)
        .withColumnRenamed("revised_at", "reported_at")
        .select(columns)
    )
    combined = originals.withColumn("original", col("foodvalue")).unionByName(
        added, allowMissingColumns=True
    )
    is_current = col("replaced").isNull()
    return combined.groupBy("commodity", *_GROUP_KEYS).agg(
        F.sum("original").alias("silver"),
        F.sum(when(is_current, col("foodvalue"))).alias("revised"),
        F.max(when(is_current, filing_sort_key())).alias("latest"),
    )


def _rename_countries(df: DataFrame, name_mapping: DataFrame) -> DataFrame:
    joined = spread_join(
        df, name_mapping.toDF("country", "new_name"), ["country"], "left"
    )
    return joined.withColumn("country", coalesce("new_name", "country")).drop(
        "new_name"
    )


def _aggregate_without_double_counting(df: DataFrame) -> DataFrame:
    """Sum by country and year: all rows (`repaired`), without subtotals (`net`), then deduplicated (`latest`)."""
    totals = df.groupBy("commodity", *_GROUP_KEYS).agg(
        F.sum("revised").alias("amount"), F.max("latest").alias("last")
    )
    amount = col("amount")
    is_line_item = ~is_subtotal()
    deduplicated_amount = when(col("commodity").isNull(), amount).otherwise(
        col("last.foodvalue")
    )
    return totals.groupBy(*_GROUP_KEYS).agg(
        F.sum(amount).alias("repaired"),
        F.sum(when(is_line_item, amount)).alias("net"),
        F.sum(when(is_line_item, deduplicated_amount)).alias("latest"),
    )


def build_corrected_mart(
    silver: DataFrame,
    revisions: DataFrame,
    countries: DataFrame,
    path: str,
    rules: CleaningRules = MONEY_RULES,
) -> DataFrame:
    """Write and return each country's yearly total in silver and after each of five corrections.

    In order, the steps apply revisions, repair misspelt countries, drop subtotal rows, deduplicate to the
    latest filing, and map former country names to current ones. A total with no rows is 0.
    Silver is aggregated once, and all later steps reuse those aggregates.
    """
    with scratch_scope(silver.sparkSession):
        aggregates = materialise(
            _aggregate_with_revisions(silver, revisions, rules), "cells"
        )
        revised = aggregates.filter(col("revised").isNotNull())
        matches = repair_country_names(
            revised.withColumnRenamed("revised", "foodvalue"), countries
        )
        repaired = _rename_countries(
            revised,
            materialise(matches.select("country", "matched_country"), "matches"),
        )
        net_totals = materialise(_aggregate_without_double_counting(repaired), "netted")
        latest = net_totals.filter(col("latest").isNotNull()).select(
            *_GROUP_KEYS, col("latest").alias("corrected")
        )
        all_steps = aggregates.select(*_GROUP_KEYS, "silver", "revised")
        for step_df in (
            net_totals,
            _rename_countries(latest, resolve_current_names(countries)),
        ):
            all_steps = all_steps.unionByName(step_df, allowMissingColumns=True)
        totals = (
            zeroifnull(rounded_sum(step)).alias(f"{step}_total") for step in _STEPS
        )
        return parquet_sink(all_steps.groupBy(*_GROUP_KEYS).agg(*totals), path)
