"""Queries for inspecting individual cleaning and aggregation steps on a directory of source tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quayside.functions.numbers import (
    lenient_double,
    lenient_int,
    round_measure,
    to_decimal,
)
from quayside.functions.text import normalize_key, trim_text
from quayside.operators import marts, ordering, rows
from quayside.operators.cleaning import (
    MONEY,
    MONEY_RULES,
    WORLD_PATTERN,
    cast_and_normalise,
)
from quayside.operators.marts import TOTAL
from quayside.operators.rows import lowercase_column_names
from quayside.sources.tables import load_facts, load_silver


def preview_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return five arbitrary silver rows."""
    return ordering.sample_rows(load_silver(spark, tables_dir))


def typed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast and normalise the raw facts without dropping any rows."""
    return cast_and_normalise(load_facts(spark, tables_dir))


def complete_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typed facts that have a value, a year and a country."""
    return rows.drop_missing(
        typed_facts(spark, tables_dir), ["foodvalue", "yearnum", "country"]
    )


def facts_without_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typed facts whose country is not a world roll-up."""
    return rows.exclude_values(
        typed_facts(spark, tables_dir), "country", MONEY_RULES.rollups
    )


def money_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw facts with a monetary unit of measure."""
    return rows.filter_by_values(load_facts(spark, tables_dir), "uom", MONEY)


def silver_without_world_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the silver rows eligible for supplier rankings."""
    return rows.exclude_like(load_silver(spark, tables_dir), "country", WORLD_PATTERN)


def silver_under_report_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select country and value, aliased to the supplier report's column names."""
    return rows.select_as(
        load_silver(spark, tables_dir),
        {"pais_origen": "country", "millones_usd": "foodvalue"},
    )


def _profile_raw_values(
    raw: DataFrame, column: str, parse: Callable[[str], Column]
) -> DataFrame:
    value_counts = raw.groupBy(col(column).alias("raw_text")).agg(
        count("*").alias("fact_rows")
    )
    return value_counts.withColumn("read_as", parse("raw_text"))


def year_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw year string with its row count and parsed value."""
    return _profile_raw_values(load_facts(spark, tables_dir), "yearnum", lenient_int)


def value_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw `foodvalue` string with its row count and parsed value."""
    return _profile_raw_values(
        load_facts(spark, tables_dir), "foodvalue", lenient_double
    )


def country_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw country string with its row count and normalised value."""
    return _profile_raw_values(load_facts(spark, tables_dir), "country", normalize_key)


def commodity_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw commodity string with its row count and trimmed value."""
    return _profile_raw_values(load_facts(spark, tables_dir), "commodity", trim_text)


def values_in_whole_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's value, both unrounded and rounded half-up to whole millions."""
    rounded = round_measure("foodvalue", 0).alias("whole_millions")
    return load_silver(spark, tables_dir).select("record_id", "foodvalue", rounded)


def fixed_point_commodity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each commodity's total as a fixed-point amount."""
    totals = marts.commodity_totals(load_silver(spark, tables_dir))
    return totals.withColumn(TOTAL, to_decimal(TOTAL))


def fact_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw fact rows."""
    return marts.row_count(load_facts(spark, tables_dir))


def total_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum import value per country, in descending order."""
    return lowercase_column_names(
        marts.total_by_country(load_silver(spark, tables_dir))
    )


def total_by_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum import value per year and category."""
    return lowercase_column_names(
        marts.total_by_year_category(load_silver(spark, tables_dir))
    )


def average_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the average import value per category."""
    return lowercase_column_names(
        marts.average_by_category(load_silver(spark, tables_dir))
    )


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum import value per year, country and category."""
    return lowercase_column_names(marts.yearly_trend(load_silver(spark, tables_dir)))


def country_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, sum, mean, maximum and minimum of the country totals."""
    return marts.summary_stats(total_by_country(spark, tables_dir))


def commodities_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all commodity totals in descending order."""
    return ordering.sort_by_measure(
        marts.commodity_totals(load_silver(spark, tables_dir)), TOTAL
    )


def commodities_by_year_and_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return yearly commodity totals, sorted by year and then by descending total."""
    totals = marts.commodity_totals(load_silver(spark, tables_dir), "yearnum")
    return ordering.sort_within_period(totals, "yearnum", TOTAL)


def supply_totals_sorted_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return totals per commodity and country, sorted alphabetically."""
    totals = marts.commodity_totals(load_silver(spark, tables_dir), "country")
    return ordering.sort_by_keys(totals, ["commodity", "country"])


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five rows of the country mart by total value."""
    return ordering.top_k(total_by_country(spark, tables_dir), marts.COUNTRY_TOTAL)


def largest_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the top five supplier countries from the raw facts, with fixed-point amounts."""
    totals = total_by_country(spark, tables_dir)
    return lowercase_column_names(
        ordering.top_k_report(totals, "country", marts.COUNTRY_TOTAL, WORLD_PATTERN)
    )


def trend_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five rows of the yearly trend."""
    return ordering.sample_rows(yearly_trend(spark, tables_dir))
