"""Entry points that run the data quality checks on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.quality import (
    country_names,
    double_counting,
    outliers,
    profiling,
    rejections,
    salvage,
)
from quayside.runtime.scratch import new_scratch_path
from quayside.schemas import FIGURE_COLUMNS
from quayside.sources.tables import load_facts, load_silver, load_table


def quarantine_rejected_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every row rejected by cleaning, with its original values and rejection reason."""
    scratch_dir = new_scratch_path(spark, "rejections")
    raw = load_facts(spark, tables_dir)
    rejected = rejections.quarantine_rejected_facts(
        raw, f"{scratch_dir}/silver", f"{scratch_dir}/quarantine"
    )
    return rejected.select("record_id", *FIGURE_COLUMNS, "reason")


def release_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each release's rejection counts by cleaning rule and whether it passed the quality gate."""
    scratch_dir = new_scratch_path(spark, "gate")
    return rejections.release_quality_gate(
        load_facts(spark, tables_dir), f"{scratch_dir}/silver", f"{scratch_dir}/report"
    )


def profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each raw figure column for nulls, blanks, padding, encoding errors and its most frequent value."""
    return profiling.profile_columns(load_facts(spark, tables_dir))


def check_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each delivered file's header has the expected columns."""
    return profiling.check_headers(load_table(spark, tables_dir, "import_files"))


def country_totals_without_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return country totals with and without commodity subtotal rows."""
    return double_counting.totals_without_subtotals(load_silver(spark, tables_dir))


def latest_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest figure per commodity, country and year, with the overcount from duplicates."""
    return double_counting.latest_figures(load_silver(spark, tables_dir))


def reconcile_world_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the source's world totals with the sum of its country rows."""
    return double_counting.reconcile_world_totals(load_facts(spark, tables_dir))


def reconcile_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the source's commodity subtotals with the sum of their detail rows."""
    commodities = load_table(spark, tables_dir, "commodities")
    return double_counting.reconcile_subtotals(
        load_silver(spark, tables_dir), commodities
    )


def salvage_rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rejected values that can be recovered, such as those with a decimal comma."""
    return salvage.salvage_rejected_values(load_facts(spark, tables_dir))


def repair_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match unrecognised country names to the closest official names."""
    countries = load_table(spark, tables_dir, "countries")
    return country_names.repair_country_names(load_silver(spark, tables_dir), countries)


def flag_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the figures that are outliers within their series."""
    return outliers.flag_value_outliers(load_silver(spark, tables_dir))
