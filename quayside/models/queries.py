"""Queries that run each model against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.models import (
    balancing,
    classification,
    clustering,
    forecasting,
    imputation,
    recommendation,
    sampling,
    sketches,
)
from quayside.runtime.scratch import new_scratch_path
from quayside.sources.tables import load_facts, load_silver, load_table


def approx_distinct_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct commodity counts for each country."""
    sketch_dir = new_scratch_path(spark, "sketches")
    return sketches.distinct_commodities(
        sketches.build_commodity_sketches(load_silver(spark, tables_dir), sketch_dir)
    )


def approx_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles per year and category."""
    return sketches.approx_value_percentiles(load_silver(spark, tables_dir))


def sampled_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the country mart from a stored value-weighted sample."""
    sample = sampling.draw_value_sample(
        load_silver(spark, tables_dir), new_scratch_path(spark, "sample")
    )
    return sampling.estimate_country_totals(sample)


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample 20 random rows per year and category."""
    return sampling.stratified_sample(load_silver(spark, tables_dir))


def balance_trade_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each year's trade matrix from its marginal totals and the previous year."""
    return balancing.balance_trade_matrix(load_silver(spark, tables_dir))


def forecast_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the forecast and actual total for each series."""
    return forecasting.forecast_next_year(load_silver(spark, tables_dir))


def impute_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute suppressed, unparseable and held-out values."""
    return imputation.impute_missing_values(load_facts(spark, tables_dir))


def classify_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the category of each new or uncategorised commodity from its name."""
    return classification.classify_commodities(load_silver(spark, tables_dir))


def cluster_commodity_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster commodities by their yearly trend."""
    return clustering.cluster_commodity_trends(load_silver(spark, tables_dir))


def similar_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each commodity's five nearest neighbours by supplier mix."""
    return clustering.similar_commodities(load_silver(spark, tables_dir))


def recommend_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend five new supplier countries for each commodity."""
    countries = load_table(spark, tables_dir, "countries")
    return recommendation.recommend_suppliers(load_silver(spark, tables_dir), countries)
