"""Entry points that run each report on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics import (
    commodities,
    countries,
    dashboards,
    prices,
    restatement,
    series,
    suppliers,
)
from quayside.sources.tables import load_facts, load_silver, load_table


def fill_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate values for missing years within each series."""
    return series.fill_series_gaps(load_silver(spark, tables_dir))


def moving_series_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the three-year moving average and running total of each series."""
    return series.moving_series_totals(load_silver(spark, tables_dir))


def fit_series_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear trend to each series and project it one year ahead."""
    return series.fit_series_trends(load_silver(spark, tables_dir))


def imports_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a cube of subtotals over year, country and category."""
    return dashboards.imports_cube(load_silver(spark, tables_dir))


def trend_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot yearly totals into one column per year."""
    return dashboards.trend_pivot(load_silver(spark, tables_dir))


def category_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the distribution of values in each category."""
    return dashboards.category_value_distribution(load_silver(spark, tables_dir))


def category_totals_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute point-in-time totals by year and category as of each release."""
    revisions = load_table(spark, tables_dir, "import_revisions")
    return dashboards.category_totals_by_release(
        load_facts(spark, tables_dir), revisions
    )


def country_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each country's yearly value, growth and rank."""
    return countries.country_yearly_growth(load_silver(spark, tables_dir))


def region_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each region's share of imports per category and year."""
    country_dim = load_table(spark, tables_dir, "countries")
    return countries.region_category_shares(load_silver(spark, tables_dir), country_dim)


def successor_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly totals by current country name."""
    country_dim = load_table(spark, tables_dir, "countries")
    return countries.successor_country_totals(
        load_silver(spark, tables_dir), country_dim
    )


def top_suppliers_per_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five suppliers per commodity and year."""
    return suppliers.top_suppliers_per_commodity(load_silver(spark, tables_dir))


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure supplier concentration per commodity and year."""
    return suppliers.supplier_concentration(load_silver(spark, tables_dir))


def country_specialisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each country's revealed comparative advantage in each commodity."""
    return suppliers.country_specialisation(load_silver(spark, tables_dir))


def supplier_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each category's year-over-year change by new, lost and retained supplier relationships."""
    return suppliers.supplier_turnover(load_silver(spark, tables_dir))


def similar_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five most similar countries to each country by commodity mix."""
    return suppliers.similar_suppliers(load_silver(spark, tables_dir))


def unit_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the price per tonne or liter."""
    return prices.unit_values(load_facts(spark, tables_dir))


def import_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a chained import price index per category."""
    return prices.import_price_index(load_facts(spark, tables_dir))


def commodity_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank commodities by value and compute their cumulative share."""
    return commodities.commodity_pareto(load_silver(spark, tables_dir))


def commodity_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up yearly totals through the commodity hierarchy."""
    catalogue = load_table(spark, tables_dir, "commodities")
    return commodities.commodity_tree_rollup(load_silver(spark, tables_dir), catalogue)


def commodity_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group renamed, split or merged commodities into families."""
    catalogue = load_table(spark, tables_dir, "commodities")
    return commodities.commodity_families(
        catalogue, load_table(spark, tables_dir, "commodity_recodes")
    )


def restate_recoded_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restate historical values under current commodity codes."""
    recodes = load_table(spark, tables_dir, "commodity_recodes")
    return restatement.restate_recoded_commodities(
        load_silver(spark, tables_dir), recodes
    )
