"""Jobs that expose the lake to SQL users through the catalog."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    lit,
    sort_array,
    struct,
)

from quayside.lake import Lake
from quayside.operators.cleaning import WORLD_PATTERN
from quayside.operators.marts import COUNTRY_TOTAL, row_count, summary_stats
from quayside.operators.ordering import top_k, top_k_report
from quayside.runtime.filesystem import exists, list_partition_values
from quayside.schemas import COUNTRY_MART
from quayside.sources import catalog
from quayside.sources.parquet import parquet_scan

# The published table's name and properties, and the name of the country column in the supplier report.
COUNTRY_TABLE = "imports_by_country"
TABLE_PROPERTIES = {"parquet.compression": "SNAPPY"}
SUPPLIER_COLUMN = "Pais_Origen"


def country_table_name(database: str) -> str:
    """Return the qualified table name of the country mart."""
    return f"{database}.{COUNTRY_TABLE}"


def _get_top_suppliers(spark: SparkSession, database: str, k: int) -> DataFrame:
    country_totals = catalog.read_table(spark, country_table_name(database))
    return top_k_report(country_totals, "Country", COUNTRY_TOTAL, WORLD_PATTERN, k)


def publish_catalog(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create or replace the country mart's external table and validate it by querying the top five suppliers.

    Validation runs eagerly, so an unreadable table fails this job rather than a downstream query.
    """
    if not exists(spark, lake.country_mart):
        raise FileNotFoundError(f"There is no country mart at {lake.country_mart}")
    table = country_table_name(lake.database)
    catalog.ensure_database(spark, lake.database, lake.database_location)
    catalog.replace_table(
        spark, table, lake.country_mart, COUNTRY_MART, TABLE_PROPERTIES
    )
    catalog.sync_table(spark, table)
    top_suppliers = _get_top_suppliers(spark, lake.database, k=5)
    top_suppliers.collect()
    return top_suppliers


def ensure_country_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the country table, first creating the database and table if they do not exist."""
    catalog.ensure_database(spark, lake.database, lake.database_location)
    catalog.register_table(
        spark, country_table_name(lake.database), lake.country_mart, COUNTRY_MART
    )
    return catalog.read_table(spark, country_table_name(lake.database))


def catalog_overview(spark: SparkSession, lake: Lake, k: int = 5) -> DataFrame:
    """Return the top `k` countries in the catalog table, each with summary statistics across all countries.

    The table is registered if it does not exist. An empty table yields one row with a country count of 0.
    """
    country_totals = ensure_country_table(spark, lake)
    top_countries = top_k(
        country_totals.select("Country", COUNTRY_TOTAL), COUNTRY_TOTAL, k
    )
    sortable_row = struct(
        (-col(COUNTRY_TOTAL)).alias("place"), struct("*").alias("leader")
    )
    top_countries_array = top_countries.agg(
        sort_array(collect_list(sortable_row))["leader"]
    ).scalar()
    stats = summary_stats(country_totals)
    return stats.withColumn("leaders", top_countries_array).select(
        inline_outer("leaders"), *stats.columns
    )


def supplier_report(spark: SparkSession, database: str, k: int = 5) -> DataFrame:
    """Return the top `k` supplier countries in the existing catalog table, with fixed-point amounts."""
    return _get_top_suppliers(spark, database, k).withColumnRenamed(
        "Country", SUPPLIER_COLUMN
    )


def _list_built_tables(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """Map qualified table names to paths for the silver table and marts that have been built."""
    table_paths = {
        "imports": lake.silver,
        COUNTRY_TABLE: lake.country_mart,
        "imports_by_category": lake.category_mart,
        "category_averages": lake.average_mart,
        "import_quantities": lake.quantity_mart,
    }
    return {
        f"{lake.database}.{name}": path
        for name, path in table_paths.items()
        if exists(spark, path)
    }


def register_lake(spark: SparkSession, lake: Lake, redeclare: bool = True) -> list[str]:
    """Register silver and any built marts as external tables and return their names.

    If `redeclare` is false, existing catalog tables are only synced with their storage locations.
    """
    tables = _list_built_tables(spark, lake)
    catalog.ensure_database(spark, lake.database, lake.database_location)
    for table, path in tables.items():
        if redeclare or not catalog.table_exists(spark, table):
            partition_by = (
                ["yearnum"] if list_partition_values(spark, path, "yearnum") else []
            )
            catalog.replace_table(
                spark,
                table,
                path,
                parquet_scan(spark, path).schema,
                TABLE_PROPERTIES,
                partition_by,
            )
        catalog.sync_table(spark, table)
    return list(tables)


def count_table_rows(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Return the unqualified name and row count of each catalog table in `tables`."""
    counts = (
        row_count(catalog.read_table(spark, table)).select(
            lit(table.rpartition(".")[2]).alias("table_name"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.union, counts)


def query_lake(
    spark: SparkSession,
    lake: Lake,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query on the lake's tables, first registering any that are missing from the catalog."""
    register_lake(spark, lake, redeclare=False)
    return catalog.run_query(spark, sql, parameters, lake.database)
