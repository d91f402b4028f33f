"""Run the lake's jobs on a directory of source tables. Each query reads back and returns the job's output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, json_object_keys, size, when
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from quayside.operators.revisions import apply_revisions, get_latest_revisions
from quayside.operators.rows import lowercase_column_names
from quayside.plans import (
    corrected_mart,
    corrections,
    document_sync,
    exports,
    intake,
    layers,
    outputs,
    star_schema,
    warehouse,
    yearly,
)
from quayside.plans.trial import lake_with_country_mart, lake_with_silver, trial_lake
from quayside.quality.profiling import profile_completeness
from quayside.runtime.scratch import materialise, new_scratch_path
from quayside.schemas import COUNTRY_MART, FIGURE_COLUMNS, YEARLY_TREND, schema_of
from quayside.sources import catalog
from quayside.sources.csv_files import read_numbered_records
from quayside.sources.documents import read_documents
from quayside.sources.parquet import parquet_scan
from quayside.sources.tables import load_facts, load_silver, load_table

LARGE_SUPPLIER_DEPENDENCE_SQL = """
    SELECT i.yearnum, i.category,
           count(DISTINCT i.country) AS large_suppliers,
           round(sum(i.foodvalue), 2) AS their_millionusd
    FROM imports i
    JOIN imports_by_country c ON c.Country = i.country
    WHERE c.TotalValue_MillionUSD >= :min_share * (SELECT sum(TotalValue_MillionUSD) FROM imports_by_country)
    GROUP BY i.yearnum, i.category
"""


def build_kpi_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the country and year/category marts and return their union, labelled by the `mart` column."""
    with lake_with_silver(spark, tables_dir) as lake:
        layers.build_kpi_marts(spark, lake)
        marts = outputs.read_outputs(spark, lake, ["country_mart", "category_mart"])
    mart_label = when(col("output_name") == "country_mart", "by_country").otherwise(
        "by_year_category"
    )
    return marts.select(
        mart_label.alias("mart"), "country", "yearnum", "category", "value_millionusd"
    )


def build_average_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart of average import value per category."""
    with lake_with_silver(spark, tables_dir) as lake:
        return lowercase_column_names(layers.build_average_mart(spark, lake))


def build_quantity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart of imported tonnage."""
    with trial_lake(spark) as lake:
        return layers.build_quantity_mart(load_facts(spark, tables_dir), lake)


def export_country_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the country CSV and return its numbered records."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        exports.export_country_csv(spark, lake)
        return lowercase_column_names(
            read_numbered_records(spark, lake.country_csv, COUNTRY_MART)
        )


def export_trend_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trend CSV and return its numbered records."""
    with lake_with_silver(spark, tables_dir) as lake:
        exports.export_trend_csv(spark, lake)
        return lowercase_column_names(
            read_numbered_records(spark, lake.trend_csv, YEARLY_TREND)
        )


def export_fact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each silver row as a document and return the documents with their field names."""
    collection_path = new_scratch_path(spark, "facts")
    exports.export_fact_documents(load_silver(spark, tables_dir), collection_path)
    documents = read_documents(spark, collection_path, schema_of(record_id=LongType()))
    field_names = array_join(json_object_keys("document"), ",")
    return documents.select("record_id", field_names.alias("field_names"), "document")


def commodity_profile_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export commodity profiles and return each with its total, supplier count and top supplier."""
    collection_path = new_scratch_path(spark, "profiles")
    exports.export_commodity_profiles(load_silver(spark, tables_dir), collection_path)
    suppliers_type = ArrayType(schema_of(country=StringType()))
    schema = schema_of(
        commodity=StringType(), total=DoubleType(), suppliers=suppliers_type
    )
    return read_documents(spark, collection_path, schema).select(
        "commodity",
        col("total").alias("total_millionusd"),
        size("suppliers").alias("supplier_count"),
        col("suppliers")[0]["country"].alias("top_country"),
        "document",
    )


def publish_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the country table and return the top five suppliers from its validation query."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        return lowercase_column_names(warehouse.publish_catalog(spark, lake))


def catalog_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five countries in the catalog table, with summary statistics across all countries."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        return lowercase_column_names(warehouse.catalog_overview(spark, lake))


def supplier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a formatted report of the top five supplier countries in the catalog table."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        warehouse.ensure_country_table(spark, lake)
        return lowercase_column_names(warehouse.supplier_report(spark, lake.database))


def adhoc_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an ad hoc SQL query for imports by year and category from countries with at least 2% of all imports."""
    with lake_with_silver(spark, tables_dir) as lake:
        layers.build_kpi_marts(spark, lake)
        return warehouse.query_lake(
            spark, lake, LARGE_SUPPLIER_DEPENDENCE_SQL, {"min_share": 0.02}
        )


def lake_table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the lake's tables in a new database and return their row counts."""
    with lake_with_silver(spark, tables_dir) as lake:
        layers.build_average_mart(spark, lake)
        return warehouse.count_table_rows(spark, warehouse.register_lake(spark, lake))


def registered_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the missing country table and read the country mart through it."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        return lowercase_column_names(warehouse.ensure_country_table(spark, lake))


def redeclared_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace an existing country table definition and read the country mart through the new one."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        warehouse.ensure_country_table(spark, lake)
        warehouse.publish_catalog(spark, lake)
        return lowercase_column_names(
            catalog.read_table(spark, warehouse.country_table_name(lake.database))
        )


def country_table_by_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the full country table in SQL by its unqualified name."""
    with lake_with_country_mart(spark, tables_dir) as lake:
        return lowercase_column_names(
            warehouse.query_lake(
                spark, lake, f"SELECT * FROM {warehouse.COUNTRY_TABLE}"
            )
        )


def merge_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all revisions into the stored silver table and return the result."""
    silver_path = new_scratch_path(spark, "silver")
    yearly.store_by_year(load_facts(spark, tables_dir), silver_path)
    merged = corrections.merge_revisions(
        load_table(spark, tables_dir, "import_revisions"), silver_path
    )
    return merged.select("record_id", *FIGURE_COLUMNS, "revision_id")


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history table containing every version of each revised record."""
    revisions = load_table(spark, tables_dir, "import_revisions")
    return corrections.build_revision_history(
        revisions, new_scratch_path(spark, "history")
    )


def sync_changed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync revisions to the published commodity-by-country totals and return the inserts, updates and deletes."""
    root = new_scratch_path(spark, "sync")
    silver = load_silver(spark, tables_dir)
    document_sync.publish_supply_totals(silver, f"{root}/collection")
    latest_revisions = materialise(
        get_latest_revisions(load_table(spark, tables_dir, "import_revisions")),
        "winners",
    )
    return document_sync.sync_supply_totals(
        apply_revisions(silver, latest_revisions),
        f"{root}/collection",
        f"{root}/changes",
    )


def quarantine_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed lines from all source files and return them with their location and rejection reason."""
    root = new_scratch_path(spark, "intake")
    source_files = load_table(spark, tables_dir, "import_files")
    return intake.quarantine_csv_lines(
        source_files, f"{root}/bronze", f"{root}/quarantine"
    )


def evolve_silver_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver table from all source files and report the completeness of each column."""
    source_files = load_table(spark, tables_dir, "import_files")
    return profile_completeness(
        intake.evolve_silver_schema(source_files, new_scratch_path(spark, "silver"))
    )


def describe_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the schema, size and first rows of the trend export and the document collection."""
    with lake_with_silver(spark, tables_dir) as lake:
        layers.build_kpi_marts(spark, lake)
        return exports.describe_exports(spark, lake)


def build_corrected_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart of yearly totals per country, as stored in silver and after each correction."""
    lookups = (
        load_table(spark, tables_dir, name)
        for name in ("import_revisions", "countries")
    )
    with lake_with_silver(spark, tables_dir) as lake:
        silver = parquet_scan(spark, lake.silver)
        return corrected_mart.build_corrected_mart(
            silver, *lookups, new_scratch_path(spark, "corrected")
        )


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema in two loads: releases before 2020, then releases from 2020 onwards."""
    silver = load_silver(spark, tables_dir)
    countries = load_table(spark, tables_dir, "countries")
    path = new_scratch_path(spark, "star")
    is_before_2020 = col("release_date") < date(2020, 1, 1)
    star_schema.load_star_schema(
        silver.filter(is_before_2020), countries, path, "before-2020"
    )
    star_schema.load_star_schema(
        silver.filter(~is_before_2020), countries, path, "since-2020"
    )
    return star_schema.read_star_schema(spark, path)
