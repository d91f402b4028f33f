"""Loaders for the source tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.operators.cleaning import clean

SOURCE_TABLES = {
    "import_facts": schemas.FACTS,
    "import_revisions": schemas.REVISIONS,
    "import_files": schemas.DELIVERIES,
    "commodities": schemas.COMMODITIES,
    "commodity_recodes": schemas.RECODES,
    "countries": schemas.COUNTRIES,
}


def load_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Load a source table with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def load_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw fact table."""
    return load_table(spark, tables_dir, "import_facts")


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw fact table and clean it on read."""
    return clean(load_facts(spark, tables_dir))
