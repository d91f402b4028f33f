"""Queries that load the source tables through each reader and round-trip them through each sink."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.marts import average_by_category, yearly_trend
from quayside.operators.rows import lowercase_column_names
from quayside.runtime.scratch import new_scratch_path
from quayside.schemas import SILVER, YEARLY_TREND
from quayside.sources.csv_files import (
    csv_scan,
    csv_sink,
    read_numbered_records,
    single_csv_sink,
)
from quayside.sources.deliveries import scan_deliveries
from quayside.sources.documents import document_sink, to_json_documents, read_documents
from quayside.sources.parquet import parquet_scan, parquet_sink
from quayside.sources.tables import load_silver, load_table


def scan_csv_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid lines of all delivered files into a common schema."""
    return scan_deliveries(load_table(spark, tables_dir, "import_files"))


def read_raw_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw fact table using the schema stored in its Parquet files."""
    return parquet_scan(spark, f"{tables_dir}/import_facts.parquet")


def silver_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table as Snappy-compressed Parquet and read it back."""
    return parquet_sink(
        load_silver(spark, tables_dir), new_scratch_path(spark, "parquet")
    )


def silver_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table to a CSV directory and read it back."""
    output_dir = new_scratch_path(spark, "csv")
    csv_sink(load_silver(spark, tables_dir), output_dir)
    return csv_scan(spark, output_dir, SILVER)


def averages_single_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the category averages to a single CSV file sorted by category and read it back."""
    output_dir = new_scratch_path(spark, "csv")
    averages_df = average_by_category(load_silver(spark, tables_dir))
    single_csv_sink(averages_df, output_dir, ["Category"])
    return lowercase_column_names(
        read_numbered_records(spark, output_dir, averages_df.schema)
    )


def trend_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each row of the yearly trend to a JSON object."""
    return to_json_documents(yearly_trend(load_silver(spark, tables_dir)))


def trend_documents_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the yearly trend to a document collection and read it back."""
    output_dir = new_scratch_path(spark, "documents")
    document_sink(yearly_trend(load_silver(spark, tables_dir)), output_dir)
    return lowercase_column_names(
        read_documents(spark, output_dir, YEARLY_TREND).drop("document")
    )
