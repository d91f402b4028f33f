"""Jobs that export lake tables to dashboards and document stores."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct

from quayside.functions.columns import ColumnOrName
from quayside.functions.numbers import round_measure, rounded_sum, to_decimal
from quayside.lake import Lake
from quayside.operators import marts
from quayside.operators.ordering import sample_rows, top_k
from quayside.plans.layers import TableReport
from quayside.runtime.filesystem import require_disjoint_paths
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.runtime.session import create_local_df
from quayside.sources.csv_files import single_csv_sink, read_stored_csv_as_text
from quayside.sources.csv_types import apply_types
from quayside.sources.documents import document_sink
from quayside.sources.parquet import parquet_scan

log = logging.getLogger(__name__)

# Fields of an exported fact document, in output order and casing.
FACT_FIELDS = (
    "record_id",
    "Commodity",
    "Country",
    "UOM",
    "Category",
    "YearNum",
    "FoodValue",
    "footnote",
)
_EXPORT_SUMMARY_SCHEMA = (
    "export_name string, sample_no int, yearnum int, country string, category string, value_millionusd double, "
    "row_count bigint, schema_text string"
)


def _format_as_decimal(mart: DataFrame, measure: str) -> DataFrame:
    """Format a measure as 12345678.90, which spreadsheets parse more reliably than 1.23456789E7."""
    fixed_point = to_decimal(measure, precision=38).cast("string")
    return mart.withColumn(measure, coalesce(fixed_point, col(measure).cast("string")))


def _export_csv(
    mart: DataFrame, measure: str, path: str, order: Sequence[ColumnOrName]
) -> TableReport:
    row_count = single_csv_sink(_format_as_decimal(mart, measure), path, order)
    exported = apply_types(
        read_stored_csv_as_text(mart.sparkSession, path), mart.schema
    )
    return TableReport(row_count, exported.schema, sample_rows(exported).collect())


def export_country_csv(spark: SparkSession, lake: Lake) -> TableReport:
    """Export the country mart as one CSV file, largest total first; report its row count, schema and first rows."""
    require_disjoint_paths(spark, lake.country_mart, lake.country_csv)
    mart = parquet_scan(spark, lake.country_mart).select("Country", marts.COUNTRY_TOTAL)
    order = [col(marts.COUNTRY_TOTAL).cast("double").desc(), "Country"]
    return _export_csv(mart, marts.COUNTRY_TOTAL, lake.country_csv, order)


def export_trend_csv(spark: SparkSession, lake: Lake) -> TableReport:
    """Export silver totals by year, country and category as one sorted CSV file and return a report."""
    require_disjoint_paths(spark, lake.silver, lake.trend_csv)
    trend = marts.yearly_trend(parquet_scan(spark, lake.silver))
    return _export_csv(trend, marts.YEARLY_TOTAL, lake.trend_csv, marts.TREND_KEYS)


def publish_documents(spark: SparkSession, lake: Lake) -> TableReport:
    """Overwrite the collection with one document per country; report the count and the top countries by total.

    The mart is materialised before the collection is modified, so a corrupt mart cannot cause data loss.
    """
    require_disjoint_paths(spark, lake.country_mart, lake.documents)
    with scratch_scope(spark):
        mart = parquet_scan(spark, lake.country_mart).select(
            "Country", marts.COUNTRY_TOTAL
        )
        documents = materialise(mart, "documents")
        document_count = document_sink(
            documents, lake.documents, lake.document_format, **lake.document_options
        )
        log.info("Published %d documents to %s", document_count, lake.documents)
        return TableReport(
            document_count,
            documents.schema,
            top_k(documents, marts.COUNTRY_TOTAL).collect(),
        )


def describe_exports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Run the trend and document exports, and return sample rows from each with its row count and schema.

    An empty export is represented by one row with `sample_no` 0.
    """
    reports = {
        "trend_csv": export_trend_csv(spark, lake),
        "documents": publish_documents(spark, lake),
    }
    rows = []
    for name, report in reports.items():
        for sample_no, record in list(enumerate(map(Row.asDict, report.sample), 1)) or [
            (0, {})
        ]:
            values = map(record.get, (*marts.TREND_KEYS, report.schema.names[-1]))
            rows.append((name, sample_no, *values, report.rows, report.schema_text))
    return create_local_df(spark, rows, _EXPORT_SUMMARY_SCHEMA)


def export_fact_documents(
    silver: DataFrame,
    target: str,
    format: str = "json",
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite a collection with one flat document per silver row and return the number written."""
    silver_columns = {name.lower() for name in silver.columns}
    fields = [
        col(name).alias(name) for name in FACT_FIELDS if name.lower() in silver_columns
    ]
    return document_sink(silver.select(fields), target, format, **(options or {}))


def build_commodity_profiles(silver: DataFrame) -> DataFrame:
    """Build one nested row per commodity with its `total` and `suppliers`, each with a total and `years`.

    Rows are aggregated before nesting, so a profile's size depends only on the number of countries and years.
    """
    yearly_totals = (
        silver.filter(col("commodity").isNotNull())
        .groupBy("commodity", "country", "yearnum")
        .agg(F.sum("foodvalue").alias("amount"))
    )
    year_struct = struct(
        col("yearnum").alias("yearnum"), round_measure("amount").alias("total")
    )
    supplier_totals = (
        yearly_totals.repartition("commodity")
        .groupBy("commodity", "country")
        .agg(
            F.sum("amount").alias("amount"),
            sort_array(collect_list(year_struct)).alias("years"),
        )
    )
    total = round_measure("amount")
    supplier_struct = struct(
        col("country").alias("country"), total.alias("total"), "years"
    )
    largest_first = sort_array(
        collect_list(struct((-total).alias("place"), supplier_struct.alias("supplier")))
    )
    return supplier_totals.groupBy("commodity").agg(
        rounded_sum("amount").alias("total"),
        largest_first["supplier"].alias("suppliers"),
    )


def export_commodity_profiles(
    silver: DataFrame,
    target: str,
    format: str = "json",
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite a collection with one nested document per commodity and return the number written."""
    return document_sink(
        build_commodity_profiles(silver), target, format, **(options or {})
    )
