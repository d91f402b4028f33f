"""Jobs that build the medallion layers: ingest into bronze, clean into silver, aggregate into gold.

Each job overwrites its output, so it is idempotent, and propagates any failure to the caller.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from quayside.functions.numbers import rounded_sum
from quayside.lake import Lake
from quayside.operators import marts
from quayside.operators.cleaning import MONEY_RULES, TONNES, CleaningRules, clean
from quayside.operators.ordering import sample_rows, top_k
from quayside.runtime.filesystem import (
    read_json_metadata,
    require_disjoint_paths,
    write_record,
)
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import FIGURE_COLUMNS
from quayside.sources.csv_files import (
    csv_sink,
    read_csv_as_text,
    read_stored_csv_as_text,
)
from quayside.sources.csv_types import apply_types, inferred_schema, observe_kinds
from quayside.sources.parquet import parquet_scan, parquet_sink

log = logging.getLogger(__name__)

BRONZE_COMPRESSION = "gzip"
_BRONZE_SCHEMA_FILE = "_types.json"


@dataclass(frozen=True)
class BronzeReport:
    """Row count and schema of the data ingested into bronze."""

    rows: int
    schema: StructType


@dataclass(frozen=True)
class TableReport:
    """Row count, schema and sample rows of a job's output."""

    rows: int
    schema: StructType
    sample: list[Row]

    @property
    def schema_text(self) -> str:
        """The schema as comma-separated `name type` pairs, in column order."""
        return ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )


def ingest_bronze(
    spark: SparkSession,
    source: str,
    lake: Lake,
    schema: StructType | None = None,
    encoding: str = "utf-8",
    compression: str = BRONZE_COMPRESSION,
) -> BronzeReport:
    """Land a headered CSV file or folder as bronze and report how many rows arrived.

    Every row is kept. Text loses its outer padding and empty text becomes null; nothing else is
    respelled. Unless `schema` gives the column types, they are inferred while bronze is written, and
    either way stored beside it. A malformed source is refused before the old bronze is touched.
    Bronze is headered CSV in gzip files, or in plain ones with the `compression` "none".
    """
    require_disjoint_paths(spark, source, lake.bronze)
    with scratch_scope(spark):
        raw, type_observation = read_csv_as_text(spark, source, encoding), Observation()
        if schema is None:
            raw = observe_kinds(raw, type_observation)
        row_count = csv_sink(raw, lake.bronze, strip=True, compression=compression)
    if schema is None:
        schema = inferred_schema(raw, type_observation.get)
    write_record(spark, f"{lake.bronze}/{_BRONZE_SCHEMA_FILE}", schema.jsonValue())
    log.info("Landed %d rows in %s", row_count, lake.bronze)
    return BronzeReport(row_count, schema)


def read_bronze(
    spark: SparkSession, lake: Lake, schema: StructType | None = None
) -> DataFrame:
    """Read bronze, leaving `FIGURE_COLUMNS` as raw strings for cleaning and casting the other columns.

    Types come from `schema`, falling back to the schema stored at ingestion and then to inference.
    """
    raw = read_stored_csv_as_text(spark, lake.bronze)
    if schema is None:
        stored_schema = read_json_metadata(
            spark, f"{lake.bronze}/{_BRONZE_SCHEMA_FILE}"
        )
        schema = (
            StructType.fromJson(stored_schema)
            if stored_schema
            else inferred_schema(raw)
        )
    return apply_types(
        raw,
        StructType(
            [field for field in schema if field.name.lower() not in FIGURE_COLUMNS]
        ),
    )


def build_silver(
    spark: SparkSession,
    lake: Lake,
    rules: CleaningRules = MONEY_RULES,
    schema: StructType | None = None,
) -> TableReport:
    """Cast, normalise and filter bronze into silver, and report its row count, schema and five sample rows."""
    require_disjoint_paths(spark, lake.bronze, lake.silver)
    silver = parquet_sink(clean(read_bronze(spark, lake, schema), rules), lake.silver)
    report = TableReport(silver.count(), silver.schema, sample_rows(silver).collect())
    log.info(
        "Wrote %s as %s; sample: %s", lake.silver, report.schema_text, report.sample
    )
    return report


def preview_silver(spark: SparkSession, lake: Lake, rows: int = 5) -> DataFrame:
    """Return sample rows from the stored silver table."""
    return sample_rows(parquet_scan(spark, lake.silver), rows)


def build_kpi_marts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write the marts by country and by year and category, and return the top five countries by total.

    Silver is scanned once to compute unrounded subtotals, from which both marts are aggregated.
    """
    require_disjoint_paths(spark, lake.silver, lake.country_mart, lake.category_mart)
    grouped = parquet_scan(spark, lake.silver).groupBy(*marts.TREND_KEYS)
    with scratch_scope(spark):
        subtotals = materialise(
            grouped.agg(F.sum("foodvalue").alias("foodvalue")), "subtotals"
        )
        by_country = parquet_sink(marts.total_by_country(subtotals), lake.country_mart)
        parquet_sink(marts.total_by_year_category(subtotals), lake.category_mart)
    top_countries = top_k(by_country, marts.COUNTRY_TOTAL)
    log.info("Largest countries: %s", dict(top_countries.collect()))
    return top_countries


def build_average_mart(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write the mart of average import value per category, and return it."""
    require_disjoint_paths(spark, lake.silver, lake.average_mart)
    return parquet_sink(
        marts.average_by_category(parquet_scan(spark, lake.silver)), lake.average_mart
    )


def build_quantity_mart(
    raw: DataFrame, lake: Lake, unit: str = TONNES, measure: str = "thousand_tonnes"
) -> DataFrame:
    """Write the mart of imported quantity by year, country and category, and return it.

    Silver only holds monetary values, so this cleans the raw data with the same rules but a different unit.
    """
    quantities = clean(raw, CleaningRules(units=(unit,)))
    mart = quantities.groupBy("yearnum", "country", "category").agg(
        count("*").alias("fact_rows"), rounded_sum("foodvalue").alias(measure)
    )
    return parquet_sink(mart, lake.quantity_mart)
