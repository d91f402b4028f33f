"""Read lake outputs into a common schema for reconciliation after a refresh."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.numbers import is_finite, round_measure, rounded_sum
from quayside.lake import Lake
from quayside.operators.marts import CATEGORY_AVERAGE, COUNTRY_TOTAL, YEARLY_TOTAL
from quayside.operators.rows import lowercase_column_names
from quayside.plans.warehouse import country_table_name
from quayside.runtime.filesystem import exists
from quayside.schemas import COUNTRY_MART, YEARLY_TREND
from quayside.sources.catalog import read_table
from quayside.sources.csv_files import read_stored_csv_as_text
from quayside.sources.csv_types import apply_types
from quayside.sources.documents import read_documents
from quayside.sources.parquet import parquet_scan

PUBLISHED_OUTPUTS = (
    "country_mart",
    "category_mart",
    "average_mart",
    "country_csv",
    "trend_csv",
    "documents",
    "catalog_table",
)
_DIMENSION_TYPES = {"yearnum": "int", "country": "string", "category": "string"}
# Grouping keys for each output that has its own directory.
_GROUP_KEYS_BY_OUTPUT = {
    "country_mart": ("country",),
    "category_mart": ("yearnum", "category"),
    "average_mart": ("category",),
    "country_csv": ("country",),
    "trend_csv": ("yearnum", "country", "category"),
    "documents": ("country",),
}


def read_output(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Read `silver` or one of `PUBLISHED_OUTPUTS` as year, country, category and value; missing dimensions are null."""
    read_fn, measure = {
        "silver": (lambda: parquet_scan(spark, lake.silver), "foodvalue"),
        "country_mart": (lambda: parquet_scan(spark, lake.country_mart), COUNTRY_TOTAL),
        "category_mart": (
            lambda: parquet_scan(spark, lake.category_mart),
            YEARLY_TOTAL,
        ),
        "average_mart": (
            lambda: parquet_scan(spark, lake.average_mart),
            CATEGORY_AVERAGE,
        ),
        "country_csv": (
            lambda: apply_types(
                read_stored_csv_as_text(spark, lake.country_csv), COUNTRY_MART
            ),
            COUNTRY_TOTAL,
        ),
        "trend_csv": (
            lambda: apply_types(
                read_stored_csv_as_text(spark, lake.trend_csv), YEARLY_TREND
            ),
            YEARLY_TOTAL,
        ),
        "documents": (
            lambda: read_documents(spark, lake.documents, COUNTRY_MART),
            COUNTRY_TOTAL,
        ),
        "catalog_table": (
            lambda: read_table(spark, country_table_name(lake.database)),
            COUNTRY_TOTAL,
        ),
    }[name]
    df = lowercase_column_names(read_fn())
    dimensions = [
        (
            col(dimension)
            if dimension in df.columns
            else lit(None).cast(data_type).alias(dimension)
        )
        for dimension, data_type in _DIMENSION_TYPES.items()
    ]
    return df.select(
        lit(name).alias("output_name"),
        *dimensions,
        col(measure).alias("value_millionusd"),
    )


def read_outputs(
    spark: SparkSession, lake: Lake, names: Sequence[str] = PUBLISHED_OUTPUTS
) -> DataFrame:
    """Read the named outputs and union their rows."""
    return reduce(DataFrame.union, (read_output(spark, lake, name) for name in names))


def control_totals(
    spark: SparkSession, lake: Lake, names: Sequence[str] = PUBLISHED_OUTPUTS
) -> DataFrame:
    """Return the row count and sum of stored values for each named output."""
    totals = (
        read_output(spark, lake, name).agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            zeroifnull(rounded_sum("value_millionusd")).alias("value_sum"),
        )
        for name in names
    )
    return reduce(DataFrame.union, totals)


def _recompute_outputs(silver: DataFrame) -> DataFrame:
    """Compute the unrounded `exact` value for every output and group in a single scan of silver."""
    subtotals = silver.groupBy(*_DIMENSION_TYPES).agg(
        F.sum("foodvalue").alias("amount"), count("*").alias("rows")
    )
    grouping_sets = [
        struct(
            lit(name).alias("output_name"),
            *(
                when(lit(dimension in keys), col(dimension)).alias(dimension)
                for dimension in _DIMENSION_TYPES
            ),
        )
        for name, keys in _GROUP_KEYS_BY_OUTPUT.items()
    ]
    divisor = when(col("output_name") == "average_mart", F.sum("rows")).otherwise(1)
    exploded = subtotals.select("amount", "rows", inline(array(*grouping_sets)))
    return exploded.groupBy("output_name", *_DIMENSION_TYPES).agg(
        (F.sum("amount") / divisor).alias("exact")
    )


def audit_lake_outputs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile stored marts, CSV exports and documents against the current silver data. Read-only.

    Each group is marked `missing`, `surplus`, `stale` (including duplicates) or `ok`. If an output was
    never built, all its groups are `missing`. Documents are audited only when stored as JSON Lines.
    """
    output_names = [
        name
        for name in _GROUP_KEYS_BY_OUTPUT
        if name != "documents" or lake.document_format == "json"
    ]
    expected = _recompute_outputs(parquet_scan(spark, lake.silver)).filter(
        col("output_name").isin(output_names)
    )
    combined = expected.withColumn("value_millionusd", lit(None).cast("double"))
    for name in output_names:
        if exists(spark, getattr(lake, name)):
            combined = combined.unionByName(
                read_output(spark, lake, name), allowMissingColumns=True
            )
    stored = col("stored_value")
    exact = col("exact")
    stored_count = col("copies")
    groups = combined.groupBy("output_name", *_DIMENSION_TYPES).agg(
        F.max("value_millionusd").alias("stored_value"),
        F.max(exact).alias("exact"),
        count_if(exact.isNull()).alias("copies"),
    )
    # Floating-point sums depend on summation order, so a rebuild may round a tie in either direction.
    within_tolerance = is_finite(exact) & (
        F.abs(stored - exact) <= 0.005 + 1e-9 + 1e-15 * F.abs(exact)
    )
    status = (
        when(stored_count == 0, "missing")
        .when(exact.isNull(), "surplus")
        .when((stored_count == 1) & (stored == col("expected_value")), "ok")
        .otherwise("stale")
    )
    compared = groups.withColumn(
        "expected_value", round_measure(when(within_tolerance, stored).otherwise(exact))
    )
    return compared.withColumn("status", status).drop("exact", "copies")
