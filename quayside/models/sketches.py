"""Approximate distinct counts and percentiles using bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from quayside.sources.parquet import parquet_sink


def build_commodity_sketches(
    silver: DataFrame, path: str, precision: int = 13
) -> DataFrame:
    """Write and return a HyperLogLog sketch of commodities per country and year.

    A sketch has 2 ** `precision` registers; 13 means at most 8 kB and an error of about 1.2%.
    """
    # Hash the names because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("commodity"), precision).alias("sketch")
    valid_df = silver.filter(col("commodity").isNotNull())
    return parquet_sink(valid_df.groupBy("country", "yearnum").agg(sketch), path)


def distinct_commodities(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct commodity counts per country from stored sketches."""
    cumulative_window = Window.partitionBy("country").orderBy("yearnum")
    return sketches.select(
        "country",
        "yearnum",
        hll_sketch_estimate("sketch").alias("year_commodities"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "commodities_to_date"
        ),
    )


def approx_value_percentiles(silver: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 per year and category, with a rank error of at most n / `accuracy`."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "foodvalue", [percentile / 100 for percentile in percentiles], accuracy
    )
    return silver.groupBy("yearnum", "category").agg(
        count("*").alias("fact_rows"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
