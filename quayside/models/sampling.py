"""Samples of the silver table, with per-row sampling weights for estimating population totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, rand

from quayside.functions.numbers import is_finite
from quayside.operators.joins import spread_join
from quayside.operators.ordering import top_k_per_group
from quayside.runtime.scratch import materialise
from quayside.schemas import FIGURE_COLUMNS
from quayside.sources.parquet import parquet_sink


def draw_value_sample(
    silver: DataFrame, path: str, certain_from: float = 1000.0, seed: int = 1
) -> DataFrame:
    """Write and return a sample with probability proportional to absolute value, reaching 1 at `certain_from`."""
    inclusion_prob = least(F.abs("foodvalue") / certain_from, lit(1.0))
    sample = silver.filter(is_finite("foodvalue")).filter(rand(seed) < inclusion_prob)
    return parquet_sink(sample.withColumn("weight", 1 / inclusion_prob), path)


def estimate_country_totals(sample: DataFrame) -> DataFrame:
    """Compute unbiased (Horvitz-Thompson) estimates of the country mart from a weighted sample."""
    return sample.groupBy("country").agg(
        count("*").alias("sampled_rows"),
        F.sum(col("foodvalue") * col("weight")).alias("estimated_total"),
    )


def stratified_sample(
    silver: DataFrame, rows_per_stratum: int = 20, seed: int = 1
) -> DataFrame:
    """Draw an equal-sized audit sample from each year and category, without replacement.

    Each row gets a random sort key and the lowest keys are selected. Keys above a rejection threshold are
    dropped before sorting (Meng, "Scalable simple random sampling and stratified sampling", 2013); the
    probability that this undersamples a stratum is below 1e-50.
    """
    facts = silver.select("record_id", *FIGURE_COLUMNS)
    strata_cols = ["yearnum", "category"]
    stratum_sizes = materialise(
        facts.groupBy(strata_cols).agg(count("*").alias("stratum_rows")), "strata"
    )
    with_random_key = spread_join(
        facts.withColumn("lot", rand(seed)), stratum_sizes, strata_cols
    )
    candidates = with_random_key.filter(
        col("lot") * col("stratum_rows") < 4 * rows_per_stratum + 150
    )
    sample = top_k_per_group(
        candidates, strata_cols, ["lot"], rows_per_stratum, "draw"
    ).drop("lot", "draw")
    return sample.withColumn(
        "weight", col("stratum_rows") / least("stratum_rows", lit(rows_per_stratum))
    )
