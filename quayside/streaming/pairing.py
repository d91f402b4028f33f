"""Streaming join of monetary values with their separately reported quantities."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import time_bucket
from quayside.operators.cleaning import ALL_UNIT_RULES, MONEY, clean
from quayside.operators.joins import has_hot_keys, spread_join
from quayside.runtime.scratch import scratch_scope
from quayside.streaming.runner import (
    StreamRun,
    append_batch,
    for_each_batch_single_pass,
)

_JOIN_KEYS = ["commodity", "country", "yearnum"]
_INTERVALS_PER_TIME_BUCKET = 12


def _join_money_and_quantities(
    money_source_df: DataFrame,
    quantity_source_df: DataFrame,
    tolerance: timedelta,
    use_salting: bool,
) -> DataFrame:
    """Join money rows from one input to quantity rows from the other that were reported within `tolerance`.

    The join key includes a time bucket to avoid comparing distant rows. A quantity is shuffled once per
    bucket that its match interval overlaps. Buckets span many intervals, so few rows are shuffled twice.
    When skew requires salting, buckets shrink to one interval to reduce the number of comparisons.
    """
    bucket_width = 2 * tolerance * (1 if use_salting else _INTERVALS_PER_TIME_BUCKET)
    money_df = money_source_df.filter(col("uom") == MONEY).select(
        *_JOIN_KEYS,
        time_bucket("reported_at", bucket_width).alias("slot"),
        col("record_id").alias("value_record_id"),
        col("foodvalue").alias("value_millionusd"),
        col("reported_at").alias("valued_at"),
    )
    lower_bound = col("reported_at") - lit(tolerance)
    upper_bound = col("reported_at") + lit(tolerance)
    overlapping_buckets = array_distinct(
        array(
            time_bucket(lower_bound, bucket_width),
            time_bucket(upper_bound, bucket_width),
        )
    )
    quantities_df = (
        quantity_source_df.filter(col("uom") != MONEY)
        .withColumn("slot", explode(overlapping_buckets))
        .withColumnsRenamed(
            {"record_id": "quantity_record_id", "foodvalue": "quantity"}
        )
    )
    join_keys = [*_JOIN_KEYS, "slot"]
    joined_df = (
        spread_join(money_df, quantities_df, join_keys, hot_right=True)
        if use_salting
        else money_df.join(quantities_df, join_keys)
    )
    matched_df = joined_df.filter(col("valued_at").between(lower_bound, upper_bound))
    return matched_df.select(
        *_JOIN_KEYS,
        "value_record_id",
        "value_millionusd",
        "quantity_record_id",
        "uom",
        "quantity",
    )


def find_pairs_completed_in_batch(
    figures_df: DataFrame, batch_id: int, tolerance: timedelta
) -> DataFrame:
    """Return the pairs whose later-arriving row is in batch `batch_id` of `figures_df`.

    New money rows join all quantities, and earlier money rows join new quantities, so one side of each join
    is the current batch. The other side is pruned to the batch's time range plus or minus `tolerance`.
    Those rows are sampled once for hot keys to decide whether to salt both joins.
    """
    batch_col = col("batch_no")
    reported_at = col("reported_at")
    batch_df = figures_df.filter(batch_col == batch_id)
    bounds_df = batch_df.agg(
        (F.min(reported_at) - lit(tolerance)).cast("string"),
        (F.max(reported_at) + lit(tolerance)).cast("string"),
    )
    lower_bound, upper_bound = (
        lit(bound).cast(batch_df.select(reported_at).schema[0].dataType)
        for bound in bounds_df.first()
    )
    candidates_df = figures_df.filter(
        reported_at.between(lower_bound, upper_bound) & (batch_col <= batch_id)
    )
    use_salting = has_hot_keys(candidates_df, _JOIN_KEYS)
    return _join_money_and_quantities(
        batch_df, candidates_df, tolerance, use_salting
    ).union(
        _join_money_and_quantities(
            candidates_df.filter(batch_col < batch_id), batch_df, tolerance, use_salting
        )
    )


def stream_pair_value_quantity(
    raw: DataFrame, path: str, run: StreamRun, within_days: int = 14
) -> StreamingQuery:
    """Append each pair of monetary value and quantity to `path` once both have arrived.

    Late data must still be matched, so cleaned rows are appended to a history table in the checkpoint directory,
    sorted by `reported_at`, and each batch is joined against it. That table is the only copy of those rows.
    """
    spark = raw.sparkSession
    tolerance = timedelta(days=within_days)
    history_path = f"{run.checkpoint}/figures"

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.sortWithinPartitions("reported_at"), history_path, batch_id, "zstd"
        )
        figures_df = spark.read.schema(batch_df.schema).parquet(history_path)
        with scratch_scope(spark):
            append_batch(
                find_pairs_completed_in_batch(figures_df, batch_id, tolerance),
                path,
                batch_id,
            )

    valid_df = clean(raw, ALL_UNIT_RULES).dropna(subset=["commodity", "reported_at"])
    return for_each_batch_single_pass(
        valid_df.select(*_JOIN_KEYS, "record_id", "uom", "foodvalue", "reported_at"),
        append_pairs,
        run,
    )
