"""Restate historical values under current commodity codes.

A recoding splits one commodity's value equally among its successors in a given year. Each successor's
next recoding falls in a later year, so recodings form a DAG even if the commodity mappings contain
cycles. The allocation from each recoding to the final codes is resolved once by pointer doubling, in
a logarithmic number of passes over the edges, and the values are then reallocated in a single step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, struct

from quayside.functions.numbers import is_finite
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

# The commodity an amount is allocated to and the year of its next recoding (null if none remains).
_RECODING_KEYS = ["commodity_id", "next_year"]


def _with_next_recoding_year(
    df: DataFrame, recoding_years: DataFrame, after_year: Column
) -> DataFrame:
    joined = spread_join(df, recoding_years, ["commodity_id"], "left")
    return joined.withColumn(
        "next_year", array_min(F.filter("years", lambda year: year > after_year))
    ).drop("years")


def _reallocate_amounts(
    df: DataFrame,
    allocations: DataFrame,
    keys: list[str],
    rows_per_key: int | None = None,
) -> DataFrame:
    """Apply `allocations` to each `amount` with a pending recoding, then sum by `keys` and `_RECODING_KEYS`."""
    lookup = allocations.select("line", "year", struct(*_RECODING_KEYS, "amount")).toDF(
        *_RECODING_KEYS, "way"
    )
    is_pending = col("next_year").isNotNull()
    reallocated = spread_join(
        df.filter(is_pending), lookup, _RECODING_KEYS, rows_per_key=rows_per_key
    ).select(
        *keys,
        "way.commodity_id",
        "way.next_year",
        (col("amount") * col("way.amount")).alias("amount")
    )
    return (
        reallocated.unionByName(df.filter(~is_pending))
        .groupBy(*keys, *_RECODING_KEYS)
        .agg(F.sum("amount").alias("amount"))
    )


def _resolve_final_allocations(
    edges: DataFrame, recoding_years: DataFrame
) -> DataFrame:
    """Compute the fraction (`amount`) that each recoding (`line`, `year`) allocates to each final `commodity_id`."""
    source_keys = ["line", "year"]
    shares = edges.groupBy(*source_keys).agg((1 / count("*")).alias("amount"))
    allocations = _with_next_recoding_year(
        spread_join(edges, shares, source_keys), recoding_years, col("year")
    )
    while True:
        allocations, pending_count = materialise_with_metric(
            allocations, "ways", count("next_year")
        )
        if not pending_count:
            return allocations
        allocations = _reallocate_amounts(
            allocations, allocations, source_keys, pending_count
        )


def restate_recoded_commodities(silver: DataFrame, recodes: DataFrame) -> DataFrame:
    """Apply all later recodings to finite values and sum them by final commodity, country and year.

    An amount is reallocated at most once per recoding year. Commodities discontinued without a
    successor keep their amounts.
    """
    edges = recodes.selectExpr(
        "old_commodity_id AS line",
        "effective_year AS year",
        "new_commodity_id AS commodity_id",
    )
    edges = materialise(edges.dropna().distinct(), "links")
    recoding_years = (
        edges.groupBy("line").agg(collect_set("year")).toDF("commodity_id", "years")
    )
    recoding_years = materialise(recoding_years, "calendar")
    allocations = materialise_and_clean_up(
        silver.sparkSession,
        "ways",
        lambda: _resolve_final_allocations(edges, recoding_years),
    )
    keys = ["country", "yearnum"]
    totals = (
        silver.filter(is_finite("foodvalue"))
        .groupBy("commodity_id", *keys)
        .agg(F.sum("foodvalue").alias("amount"))
    )
    amounts = _with_next_recoding_year(
        materialise(totals, "amounts"), recoding_years, col("yearnum")
    )
    return _reallocate_amounts(amounts, allocations, keys).select(
        "commodity_id", *keys, col("amount").alias("restated_value")
    )
