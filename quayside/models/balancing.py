"""Estimate each year's commodity-by-country values from its marginal totals by iterative proportional fitting.

Each year is a matrix with a row per commodity and a column per country. All years are fitted at once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    try_add,
    try_divide,
)

from quayside.functions.numbers import is_positive, round_measure, rounded_sum
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import materialise, materialise_with_metric

_ROW_KEYS = ["yearnum", "commodity"]
_COLUMN_KEYS = ["yearnum", "country"]
_CELLS_PER_TASK = 2_000_000
_ITERATIONS_PER_PLAN = 4

# Each factor row holds three numbers, so this limits the broadcast to about 10 MB.
MAX_BROADCAST_FACTORS = 200_000


def _marginal_targets(
    amounts: DataFrame, keys: list[str], axis: str
) -> tuple[DataFrame, int]:
    """Return one axis's positive targets and their count. Numeric ids avoid comparing names in each iteration."""
    targets = amounts.groupBy(*keys).agg(rounded_sum("amount").alias(f"{axis}_target"))
    targets_with_ids = targets.filter(is_positive(f"{axis}_target")).withColumn(
        f"{axis}_id", monotonically_increasing_id()
    )
    return materialise_with_metric(targets_with_ids, "margin", count("*"))


def _with_factors(
    cells: DataFrame, factors: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join each cell to its column factor, with a broadcast join if `use_broadcast` and a salted join otherwise."""
    return (
        cells.join(broadcast(factors), "column_id")
        if use_broadcast
        else spread_join(cells, factors, ["column_id"])
    )


def _fit_rows(cells: DataFrame) -> DataFrame:
    """Add `scaled`, the seed value rescaled so that each row sums to its target once column factors are applied."""
    row_sum = F.sum(col("seed_value") * col("factor")).over(
        Window.partitionBy("row_id")
    )
    scaled = col("seed_value") * try_divide(col("row_target"), row_sum)
    return cells.withColumn("scaled", scaled).drop("factor")


def _fit_columns(scaled_cells: DataFrame) -> DataFrame:
    """Compute the factor that makes each column's scaled cells sum to its target."""
    target = F.max("column_target")
    factor = try_divide(target, F.sum("scaled"))
    return scaled_cells.groupBy("column_id").agg(
        target.alias("column_target"), factor.alias("factor")
    )


def balance_trade_matrix(
    silver: DataFrame, sweeps: int = 20, broadcast_factors: int = MAX_BROADCAST_FACTORS
) -> DataFrame:
    """Scale the previous year's commodity-by-country totals to match each year's marginal totals.

    Each of the `sweeps` iterations fits the commodity totals, then the country totals. A balanced cell
    is its seed times a commodity factor and a country factor, so cells stay partitioned by commodity
    and only the country factors pass between iterations. If there are at most `broadcast_factors`, they
    are broadcast, which lets several iterations run as one query plan; the result is the same either way.
    """
    if sweeps < 1:
        raise ValueError("Balancing needs at least one sweep")
    groups = silver.filter(col("commodity").isNotNull()).groupBy(*_ROW_KEYS, "country")
    amounts = materialise(groups.agg(F.sum("foodvalue").alias("amount")), "amounts")
    (row_targets, _), (column_targets, n_columns) = _marginal_targets(
        amounts, _ROW_KEYS, "row"
    ), _marginal_targets(amounts, _COLUMN_KEYS, "column")
    use_broadcast = n_columns <= broadcast_factors

    seeds = amounts.withColumns(
        {"yearnum": try_add("yearnum", lit(1)), "seed_value": round_measure("amount")}
    )
    seeds_with_targets = spread_join(
        seeds.filter(is_positive("seed_value")), column_targets, _COLUMN_KEYS
    ).join(row_targets, _ROW_KEYS)
    cells, n_cells = materialise_with_metric(
        seeds_with_targets.drop("amount", "column_target"), "cells", count("*")
    )

    n_partitions = max(
        silver.sparkSession.sparkContext.defaultParallelism, n_cells // _CELLS_PER_TASK
    )
    cached_cells = (
        cells.drop(*_ROW_KEYS, "country")
        .repartition(n_partitions, "row_id")
        .sortWithinPartitions("row_id")
        .persist()
    )
    factors = column_targets.drop(*_COLUMN_KEYS).withColumn("factor", lit(1.0))

    def update_factors(previous_factors: DataFrame) -> DataFrame:
        return _fit_columns(
            _fit_rows(_with_factors(cached_cells, previous_factors, use_broadcast))
        )

    try:
        for remaining in reversed(range(sweeps - 1)):
            factors = update_factors(factors)
            if not use_broadcast or remaining % _ITERATIONS_PER_PLAN == 0:
                factors = materialise(factors, "factors")
        final_factors = materialise(
            update_factors(factors).drop("column_target"), "factors"
        )
    finally:
        cached_cells.unpersist()
    fitted = _with_factors(
        _fit_rows(_with_factors(cells, factors, use_broadcast)),
        final_factors,
        use_broadcast,
    )
    return fitted.select(
        *_ROW_KEYS,
        "country",
        "seed_value",
        (col("scaled") * col("factor")).alias("balanced_value"),
    )
