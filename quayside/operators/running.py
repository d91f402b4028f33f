"""Window calculations that scale to large or skewed groups.

A window function processes each group in a single task. These operators first range-partition the
rows into similarly sized partitions, run the window within each one, and use small per-partition
aggregates to propagate counts, sums and lag/lead values across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quayside.functions.columns import ColumnOrName
from quayside.runtime.scratch import materialise

_GROUP, _SLICE = "_group", "_slice"


def _materialise_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add range partition IDs and materialise the result, as recomputing would sample different boundaries."""
    # Structs compare null fields as equal, so joins on the group key are null-safe.
    group_key = struct(*keys) if keys else lit(0)
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialise(
        partitioned.withColumns({_GROUP: group_key, _SLICE: spark_partition_id()}),
        "slices",
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute cumulative sums of `measures`, sorted by `order_by` and grouped by `keys` (global if empty).

    Each name in `measures` becomes a column with the sum up to and including the current row, and
    `<name>_total` holds the sum over the whole group.
    """
    partitioned = _materialise_range_partitions(df, keys, order_by)
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(_GROUP, _SLICE).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = subtotals.select(
        _GROUP,
        _SLICE,
        struct(
            *(
                zeroifnull(F.sum(name).over(prior_window)).alias(name)
                for name in measures
            )
        ).alias("_before"),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )
    local_window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col("_before")[name] + F.sum(expr).over(local_window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(offsets, [_GROUP, _SLICE])
        .withColumns(sums)
        .drop(_GROUP, _SLICE, "_before")
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and its `previous` and `next` row.

    `previous` and `next` are structs of `order_by` and `columns`, null at the group boundaries.
    `order_by` sorts ascending and must uniquely identify the rows within a group.
    """
    partitioned = _materialise_range_partitions(df, keys, order_by)
    row_struct = struct(*order_by, *columns)
    partition_stats = partitioned.groupBy(_GROUP, _SLICE).agg(
        count("*").alias("size"),
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    boundaries = partition_stats.select(
        _GROUP,
        _SLICE,
        (F.sum("size").over(group_window) - col("size")).alias("_before"),
        lag("last").over(group_window).alias("previous"),
        lead("first").over(group_window).alias("next"),
    ).filter(col("previous").isNotNull() | col("next").isNotNull())
    local_window = Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)
    return partitioned.join(boundaries, [_GROUP, _SLICE], "left").select(
        *df.columns,
        (zeroifnull("_before") + row_number().over(local_window)).alias("position"),
        coalesce(lag(row_struct).over(local_window), "previous").alias("previous"),
        coalesce(lead(row_struct).over(local_window), "next").alias("next"),
    )
