"""Null-safe equi-joins, salting for skewed keys, and lookups that use predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from quayside.functions.columns import quoted
from quayside.runtime.scratch import materialise_with_metric

ROWS_PER_TASK = 50_000

# Salt at most this many of the hottest keys, to bound the size of the broadcast table.
# Any other key holds less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_TASK = 50
_MAX_PUSHDOWN_RANGES = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as they do in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_key_skew(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Sample `df` to find keys exceeding `rows_per_task`, with their salt bucket counts in `_pieces`."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = least(
        ceil(count("*") / (fraction * rows_per_task)), lit(num_partitions)
    ).cast("int")
    bucket_counts = (
        df.select(keys)
        .sample(fraction, seed=1)
        .groupBy(keys)
        .agg(num_buckets.alias("_pieces"))
    )
    return bucket_counts.filter(col("_pieces") > 1)


def has_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> bool:
    """Estimate whether any key exceeds `rows_per_task`. If not, any subset of `df` can join on `keys` unsalted."""
    return _estimate_key_skew(df, list(keys), rows_per_task).count() > 0


def _find_hot_keys(
    df: DataFrame, keys: list[str], rows_per_task: int
) -> DataFrame | None:
    top_keys = (
        _estimate_key_skew(df, keys, rows_per_task)
        .orderBy(desc("_pieces"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys, num_hot_keys = materialise_with_metric(top_keys, "hot-keys", count("*"))
    return hot_keys if num_hot_keys else None


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(df, broadcast(hot_keys), keys, "left").fillna(1, ["_pieces"])


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    # Derive the salt from the input partition ID so that it is deterministic across task retries.
    return (
        _with_salt_counts(df, hot_keys, keys)
        .withColumn(salt_col, spark_partition_id() % col("_pieces"))
        .drop("_pieces")
    )


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, list[str]]:
    """Split hot keys into task-sized groups. Return the DataFrame and `keys`, both with a salt column if needed."""
    hot_keys = _find_hot_keys(df, list(keys), rows_per_task)
    return (
        (df, list(keys))
        if hot_keys is None
        else (_add_salt(df, hot_keys, list(keys), "_salt"), [*keys, "_salt"])
    )


def _salt_join_inputs(
    skewed: DataFrame,
    other: DataFrame,
    keys: list[str],
    salt_col: str,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `skewed` and replicate the matching rows of `other` to every salt bucket."""
    hot_keys = _find_hot_keys(skewed, keys, rows_per_task)
    if hot_keys is None:
        return skewed, other, keys
    replicated = _with_salt_counts(other, hot_keys, keys).withColumn(
        salt_col, explode(sequence(lit(0), col("_pieces") - 1))
    )
    return (
        _add_salt(skewed, hot_keys, keys, salt_col),
        replicated.drop("_pieces"),
        [*keys, salt_col],
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_right: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    rows_per_key: int | None = None,
) -> DataFrame:
    """Perform a `null_safe_join` that handles arbitrary key skew on the left side.

    Hot keys are detected by sampling and then salted. Spark still broadcasts a side that it knows is small.
    Adaptive query execution alone is not enough: it measures compressed size, so it misses millions
    of identical rows. With `hot_right` (inner joins only), the right side is salted too. Sampling the left
    side is skipped if `rows_per_key`, a caller-supplied upper bound for that side, is within `rows_per_task`.
    """
    if hot_right and how != "inner":
        raise ValueError("Only an inner join can be salted on both sides")
    join_keys = list(keys)
    if rows_per_key is None or rows_per_key > rows_per_task:
        left, right, join_keys = _salt_join_inputs(
            left, right, join_keys, "_left_salt", rows_per_task
        )
    if hot_right:
        right, left, join_keys = _salt_join_inputs(
            right, left, join_keys, "_right_salt", rows_per_task
        )
        # Force a sort-merge join: duplicates compress well, so a large side can look small enough to broadcast.
        right = right.hint("merge")
    return null_safe_join(left, right, join_keys, how).drop("_left_salt", "_right_salt")


def around_keys(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter `table` to a few ranges of the integer `column` that cover all its values in `keys`.

    The range predicates are pushed down, so scanning a table sorted by `column` skips data far from the keys.
    """
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    if min_key is None:
        return table.limit(0)
    bucket = floor(col(column) / ((max_key - min_key) // _MAX_PUSHDOWN_RANGES + 1))
    ranges = (
        keys.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    name = quoted(column)
    return table.filter(
        " OR ".join(
            f"({name} >= {low} AND {name} <= {high})" for _, low, high in sorted(ranges)
        )
    )
