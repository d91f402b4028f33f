"""Sorting, previews and top-k reports. The remaining columns break ties, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quayside.functions.columns import ColumnOrName, quoted
from quayside.functions.numbers import to_decimal
from quayside.operators.rows import exclude_like, select_as

# Published name of the amount column in a top-k report.
REPORT_VALUE = "Millones_USD"


def _other_columns(df: DataFrame, *exclude: str) -> list[str]:
    excluded_names = {name.lower() for name in exclude}
    return [quoted(name) for name in df.columns if name.lower() not in excluded_names]


def sort_by_measure(df: DataFrame, measure: str) -> DataFrame:
    """Sort by `measure` descending, with nulls last."""
    return df.orderBy(desc(measure), *_other_columns(df, measure))


def sort_within_period(df: DataFrame, period: str, measure: str) -> DataFrame:
    """Sort by `period` ascending, then by `measure` descending."""
    return df.orderBy(period, desc(measure), *_other_columns(df, period, measure))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` ascending, with nulls first and strings in code point order."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """Return the top `k` rows by `measure`. Each task keeps only `k` rows, avoiding a full sort."""
    return sort_by_measure(df, measure).limit(k)


def top_k_report(
    df: DataFrame, key: str, measure: str, exclude_pattern: str, k: int = 5
) -> DataFrame:
    """Return the top `k` keys that are NOT LIKE `exclude_pattern`, with fixed-point amounts.

    Ranking uses the original measure, so an amount that overflows the decimal type is null but keeps its rank.
    """
    top_rows = top_k(
        exclude_like(df, key, exclude_pattern).select(key, measure), measure, k
    )
    return select_as(top_rows, {key: key, REPORT_VALUE: to_decimal(measure)})


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each group to `k` rows per task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return `n` arbitrary rows as a preview. The scan stops once enough rows are found."""
    return df.limit(n)
