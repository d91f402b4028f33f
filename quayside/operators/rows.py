"""Projections and filters. Column names are case-insensitive, as in Spark SQL."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.functions.columns import ColumnOrName, as_column


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns, preserving their position and the case of their names."""
    original_names = {name.lower(): name for name in df.columns}
    missing = [name for name in exprs if name.lower() not in original_names]
    if missing:
        raise ValueError(f"Columns {missing} are missing; the table has {df.columns}")
    return df.withColumns(
        {original_names[name.lower()]: expr for name, expr in exprs.items()}
    )


def select_as(df: DataFrame, aliases: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select one column per entry in `aliases`, which maps output names to source columns."""
    return df.select(
        [as_column(source).alias(name) for name, source in aliases.items()]
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Empty strings and infinite values are kept."""
    return df.dropna(subset=list(columns))


def exclude_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Drop rows whose `column` is one of `values`, or null."""
    return df.filter(col(column).isNotNull() & ~col(column).isin(list(values)))


def filter_by_values(df: DataFrame, column: str, *values: object) -> DataFrame:
    """Keep rows whose `column` exactly matches one of `values`."""
    return df.filter(col(column).isin(*values))


def exclude_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose `column` matches a SQL LIKE pattern, or is null."""
    return df.filter(~col(column).like(pattern))
