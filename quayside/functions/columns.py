"""Helpers for column references, identifier quoting and hash bucketing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a name as a single Spark identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def hash_bucket(keys: Iterable[ColumnOrName], n_buckets: Column | int) -> Column:
    """Hash the keys to a deterministic bucket id from 0 to `n_buckets` - 1."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def prevent_inlining(column: Column) -> Column:
    """Wrap an expensive expression so that Spark does not inline and re-evaluate it in each downstream filter."""
    return explode(array(column))
