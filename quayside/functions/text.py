"""String normalization expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper

from quayside.functions.columns import ColumnOrName


def normalize_key(column: ColumnOrName) -> Column:
    """Uppercase and trim a key so that case and padding variants group together."""
    return trim(upper(column))


def trim_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, preserving case, tabs and non-breaking spaces."""
    return trim(column)
