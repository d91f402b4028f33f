"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, unix_date

from quayside.functions.columns import ColumnOrName, as_column

# Writer options that preserve microseconds; Spark's text formats default to millisecond precision.
EXACT_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def time_bucket(column: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned bucket, with `interval` truncated to whole days."""
    if interval.days < 1:
        raise ValueError("A time slot must be at least one day long")
    return floor(unix_date(as_column(column).cast("date")) / interval.days)
