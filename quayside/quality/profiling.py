"""Profile and validate deliveries before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from quayside.functions.columns import quoted
from quayside.schemas import FIGURE_COLUMNS
from quayside.sources.deliveries import parse_file_headers


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = FIGURE_COLUMNS
) -> DataFrame:
    """Count each string column's null, blank, padded and mis-encoded values, and find its most frequent value.

    A single scan computes the value counts. All metrics are exact and derived from those counts.
    """
    column_names = explode(lit(list(columns))).alias("column_name")
    zero_counts = raw.sparkSession.range(1).select(
        column_names, lit(None).cast("string"), lit(0)
    )
    value_counts = (
        raw.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .union(zero_counts)
    )
    value, row_count = col("value"), col("rows")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    is_blank = trim(value) == ""
    most_frequent = F.min(when(value.isNotNull(), struct(-row_count, value, row_count)))
    return value_counts.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(is_blank).alias("blank_rows"),
        count_rows_where(~is_blank & (trim(value) != value)).alias("padded_rows"),
        count_rows_where(value.contains("\N{REPLACEMENT CHARACTER}")).alias(
            "damaged_rows"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(most_frequent["rows"]).alias("top_rows"),
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count the non-null and null values in each column. An empty input returns no rows."""
    not_null_flags = df.select(
        [col(quoted(name)).isNotNull().alias(name) for name in df.columns]
    )
    return (
        not_null_flags.unpivot([], None, "column_name", "filled")
        .groupBy("column_name")
        .agg(
            count_if("filled").alias("filled_rows"),
            count_if(~col("filled")).alias("null_rows"),
        )
    )


def check_headers(
    deliveries: DataFrame, required: Sequence[str] = FIGURE_COLUMNS
) -> DataFrame:
    """Validate each file's header against the required columns, ignoring order and case."""
    actual = col("names")
    expected = lit([name.lower() for name in required])
    missing = array_except(expected, actual)
    status = (
        when(size(actual) == 0, "no_header")
        .when(size(missing) > 0, "missing_columns")
        .when(size(array_distinct(actual)) < size(actual), "repeated_columns")
        .otherwise("ok")
    )
    return parse_file_headers(deliveries).select(
        "file_id",
        status.alias("status"),
        array_join(missing, "|").alias("missing_columns"),
        array_join(sort_array(array_except(actual, expected)), "|").alias(
            "extra_columns"
        ),
    )
