"""Parsing of CSV files delivered by offices, each with its own encoding and column order.

A deliveries table has one row per file and follows `schemas.DELIVERIES`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    inline_outer,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.columns import prevent_inlining
from quayside.functions.csv_text import (
    decode_file,
    first_line,
    header_names,
    split_fields,
    split_lines,
    unquote,
)
from quayside.operators.cleaning import parse_numeric_columns
from quayside.schemas import FIGURE_COLUMNS

DELIVERED_COLUMNS = (*FIGURE_COLUMNS, "tariffcode")
LINES_PER_BLOCK = 2000


def as_deliveries(binary_files: DataFrame, charset: str | None = None) -> DataFrame:
    """Convert Spark `binaryFile` rows to deliveries. A file is identified by its path and modification time."""
    return binary_files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        lit(charset).cast("string").alias("charset_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def read_delivery_folder(
    spark: SparkSession, path: str, charset: str | None = None
) -> DataFrame:
    """Recursively read the files under `path` as a deliveries table."""
    return as_deliveries(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True), charset
    )


def _decode_file_bytes() -> Column:
    return decode_file(col("file_bytes"), col("charset_name"))


def parse_file_headers(deliveries: DataFrame) -> DataFrame:
    """Return each file's `file_id` and the column `names` in its header."""
    headers_df = deliveries.select(
        "file_id", first_line(_decode_file_bytes()).alias("header")
    )
    return headers_df.select("file_id", header_names(col("header")).alias("names"))


def _split_into_line_blocks(deliveries: DataFrame, lines_per_block: int) -> DataFrame:
    """Split each file's data lines into blocks and repartition them, so large files are processed in parallel."""
    files_df = deliveries.select(
        "file_id", split_lines(_decode_file_bytes()).alias("lines")
    )
    block_starts = sequence(
        lit(2), greatest(size("lines"), lit(2)), lit(lines_per_block)
    )
    blocks = transform(
        block_starts,
        lambda start: struct(
            start.alias("start"),
            F.slice("lines", start, lines_per_block).alias("block"),
        ),
    )
    return (
        files_df.select(
            "file_id", col("lines")[0].alias("header"), blocks.alias("blocks")
        )
        .select("file_id", "header", inline_outer("blocks"))
        .repartition("file_id", "start")
    )


def validate_lines(
    deliveries: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return every non-empty data line with the `reason` it is malformed, or null if it is valid.

    The other columns are `file_id`, `line_no` (1-based, counting the header and empty lines),
    `raw_line`, the line's `fields` and the header's `names`.
    """
    lines_df = (
        _split_into_line_blocks(deliveries, lines_per_block)
        .withColumn("names", header_names(col("header")))
        .select(
            "file_id",
            "header",
            "names",
            "start",
            posexplode("block").alias("offset", "raw_line"),
        )
        .filter(col("raw_line") != "")
        .withColumn("fields", prevent_inlining(split_fields(col("raw_line"))))
    )
    field_count = size("fields")
    expected_count = size("names")
    reason = (
        when(col("raw_line") == col("header"), "repeated_header")
        .when(field_count == 0, "bad_quoting")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )
    line_no = col("start").cast("long") + col("offset")
    return lines_df.select(
        "file_id",
        line_no.alias("line_no"),
        reason.alias("reason"),
        "raw_line",
        "fields",
        "names",
    )


def field_named(name: str) -> Column:
    """Extract a field's verbatim text from a `validate_lines` row by its lowercase header name.

    Duplicate names resolve to the first occurrence. A missing column or an empty field returns null.
    """
    field = get("fields", (array_position("names", name) - 1).cast("int"))
    return unquote(nullif(field, lit(""))).alias(name)


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Filter the output of `validate_lines` to valid rows."""
    return lines_df.filter(col("reason").isNull())


def select_valid_records(
    lines_df: DataFrame, columns: Sequence[str] = DELIVERED_COLUMNS
) -> DataFrame:
    """Select `file_id` and the string values of `columns` from the valid rows of `validate_lines`."""
    return filter_valid_lines(lines_df).select("file_id", *map(field_named, columns))


def scan_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse all valid lines into a common schema. Only years and values are cast, so codes keep leading zeros."""
    return parse_numeric_columns(select_valid_records(validate_lines(deliveries)))
