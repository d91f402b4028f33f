"""Read and write CSV with a header row, RFC 4180 quoting, nulls as empty fields and empty strings as `""`."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    decode,
    from_csv,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rtrim,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.columns import ColumnOrName, quoted
from quayside.functions.times import EXACT_TIME_FORMATS
from quayside.sources.csv_records import assemble_validated_records
from quayside.sources.csv_types import apply_types, inferred_schema

# By default Spark reads `""` as null and treats NUL as an escape character. Setting both options to
# Unicode noncharacters, which do not occur in interchanged text, preserves the original values.
_DIALECT = {"escape": '"', "nullValue": "\ufdd0", "charToEscapeQuoteEscaping": "\ufdd1"}
READ_OPTIONS = {**_DIALECT, "header": True, "enforceSchema": False, "multiLine": True}

# Spark cannot split multiline CSV files, so limit each file to about one task's worth of rows.
ROWS_PER_FILE = 1_000_000

_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def _decode_line(line: Column, encoding: str) -> Column:
    if "\n".encode(encoding) != b"\n":
        raise ValueError(
            f"{encoding} does not extend ASCII, so its lines cannot be found"
        )
    return (
        make_valid_utf8(line)
        if encoding.lower() == "utf-8"
        else decode(line.cast("binary"), encoding)
    )


def _normalise_column_names(header: Sequence[str | None]) -> list[str]:
    """Trim the header's column names. Unnamed or duplicate columns get their index as a suffix."""
    names = [(name or "").strip() or f"_c{index}" for index, name in enumerate(header)]
    name_counts = Counter(name.lower() for name in names)
    return [
        f"{name}{index}" if name_counts[name.lower()] > 1 else name
        for index, name in enumerate(names)
    ]


def read_csv_as_text(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read a CSV file or directory as raw string columns, in parallel regardless of file size.

    The input is validated eagerly and materialised in scratch storage. Mismatched headers, invalid quoting
    and incorrect field counts raise a ValueError that names the file. Blank lines are skipped.
    """
    expected_columns = (
        spark.read.options(**READ_OPTIONS)
        .csv(path, encoding=encoding, recursiveFileLookup=True)
        .columns
    )
    if not expected_columns:
        raise ValueError(f"{path} has no CSV header")
    text_df = spark.read.text(path, lineSep="\n")
    partition_columns = {
        f"folder_{index}": name for index, name in enumerate(text_df.columns[1:])
    }
    lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        _decode_line(col("value"), encoding).alias("line"),
        *(
            col(quoted(name)).cast("string").alias(alias)
            for alias, name in partition_columns.items()
        ),
    )
    field_names = [f"field_{index}" for index in range(len(expected_columns))]
    # Trimming scans the whole line, so only trim lines that end in a carriage return.
    line = when(col("line").endswith("\r"), rtrim("line", lit("\r"))).otherwise(
        col("line")
    )
    record = from_csv(
        line, ", ".join(f"{name} string" for name in field_names), _DIALECT
    )
    fields = transform(
        array(record), lambda parsed: array(*(parsed[name] for name in field_names))
    )[0]
    header, records = assemble_validated_records(lines, expected_columns, fields)
    column_names = _normalise_column_names(header)
    partition_columns = {
        alias: name
        for alias, name in partition_columns.items()
        if name.lower() not in map(str.lower, column_names)
    }
    return (
        records.withColumn("record", record)
        .select("record.*", *partition_columns)
        .toDF(*column_names, *partition_columns.values())
    )


def read_stored_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read a directory written by `csv_sink` as strings. A malformed file fails the job that reads it."""
    text_df = spark.read.options(**READ_OPTIONS).csv(
        path, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
    )
    if not text_df.columns:
        raise ValueError(f"{path} has no CSV header")
    return text_df


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read a CSV file or directory as typed columns, with the same validation as `read_csv_as_text`.

    Without `schema` the types are inferred, which takes an extra pass and reads the code `007` as 7.
    Columns missing from a supplied schema remain strings.
    """
    text_df = read_csv_as_text(spark, path, encoding)
    return apply_types(text_df, inferred_schema(text_df) if schema is None else schema)


def csv_sink(
    df: DataFrame,
    path: str,
    strip: bool = False,
    rows_per_file: int | None = ROWS_PER_FILE,
    compression: str = "none",
) -> int:
    """Overwrite a directory with UTF-8 CSV and return the number of rows written.

    Strings are written verbatim. `strip` trims leading and trailing characters up to U+0020 (spaces, tabs and
    line breaks) and writes empty results as null. Readers detect a `compression` such as "gzip" by file extension.
    """
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=strip,
        ignoreTrailingWhiteSpace=strip,
        emptyValue="" if strip else '""',
        maxRecordsPerFile=rows_per_file or 0,
        compression=compression,
        **_FAST_GZIP,
        **EXACT_TIME_FORMATS,
    )
    writer.csv(path, mode="overwrite")
    return observation.get["rows"]


def single_csv_sink(df: DataFrame, path: str, order_by: Sequence[ColumnOrName]) -> int:
    """Overwrite a directory with exactly one sorted CSV file, for tools that import a single file.

    Intended for marts: upstream stages still run in parallel, but a single task writes the file.
    """
    return csv_sink(
        df.repartition(1).sortWithinPartitions(*order_by), path, rows_per_file=None
    )


def read_numbered_records(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a single-file export, adding each record's 1-based position as `line_no`."""
    records = apply_types(read_stored_csv_as_text(spark, path), schema)
    if len(records.inputFiles()) != 1:
        raise ValueError(f"{path} does not hold exactly one CSV file")
    return records.select((monotonically_increasing_id() + 1).alias("line_no"), "*")
