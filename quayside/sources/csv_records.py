"""Assemble and validate records from external CSV files before any of them are used.

Spark's CSV reader consumes the rest of a file after an unclosed quote, and reads each multiline
file in a single task. This module instead reads every file as lines, with one task per block.
Most lines are complete records and need no shuffle. The rest are grouped into records using a running
count of boundary lines (lines that open or close a quoted field), so only these fragments are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    lower,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from quayside.functions.csv_text import QUOTED_CONTENT_PATTERN
from quayside.runtime.scratch import materialise, materialise_with_metric

# RFC 4180, except that an unquoted field may contain quotes between its first and last character. Under
# these rules a line that opens or closes a quoted field can be detected without reading the preceding lines.
_FIELD_PATTERN = rf'(?>"{QUOTED_CONTENT_PATTERN}"|[^",\r\n]++(?:"++[^",\r\n]++)*+|)'
_MULTILINE_BOUNDARY_PATTERN = rf'\A(?:(?:{_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}|{QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?)\z'

_LINES_PER_CHUNK = 2**16
_HEADER = 0
_MAX_HEADER_WORDS = 20


def _is_complete_record(line: Column, num_fields: int) -> Column:
    return line.rlike(
        rf"\A(?!\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+\r?\z"
    )


def _resembles_header(line: Column, column_names: Sequence[str]) -> Column:
    words = re.findall(r"\w+", " ".join(column_names), re.ASCII)[:_MAX_HEADER_WORDS]
    return line.rlike(
        r"\W*+".join(
            [r"(?i)\A", *words, r"\z" if len(words) < _MAX_HEADER_WORDS else ""]
        )
    )


def _index_and_classify_lines(
    lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Materialise each line with its `kind` and a line ID (`place`) that increases within its block.

    Complete records stay in `line`. Likely headers and all other lines move to the `piece` column, so
    they can be validated without scanning the complete records.
    """
    line = col("line")
    is_complete = col("kind") == "whole"
    kind = (
        when(
            _is_complete_record(line, len(column_names)),
            when(_resembles_header(line, column_names), "piece").otherwise("whole"),
        )
        .when(line.rlike(_MULTILINE_BOUNDARY_PATTERN), "border")
        .when(line.rlike(r"\S"), "piece")
        .otherwise("blank")
    )
    classified = lines.withColumns(
        {"place": monotonically_increasing_id(), "kind": kind}
    )
    split_by_kind = classified.withColumns(
        {"line": when(is_complete, line), "piece": when(~is_complete, line)}
    )
    return materialise(split_by_kind, "lines", "zstd")


def _find_boundaries_by_chunk(lines: DataFrame) -> DataFrame:
    """Return each bounded chunk's boundary line IDs (`borders`) and the boundary counts `before` it and `in_file`.

    A single-line header counts as two boundaries, so the header is always the first span of its file.
    """
    line_id = col("place")
    header_id = col("header")
    is_boundary = col("kind") == "border"
    chunks = lines.groupBy(
        "file", "block", floor(line_id / _LINES_PER_CHUNK).alias("stretch")
    ).agg(
        F.min(line_id).alias("first"),
        F.max(line_id).alias("last"),
        F.min(when(col("kind") != "blank", line_id)).alias("header"),
        sort_array(collect_list(when(is_boundary, line_id))).alias("borders"),
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block", "stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_single_line_header = (
        count(header_id).over(preceding_window) == 0
    ) & ~header_id.eqNullSafe(get("borders", 0))
    boundaries = concat(
        array_repeat(header_id, when(has_single_line_header, 2).otherwise(0)), "borders"
    )
    boundary_count = F.sum(size("borders"))
    count_columns = {
        "before": zeroifnull(boundary_count.over(preceding_window)),
        "in_file": boundary_count.over(file_window),
    }
    return chunks.withColumn("borders", boundaries).withColumns(count_columns)


def _assign_multiline_spans(chunks: DataFrame) -> DataFrame:
    """Return the ID (`place`) and `span` index of each line from an opening boundary through its closing one."""
    preceding_count = col("before")
    endpoints = concat(
        array_repeat("first", (preceding_count % 2).cast("int")),
        "borders",
        array("last"),
    )
    intervals = chunks.withColumn("ends", endpoints).select(
        "before",
        "in_file",
        posexplode(arrays_zip("ends", F.slice("ends", 2, size("ends")).alias("until"))),
    )
    span = floor(preceding_count / 2) + floor(col("pos") / 2)
    closed_spans = intervals.filter(
        (col("pos") % 2 == 0) & (2 * span + 2 <= col("in_file"))
    )
    return closed_spans.select(
        explode(sequence("col.ends", "col.until")).alias("place"), span.alias("span")
    )


def _split_records_and_fragments(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into single-line records and fragments, tagging each fragment with its `span`, if any."""
    complete_records = lines.filter("kind = 'whole'").drop("piece")
    fragment_lines = (
        lines.filter("kind != 'whole'").drop("line").withColumnRenamed("piece", "line")
    )
    fragments = fragment_lines.join(
        _assign_multiline_spans(_find_boundaries_by_chunk(lines)), "place", "full"
    )
    # An unexpected header, or a line inside a quoted field, can be misclassified as a complete record.
    is_misclassified = isnull("kind")
    fragments, misclassified_count = materialise_with_metric(
        fragments, "pieces", count_if(is_misclassified)
    )
    if not misclassified_count:
        return complete_records, fragments
    misclassified = materialise(
        fragments.filter(is_misclassified).select("place", "span"), "lookalikes"
    )
    fragments = fragments.filter(~is_misclassified).unionByName(
        complete_records.join(misclassified, "place")
    )
    return complete_records.join(misclassified, "place", "left_anti"), fragments


def assemble_validated_records(
    lines: DataFrame, column_names: Sequence[str], fields: Column
) -> tuple[list[str | None], DataFrame]:
    """Return the header fields shared by all files, and a DataFrame with one `line` per data record.

    `lines` has the `file`, `block` and `line` columns of a text scan; any other columns must be constant
    per file. `fields` is an expression that parses `line`. Raises a ValueError naming the file if its header
    differs, or if a record has invalid quoting or does not have one field for each of `column_names`.
    """
    file_columns = lines.drop("block", "line").columns
    num_fields = len(column_names)
    complete_records, fragments = _split_records_and_fragments(
        _index_and_classify_lines(lines, column_names)
    )
    span, line = col("span"), col("line")
    sorted_lines = sort_array(collect_list(struct("block", "place", line)))
    grouped_fragments = fragments.filter("span IS NOT NULL OR kind != 'blank'").groupBy(
        *file_columns, span, when(span.isNull(), col("place")).alias("alone")
    )
    assembled = grouped_fragments.agg(
        array_join(sorted_lines["line"], "\n").alias("line")
    )

    lowercase_names = transform(fields, lambda name: lower(name))
    header = when(
        span == _HEADER,
        struct(lowercase_names.alias("spelling"), "file", fields.alias("names")),
    )
    malformed = when(
        ~_is_complete_record(line, num_fields),
        struct("file", substring(line, 1, 200).alias("start")),
    )
    validation_metrics = struct(F.min(header), F.max(header), F.min(malformed))
    assembled, (min_header, max_header, malformed) = materialise_with_metric(
        assembled, "records", validation_metrics
    )
    if min_header and min_header.spelling != max_header.spelling:
        raise ValueError(
            f"The headers of {min_header.file} and {max_header.file} disagree"
        )
    if malformed:
        raise ValueError(
            f"{malformed.file} has a record that is badly quoted or not {num_fields} fields wide: {malformed.start!r}"
        )
    if not min_header:
        raise ValueError("There is no CSV header")
    assembled_records = assembled.filter(~span.eqNullSafe(_HEADER))
    return min_header.names, complete_records.select(*file_columns, line).union(
        assembled_records.select(*file_columns, line)
    )
