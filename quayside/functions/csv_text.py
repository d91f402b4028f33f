"""Expressions for decoding delivered files and validating their lines against RFC 4180.

Spark's CSV reader silently repairs or pads malformed lines, and assumes one encoding and one
column order for all files. These expressions let a job separate valid lines from malformed ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^",]*+'
_FIELD = f'(?:"{QUOTED_CONTENT_PATTERN}"|{_UNQUOTED})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AND_COMMA = f'"?((?<="){QUOTED_CONTENT_PATTERN}|{_UNQUOTED})"?,'
_BYTE_ORDER_MARK = "\ufeff"


def decode_file(content: Column, charset: Column) -> Column:
    """Decode as ISO-8859-1 if declared, otherwise as UTF-8 with the BOM stripped and U+FFFD for invalid bytes."""
    utf8 = make_valid_utf8(content.cast("string"))
    return (
        when(charset == "iso-8859-1", decode(content, "ISO-8859-1"))
        .when(content.cast("string").startswith(_BYTE_ORDER_MARK), substr(utf8, lit(2)))
        .otherwise(utf8)
    )


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping the LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first line without splitting the rest of the text."""
    return split(text, "\r?\n", 2)[0]


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Empty or malformed lines return an empty array."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_AND_COMMA))
    return when((line != "") & line.rlike(_RECORD), fields).otherwise(
        array().cast("array<string>")
    )


def unquote(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def header_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(split_fields(header), lambda field: lower(trim(unquote(field))))
