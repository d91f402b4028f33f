"""Strict type inference for string columns that leaves text values unchanged.

A column is cast only if every value is a plain number, or a full ISO date or timestamp. Spark's built-in
inference would also parse `12F` as 12.0, `12,5` as 125, and `12:30` as a timestamp on the current date.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_or, col, lit, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.columns import quoted
from quayside.functions.numbers import is_finite
from quayside.schemas import schema_of

_WHOLE, _FRACTION, _DATE, _LOCAL_TIME, _ZONED_TIME, _TEXT = (
    1 << bit for bit in range(6)
)
_PREVIEW_ROWS = 200

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_PATTERNS_BY_KIND = {
    _WHOLE: r"[+-]?\d+",
    _FRACTION: r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    _DATE: _DATE_PATTERN,
    _LOCAL_TIME: _TIMESTAMP_PATTERN,
    _ZONED_TIME: rf"{_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)",
}
# Maps a column's bitmask of value kinds to its type. Any other combination stays a string.
_TYPES_BY_KIND = {
    _WHOLE: LongType(),
    _FRACTION: DoubleType(),
    _WHOLE | _FRACTION: DoubleType(),
    _DATE: DateType(),
    _LOCAL_TIME: TimestampNTZType(),
    _ZONED_TIME: TimestampType(),
}


def _allow_padding(pattern: str) -> str:
    return rf"\s*(?:{pattern})\s*"


def _detect_kind(value: str) -> int:
    matching_kinds = (
        flag
        for flag, pattern in _PATTERNS_BY_KIND.items()
        if re.fullmatch(_allow_padding(pattern), value, re.ASCII)
    )
    return next(matching_kinds, _TEXT)


def _kind_expr(value: Column, sampled_kinds: set[int]) -> Column:
    """Build an expression for a value's kind flag, checking the column's `sampled_kinds` first."""
    if _TEXT in sampled_kinds:
        return lit(_TEXT)
    kind = when(value.isNull(), 0)
    for flag in sorted(
        _PATTERNS_BY_KIND, key=lambda flag: flag != _WHOLE and flag not in sampled_kinds
    ):
        cast_value = value.try_cast(_TYPES_BY_KIND[flag])
        is_valid = (
            is_finite(cast_value) if flag == _FRACTION else cast_value.isNotNull()
        )
        kind = kind.when(
            value.rlike(rf"\A{_allow_padding(_PATTERNS_BY_KIND[flag])}\z"),
            when(is_valid, flag).otherwise(_TEXT),
        )
    return kind.when(value.rlike(r"\S"), _TEXT).otherwise(0)


def _classify_values(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the values followed by their kind flags, and a bitmask aggregate for each column.

    A single text value makes a column a string, so columns with one in the sampled rows skip classification.
    """
    sample_rows = df.take(_PREVIEW_ROWS)
    value_columns, kind_exprs, aggregates = [], {}, []
    for index, name in enumerate(df.columns):
        sampled_kinds = {
            _detect_kind(row[index])
            for row in sample_rows
            if (row[index] or "").strip()
        }
        value_columns.append(f"value_{index}")
        kind_exprs[f"kind_{index}"] = _kind_expr(col(value_columns[-1]), sampled_kinds)
        aggregates.append(bit_or(f"kind_{index}").alias(name))
    return df.toDF(*value_columns).withColumns(kind_exprs), aggregates


def observe_kinds(df: DataFrame, observation: Observation) -> DataFrame:
    """Return the same rows with `observation` attached, to collect each column's value kinds without another full scan.

    Spark evaluates observed expressions in interpreted mode, so values are classified upstream, where codegen applies.
    """
    classified_df, aggregates = _classify_values(df)
    value_columns = classified_df.columns[: len(df.columns)]
    return (
        classified_df.observe(observation, *aggregates)
        .select(value_columns)
        .toDF(*df.columns)
    )


def inferred_schema(
    df: DataFrame, kinds_by_column: Mapping[str, int | None] | None = None
) -> StructType:
    """Infer the schema from the `observe_kinds` metrics, or scan `df` if none are given."""
    if kinds_by_column is None:
        classified_df, aggregates = _classify_values(df)
        kinds_by_column = classified_df.agg(*aggregates).first().asDict()
    return schema_of(
        **{
            name: _TYPES_BY_KIND.get(kinds_by_column[name], StringType())
            for name in df.columns
        }
    )


def apply_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in `schema`, matching names case-insensitively. Malformed values become null."""
    types_by_name = {field.name.lower(): field.dataType for field in schema}
    return df.select(
        [
            col(quoted(name))
            .try_cast(types_by_name.get(name.lower(), "string"))
            .alias(name)
            for name in df.columns
        ]
    )
