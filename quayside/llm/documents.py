"""Helpers for keying documents and joining results back to them while preserving their other columns."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from quayside.functions.columns import ColumnOrName, prevent_inlining

# Composite document key: `doc` defines the ordering, and `version` distinguishes texts that share an id.
KEY = ("doc", "version")

_MAX_DOC_ID = 2**63 - 1


def document_key() -> tuple[Column, Column]:
    """Return non-null expressions for the two `KEY` columns."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)), xxhash64("text")


def select_with_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select only `KEY` and `columns`, so that intermediate columns cannot collide with the caller's."""
    return docs.select(
        *(value.alias(name) for name, value in zip(KEY, document_key())), *columns
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _with_temp_key_columns(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the join key as temporary columns, so that a join shuffles the text only if the output needs it."""
    key_cols = [_temp_column_name() for _ in KEY]
    return docs.withColumns(dict(zip(key_cols, document_key()))), key_cols


def filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `KEY` is in `keys_df`, or exclude them with "left_anti". Columns are unchanged."""
    keyed_docs, key_cols = _with_temp_key_columns(docs)
    return keyed_docs.join(keys_df.select(*KEY).toDF(*key_cols), key_cols, how).drop(
        *key_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate `struct_col` once per row and add its fields as top-level columns."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, prevent_inlining(struct_col))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_struct: Callable[[Column], Column],
    how: str = "left",
    extra_join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join documents to `results` on `KEY` and add the fields of `build_struct(matched)` as columns.

    `matched` is the matching row as a struct, or null if there is none. `extra_join_keys` maps additional
    columns of `results` to the values they must equal (null-safe).
    """
    keyed_docs, key_cols = _with_temp_key_columns(docs)
    temp_col = _temp_column_name()
    matched = col(temp_col)
    conditions = [
        matched[field] == col(key_col) for field, key_col in zip(KEY, key_cols)
    ]
    conditions += [
        matched[field].eqNullSafe(value)
        for field, value in (extra_join_keys or {}).items()
    ]
    joined = keyed_docs.join(
        results.select(struct(*results.columns).alias(temp_col)), conditions, how
    )
    return with_struct_fields(joined, build_struct(matched)).drop(temp_col, *key_cols)
