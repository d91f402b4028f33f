"""Column expressions for splitting text into words, tokens and sentences."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
)

from quayside.functions.columns import ColumnOrName

WHITE_SPACE = r"\x20\x09-\x0D"

# A sentence ends at a newline, a full-width terminator, or a terminator (plus any closing quotes) before whitespace.
_STOP = r"""[.!?]++["')\]”’»]*+"""
_SENTENCE = rf"(?!\z)\s*+(?:[^.!?\n。！？]++|{_STOP}(?=\S))*+(?:{_STOP}|[。！？]*+)\s*+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, without normalising the words."""
    return array_remove(split(null_to_empty(text), f"[{WHITE_SPACE}]"), "")


def tokenize(text: ColumnOrName) -> Column:
    """Extract lower-cased alphanumeric tokens, which are robust to changes in case, spacing and punctuation."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )


def sentences(text: ColumnOrName) -> Column:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the text."""
    return regexp_extract_all(null_to_empty(text), lit(_SENTENCE), 0)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often array functions in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
