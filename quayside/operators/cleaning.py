"""Raw-to-silver cleaning rules for both batch and streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from quayside.functions.columns import prevent_inlining
from quayside.functions.numbers import lenient_double, lenient_int, nan_to_null
from quayside.functions.text import normalize_key, trim_text
from quayside.operators.rows import (
    drop_missing,
    exclude_values,
    filter_by_values,
    replace_columns,
)

# Units of measure used in the source data.
MONEY = "Million $"
TONNES = "1,000 mt"
LITERS = "1,000 liters"
QUANTITY_UNITS = (TONNES, LITERS)

# Roll-up values in the country column, which aggregate other countries.
WORLD = "WORLD"
WORLD_QUANTITY = "WORLD (QUANTITY)"
REST_OF_WORLD = "REST OF WORLD"

# Supplier rankings are stricter and exclude every name that matches this LIKE pattern.
WORLD_PATTERN = "%WORLD%"


@dataclass(frozen=True)
class CleaningRules:
    """Units to keep (exact match) and upper-case country names to exclude."""

    units: tuple[str, ...] = (MONEY,)
    rollups: tuple[str, ...] = (WORLD, WORLD_QUANTITY, REST_OF_WORLD)


MONEY_RULES = CleaningRules()
ALL_UNIT_RULES = CleaningRules(units=(MONEY, *QUANTITY_UNITS))


def parse_numeric_columns(raw: DataFrame) -> DataFrame:
    """Parse year and value as numbers, or null if malformed. Each string is parsed only once."""
    with_years = replace_columns(
        raw, {"yearnum": prevent_inlining(lenient_int("yearnum"))}
    )
    return replace_columns(
        with_years, {"foodvalue": prevent_inlining(lenient_double("foodvalue"))}
    )


def cast_and_normalise(raw: DataFrame) -> DataFrame:
    """Parse numeric columns and normalise names without dropping any rows."""
    normalised_cols = {
        "commodity": trim_text("commodity"),
        "country": normalize_key("country"),
    }
    return parse_numeric_columns(replace_columns(raw, normalised_cols))


def clean_keeping_null_values(
    raw: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Apply the same rules as `clean`, but keep rows with a missing value."""
    typed_df = cast_and_normalise(filter_by_values(raw, "uom", *rules.units))
    return drop_missing(exclude_values(typed_df, "country", rules.rollups), ["yearnum"])


def clean(raw: DataFrame, rules: CleaningRules = MONEY_RULES) -> DataFrame:
    """Return typed facts in the configured units, excluding country roll-ups. Extra columns pass through.

    Country, year and value are required. Duplicates, empty country strings and zero, negative or
    infinite values are kept. The operation is idempotent and needs no shuffle, and the
    unit filter is pushed down to the scan.
    """
    return drop_missing(clean_keeping_null_values(raw, rules), ["foodvalue"])


def rejection_reason(rules: CleaningRules = MONEY_RULES) -> Column:
    """Return the first rule that a raw row fails, or null if `clean` keeps the row."""
    return (
        when(nan_to_null(lenient_double("foodvalue")).isNull(), "bad_value")
        .when(lenient_int("yearnum").isNull(), "bad_year")
        .when(col("country").isNull(), "no_country")
        .when(normalize_key("country").isin(list(rules.rollups)), "world_rollup")
        .when(col("uom").isNull() | ~col("uom").isin(list(rules.units)), "other_unit")
    )
