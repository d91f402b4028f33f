"""Recover numeric values that cleaning rejects because of their formatting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, replace, when

from quayside.operators.cleaning import (
    MONEY_RULES,
    CleaningRules,
    clean_keeping_null_values,
)

# Amounts have at most two decimals, so a comma before three digits must be a thousands separator.
_THOUSANDS_SEPARATOR_PATTERN = r"\A[+-]?[1-9]\d{0,2}(?:,\d{3})++(?:\.\d+)?\z"
_DECIMAL_COMMA_PATTERN = r"\A[+-]?\d+,\d{1,2}\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def salvage_rejected_values(
    raw: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Parse values such as `1,234.5`, `12,5` and `7.5*` in rows rejected only for an invalid value.

    The result includes the `repair` type and the `raw_value` for manual review. Ambiguous
    values are excluded.
    """
    trimmed_value = btrim("raw_value", lit(" *"))
    repair_type = (
        when(trimmed_value.rlike(_THOUSANDS_SEPARATOR_PATTERN), "thousands_separator")
        .when(trimmed_value.rlike(_DECIMAL_COMMA_PATTERN), "decimal_comma")
        .when(trimmed_value.rlike(_PLAIN_NUMBER_PATTERN), "footnote_mark")
    )
    comma_replacement = when(col("repair") == "decimal_comma", ".").otherwise("")
    return (
        clean_keeping_null_values(raw.withColumn("raw_value", col("foodvalue")), rules)
        .filter(col("foodvalue").isNull())
        .select(
            "record_id",
            "commodity",
            "country",
            "yearnum",
            "raw_value",
            repair_type.alias("repair"),
        )
        .filter(col("repair").isNotNull())
        .withColumn(
            "foodvalue",
            replace(trimmed_value, lit(","), comma_replacement).try_cast("double"),
        )
    )
