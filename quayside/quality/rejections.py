"""Quarantine and report on rows rejected by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from quayside.functions.columns import prevent_inlining
from quayside.operators.cleaning import (
    MONEY_RULES,
    CleaningRules,
    clean,
    rejection_reason,
)
from quayside.operators.joins import spread_join
from quayside.runtime.filesystem import require_disjoint_paths
from quayside.sources.parquet import parquet_sink


def quarantine_rejected_facts(
    raw: DataFrame, silver: str, quarantine: str, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Write valid rows to `silver`. Quarantine and return the rejected rows, unchanged, with their `reason`."""
    require_disjoint_paths(raw.sparkSession, silver, quarantine)
    parquet_sink(clean(raw, rules), silver)
    with_reason = raw.withColumn("reason", prevent_inlining(rejection_reason(rules)))
    return parquet_sink(with_reason.filter(col("reason").isNotNull()), quarantine)


def check_release_quality(
    raw: DataFrame, max_invalid_share: float = 0.2, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Count rejected rows per release and rule. A release fails if its invalid share exceeds `max_invalid_share`."""
    reason = col("reason")
    counts = (
        raw.select("release_date", rejection_reason(rules).alias("reason"))
        .groupBy("release_date")
        .agg(
            count("*").alias("raw_rows"),
            count_if(reason.isin("bad_value", "bad_year", "no_country")).alias(
                "invalid_rows"
            ),
            count_if(reason == "world_rollup").alias("rollup_rows"),
            count_if(reason == "other_unit").alias("other_unit_rows"),
            count_if(reason.isNull()).alias("kept_rows"),
        )
    )
    return counts.withColumn(
        "passed", col("invalid_rows") / col("raw_rows") <= max_invalid_share
    )


def release_quality_gate(
    raw: DataFrame,
    silver: str,
    report: str,
    max_invalid_share: float = 0.2,
    rules: CleaningRules = MONEY_RULES,
) -> DataFrame:
    """Write and return the quality report, and publish to `silver` only the releases that passed."""
    require_disjoint_paths(raw.sparkSession, silver, report)
    report_df = parquet_sink(
        check_release_quality(raw, max_invalid_share, rules), report
    )
    passed_releases = report_df.filter("passed").select("release_date")
    parquet_sink(
        spread_join(clean(raw, rules), passed_releases, ["release_date"], "left_semi"),
        silver,
    )
    return report_df
