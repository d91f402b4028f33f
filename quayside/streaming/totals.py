"""Streaming aggregations that maintain running totals, with one state row per country or week."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    lit,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import rounded_sum_where
from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.marts import COUNTRY_TOTAL, totals_by
from quayside.schemas import COUNTRY_MART
from quayside.sources.keyed import KeyedTable
from quayside.sources.parquet import parquet_sink
from quayside.streaming.runner import StreamRun, append_to_folder, for_each_batch


def _with_few_state_partitions(run: StreamRun) -> StreamRun:
    """Default to a few state partitions, which suffice at any scale because of map-side partial aggregation."""
    return replace(run, state_partitions=run.state_partitions or 4)


def open_country_collection(spark: SparkSession, path: str) -> KeyedTable:
    """Open the JSON Lines collection that holds one document per country."""
    return KeyedTable(spark, path, COUNTRY_MART, ["Country"], "json", backlog=0)


def stream_country_documents(
    raw: DataFrame, collection: str, run: StreamRun, rules: CleaningRules = MONEY_RULES
) -> StreamingQuery:
    """Maintain the published country totals by upserting the documents that each batch changes.

    The query keeps unrounded sums in state and writes full totals rather than deltas, so replays are idempotent.
    """
    table = open_country_collection(raw.sparkSession, collection)
    totals_df = totals_by(clean(raw, rules), ["Country"], COUNTRY_TOTAL)

    def upsert_totals(updated_df: DataFrame, _: int) -> None:
        table.upsert(updated_df, updated_df)

    return for_each_batch(
        totals_df, upsert_totals, _with_few_state_partitions(run), "update"
    )


def stream_weekly_intake(
    raw: DataFrame,
    report: str,
    late_rows: str,
    run: StreamRun,
    late_after_days: int = 120,
    rules: CleaningRules = MONEY_RULES,
) -> list[StreamingQuery]:
    """Maintain a report of on-time and late intake per reporting week, and append late rows to `late_rows`.

    Lateness is computed from each row's own dates rather than a watermark, so late rows are never dropped.
    """
    delay_days = datediff("release_date", col("reported_at").cast("date"))
    is_late = coalesce(delay_days > late_after_days, lit(False))
    week_start = date_sub(col("reported_at").cast("date"), weekday("reported_at"))
    silver_df = clean(raw, rules)
    weekly_df = silver_df.groupBy(week_start.alias("week_start")).agg(
        count_if(~is_late).alias("timely_rows"),
        count_if(is_late).alias("late_rows"),
        rounded_sum_where(~is_late, "foodvalue").alias("timely_value"),
        rounded_sum_where(is_late, "foodvalue").alias("late_value"),
    )

    def write_report(report_df: DataFrame, _: int) -> None:
        parquet_sink(report_df, report)

    return [
        for_each_batch(
            weekly_df,
            write_report,
            _with_few_state_partitions(run.branch("report")),
            "complete",
        ),
        append_to_folder(silver_df.filter(is_late), late_rows, run.branch("late_rows")),
    ]
