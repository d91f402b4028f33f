"""Streaming jobs for revisions, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from quayside.functions.times import time_bucket
from quayside.operators.joins import around_keys
from quayside.operators.revisions import is_withdrawal, get_latest_revisions
from quayside.schemas import FIGURE_COLUMNS, REVISIONS, schema_of
from quayside.sources.keyed import KeyedTable
from quayside.streaming.landing import first_arrivals
from quayside.streaming.runner import StreamRun, for_each_batch

CURRENT_FIGURES_SCHEMA = StructType(
    [
        REVISIONS[name]
        for name in ("record_id", "revision_id", "revised_at", *FIGURE_COLUMNS)
    ]
)
BURSTS_SCHEMA = schema_of(
    record_id=LongType(),
    first_revised_at=TimestampNTZType(),
    last_revised_at=TimestampNTZType(),
    revision_count=LongType(),
)


def open_current_figures(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `stream_apply_revisions`."""
    return KeyedTable(spark, path, CURRENT_FIGURES_SCHEMA, ["record_id"])


def read_current_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of each revised record, as written by `stream_apply_revisions`."""
    return open_current_figures(spark, path).read()


def stream_apply_revisions(
    revisions: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a table with the current version of each revised record, using upserts and deletes.

    The state store retains each record's latest revision, including withdrawals, so a late-arriving
    older revision cannot overwrite newer data or restore a deleted record.
    """
    table = open_current_figures(revisions.sparkSession, path)

    def upsert_revisions(latest_df: DataFrame, _: int) -> None:
        table.upsert(latest_df, latest_df.filter(~is_withdrawal()))

    return for_each_batch(
        get_latest_revisions(revisions), upsert_revisions, run, "update"
    )


def open_revision_bursts(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `stream_revision_bursts`."""
    return KeyedTable(spark, path, BURSTS_SCHEMA, ["record_id"])


def read_revision_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the revision bursts written by `stream_revision_bursts`."""
    return open_revision_bursts(spark, path).read()


def _aggregate_by_time_bucket(
    revisions: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Aggregate revisions by record and time bucket of width `session_gap`. Each group falls within a single burst."""
    grouped = revisions.groupBy(
        "record_id", time_bucket("revised_at", session_gap).alias("slot")
    )
    return (
        grouped.agg(F.min("revised_at"), F.max("revised_at"), count("*"))
        .drop("slot")
        .toDF(*BURSTS_SCHEMA.names)
    )


def _merge_intervals(intervals_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge each record's intervals that overlap or are at most `session_gap` apart."""
    record_window = Window.partitionBy("record_id").orderBy(
        "first_revised_at", "last_revised_at"
    )
    max_previous_end = F.max("last_revised_at").over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", col("first_revised_at") > max_previous_end + lit(session_gap)
        )
        .withColumn("burst", count_if("opens").over(record_window))
        .groupBy("record_id", "burst")
        .agg(
            F.min("first_revised_at"), F.max("last_revised_at"), F.sum("revision_count")
        )
        .drop("burst")
        .toDF(*BURSTS_SCHEMA.names)
    )


def stream_revision_bursts(
    revisions: DataFrame, path: str, run: StreamRun, quiet_days: int = 7
) -> StreamingQuery:
    """Sessionize each record's revisions into bursts separated by more than `quiet_days` of inactivity.

    Bursts are never finalized: a late revision can extend one or merge two. Pre-aggregation limits each
    record's window input to one interval per `quiet_days`, regardless of its revision count.
    """
    table = open_revision_bursts(revisions.sparkSession, path)
    session_gap = timedelta(days=quiet_days)

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        if table.recover() > batch_id:
            return
        record_ids_df = batch_df.select("record_id").distinct()
        stored_df = around_keys(table.read(), record_ids_df, "record_id").join(
            record_ids_df, "record_id", "left_semi"
        )
        table.upsert(
            record_ids_df,
            _merge_intervals(
                stored_df.union(_aggregate_by_time_bucket(batch_df, session_gap)),
                session_gap,
            ),
            version=batch_id + 1,
        )

    deduplicated_df = first_arrivals(
        revisions.select("revision_id", "record_id", "revised_at")
    )
    return for_each_batch(deduplicated_df, upsert_bursts, run, "update")
