"""Jobs that merge revisions into silver and track their history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from quayside.functions.numbers import lenient_double, nan_to_null
from quayside.operators.cleaning import MONEY_RULES, CleaningRules
from quayside.operators.revisions import (
    apply_revisions,
    is_withdrawal,
    get_latest_revisions,
    build_revised_silver_rows,
)
from quayside.operators.running import with_lag_and_lead
from quayside.plans.yearly import open_by_year, merged_revisions_path
from quayside.runtime.filesystem import exists
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import REVISIONS
from quayside.sources.parquet import parquet_sink
from quayside.sources.partitioned import PartitionedTable

# A logged revision is pending until the table has reached the version in `due_version`.
_REVISION_LOG_SCHEMA = StructType([*REVISIONS, StructField("due_version", LongType())])


def _open_silver_with_revision_id(spark: SparkSession, path: str) -> PartitionedTable:
    table = open_by_year(spark, path)
    if "revision_id" in table.schema.names:
        return table
    return replace(
        table,
        schema=StructType([*table.schema, StructField("revision_id", LongType())]),
    )


def _log(revisions: DataFrame, table: PartitionedTable) -> None:
    entries = get_latest_revisions(revisions).withColumn(
        "due_version", lit(table.version() + 1)
    )
    entries.to(_REVISION_LOG_SCHEMA).write.parquet(
        merged_revisions_path(table.path), mode="append"
    )


def _get_latest_for_pending_records(table: PartitionedTable) -> DataFrame:
    """Return the latest revision in the whole log for each record that has a pending revision."""
    entries = table.spark.read.schema(_REVISION_LOG_SCHEMA).parquet(
        merged_revisions_path(table.path)
    )
    pending_ids = (
        entries.filter(col("due_version") > table.version())
        .select("record_id")
        .distinct()
    )
    return materialise(
        get_latest_revisions(
            entries.drop("due_version").join(pending_ids, "record_id")
        ),
        "winners",
    )


def record_revisions(revisions: DataFrame, path: str) -> None:
    """Append revisions to the year-partitioned silver table's revision log, without rewriting its data files.

    The cost depends only on the batch size. `corrected_silver` reflects the revisions immediately;
    other readers see them after the next `merge_revisions`.
    """
    _log(revisions, open_by_year(revisions.sparkSession, path))


def corrected_silver(
    spark: SparkSession, path: str, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Read the year-partitioned silver table with pending revisions applied (merge-on-read)."""
    table = _open_silver_with_revision_id(spark, path)
    if not exists(spark, merged_revisions_path(path)):
        return table.read()
    return apply_revisions(
        table.read(), _get_latest_for_pending_records(table), rules
    ).to(table.schema)


def merge_revisions(
    revisions: DataFrame, path: str, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Merge updates, inserts and deletes into the year-partitioned silver table and return it.

    A record's latest revision replaces all its rows and sets `revision_id`; columns missing from the
    revisions become null. Revisions are logged, so they can arrive in any order across any number of
    merges. Revisions left pending by `record_revisions` or an interrupted merge are also merged.
    Every affected year partition is rewritten, so record small batches and merge periodically.
    """
    table = _open_silver_with_revision_id(revisions.sparkSession, path)
    _log(revisions, table)
    with scratch_scope(table.spark):
        latest_revisions = _get_latest_for_pending_records(table)
        table.merge(
            latest_revisions.select("record_id"),
            build_revised_silver_rows(latest_revisions, rules),
        )
    return table.read()


def revision_versions(revisions: DataFrame) -> DataFrame:
    """Return every version of each revised record with its validity period (SCD Type 2)."""
    versions = revisions.select(
        "revision_id",
        "record_id",
        "revised_at",
        is_withdrawal().alias("withdrawn"),
        when(~is_withdrawal(), nan_to_null(lenient_double("foodvalue"))).alias(
            "foodvalue"
        ),
    ).distinct()
    return with_lag_and_lead(
        versions, ["record_id"], ["revised_at", "revision_id"], ["foodvalue"]
    ).select(
        "revision_id",
        "record_id",
        col("position").cast("int").alias("version_no"),
        col("revised_at").alias("valid_from"),
        col("next.revised_at").alias("valid_to"),
        "withdrawn",
        "foodvalue",
        col("previous.foodvalue").alias("previous_value"),
    )


def build_revision_history(revisions: DataFrame, path: str) -> DataFrame:
    """Write and return the revision history table."""
    with scratch_scope(revisions.sparkSession):
        return parquet_sink(revision_versions(revisions), path)
