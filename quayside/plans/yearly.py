"""Store silver partitioned by year, so individual years can be backfilled, appended to or corrected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, zeroifnull
from pyspark.sql.types import StructType

from quayside.functions.numbers import rounded_sum
from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.marts import TOTAL
from quayside.operators.revisions import apply_revisions, get_latest_revisions
from quayside.runtime.filesystem import exists
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import REVISIONS, SILVER
from quayside.sources import catalog
from quayside.sources.partitioned import PartitionedTable


def _open_table(spark: SparkSession, path: str, schema: StructType) -> PartitionedTable:
    sort_columns = tuple(name for name in schema.names if name.lower() == "record_id")
    return PartitionedTable(spark, path, "yearnum", schema, order=sort_columns)


def _open_table_like(silver: DataFrame, path: str) -> PartitionedTable:
    return _open_table(silver.sparkSession, path, silver.schema)


def merged_revisions_path(path: str) -> str:
    """Return the location of the revisions already merged into the silver table at `path`."""
    return f"{path}/_revisions/seen"


def open_by_year(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the existing silver table at `path` with schema merging, first completing any interrupted table merge."""
    table = PartitionedTable(spark, path, "yearnum", SILVER)
    table.recover()
    if table.partitions():
        return _open_table(
            spark, path, spark.read.parquet(path, mergeSchema=True).schema
        )
    if spark.read.schema(SILVER).parquet(path).inputFiles():
        raise ValueError(f"{path} is not stored by year")
    return table


def store_by_year(
    raw: DataFrame, path: str, rules: CleaningRules = MONEY_RULES
) -> None:
    """Clean raw records and write a silver table partitioned by year, overwriting any existing data."""
    silver = clean(raw, rules)
    _open_table_like(silver, path).create(silver)


def append_by_year(
    raw: DataFrame, path: str, rules: CleaningRules = MONEY_RULES
) -> None:
    """Clean raw records and append them to their year partitions. Any catalog table must be synced afterwards."""
    silver = clean(raw, rules)
    _open_table_like(silver, path).append(silver)


def _count_rows_by_year(silver: DataFrame) -> DataFrame:
    return materialise(
        silver.groupBy("yearnum").agg(count("*").alias("rows_before")), "years"
    )


def _compare_row_counts(counts_before: DataFrame, silver: DataFrame) -> DataFrame:
    counts_after = silver.groupBy("yearnum").agg(
        count("*").alias("rows_after"), rounded_sum("foodvalue").alias(TOTAL)
    )
    return counts_after.join(counts_before, "yearnum", "left").select(
        "yearnum", zeroifnull("rows_before").alias("rows_before"), "rows_after", TOTAL
    )


def backfill_years(
    raw: DataFrame, path: str, years: Sequence[int], rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Backfill `years` from the raw records and return row counts for every year before and after.

    Other partitions are not modified, and a requested year with no records ends up empty.
    Previously merged revisions are reapplied to the backfilled years.
    """
    table = open_by_year(raw.sparkSession, path)
    counts_before = _count_rows_by_year(table.read())
    silver = clean(raw, rules)
    revisions_path = merged_revisions_path(path)
    with scratch_scope(table.spark):
        if exists(table.spark, revisions_path):
            latest_revisions = materialise(
                get_latest_revisions(
                    table.spark.read.schema(REVISIONS).parquet(revisions_path)
                ),
                "winners",
            )
            silver = apply_revisions(silver, latest_revisions, rules)
        table.overwrite_partitions(silver, years)
    return _compare_row_counts(counts_before, table.read())


def compact_years(
    spark: SparkSession, path: str, small_file_mb: float = 8.0
) -> DataFrame:
    """Compact small files left by appends and return row counts for every year before and after.

    A year partition is compacted if it has multiple files with an average size below `small_file_mb`.
    """
    table = open_by_year(spark, path)
    counts_before = _count_rows_by_year(table.read())
    if table.partitions():
        files_by_year = spark.read.load(path, "binaryFile").groupBy("yearnum")
        compaction_flags = files_by_year.agg(
            ((count("*") > 1) & (avg("length") < small_file_mb * 2**20)).alias(
                "scattered"
            )
        )
        table.compact(
            row.yearnum for row in compaction_flags.filter("scattered").collect()
        )
    return _compare_row_counts(counts_before, table.read())


def declare_by_year(spark: SparkSession, table: str, path: str) -> None:
    """Register the silver table at `path` as the external, partitioned table `database.table`."""
    catalog.register_table(
        spark, table, path, open_by_year(spark, path).schema, partition_by=["yearnum"]
    )
    catalog.sync_table(spark, table)


def count_visible_rows(spark: SparkSession, table: str) -> DataFrame:
    """Eagerly count the rows per year that are visible to queries on a catalog table."""
    return _count_rows_by_year(catalog.read_table(spark, table))


def sync_by_year(
    spark: SparkSession, table: str, counts_before: DataFrame
) -> DataFrame:
    """Sync a catalog table with storage and compare yearly row counts with an earlier `count_visible_rows` result."""
    catalog.sync_table(spark, table)
    return _compare_row_counts(counts_before, catalog.read_table(spark, table))
