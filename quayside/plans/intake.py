"""Jobs that ingest CSV files delivered directly by offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sha2, struct, when, zeroifnull
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from quayside.functions.columns import quoted
from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.joins import around_keys, spread_join
from quayside.runtime.filesystem import (
    read_json_metadata,
    require_disjoint_paths,
    write_record,
)
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import FIGURE_COLUMNS, schema_of
from quayside.sources.deliveries import (
    DELIVERED_COLUMNS,
    validate_lines,
    field_named,
    filter_valid_lines,
    select_valid_records,
)
from quayside.sources.parquet import parquet_sink
from quayside.sources.partitioned import PartitionedTable

LEDGER_SCHEMA = schema_of(
    file_id=LongType(),
    run_no=IntegerType(),
    status=StringType(),
    duplicate_of=LongType(),
    rows_loaded=LongType(),
    received_at=TimestampNTZType(),
    digest=StringType(),
)


def _finished_runs(spark: SparkSession, ledger: str) -> int:
    return read_json_metadata(spark, f"{ledger}/_finished_runs.json") or 0


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Return one row per file processed by a completed run of `load_new_files`."""
    entries = PartitionedTable(spark, ledger, "run_no", LEDGER_SCHEMA).read()
    return entries.filter(col("run_no") <= _finished_runs(spark, ledger))


def find_new_files(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the deliveries whose `file_id` is not in `processed`.

    IDs are compared first, so file contents are only read for the ranges that contain new files.
    """
    new_ids = materialise(
        deliveries.select("file_id", "received_at").join(
            processed, "file_id", "left_anti"
        ),
        "unseen",
    )
    min_received_at = lit(
        new_ids.agg(F.min("received_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    candidates = around_keys(
        deliveries.filter(col("received_at") >= min_received_at), new_ids, "file_id"
    )
    return candidates.join(new_ids, "file_id", "left_semi")


def load_new_files(deliveries: DataFrame, bronze: str, ledger: str) -> DataFrame:
    """Append the valid lines of unprocessed files to bronze and return the ledger.

    A file with the same SHA-256 digest as an earlier one is recorded as its duplicate and skipped.
    Each run writes its own `run_no=` partition in bronze and in the ledger, and commits only when
    both are complete. Retrying an interrupted run reuses its number and overwrites its partitions.
    """
    spark = deliveries.sparkSession
    require_disjoint_paths(spark, bronze, ledger)
    run_no = _finished_runs(spark, ledger) + 1
    processed = read_ledger(spark, ledger).select(
        "file_id", "run_no", "received_at", "digest"
    )
    with scratch_scope(spark):
        audit_columns = {"run_no": lit(run_no), "digest": sha2("file_bytes", 256)}
        new_files = materialise(
            find_new_files(deliveries, processed).withColumns(audit_columns), "arrivals"
        )
        new_metadata = new_files.select(processed.columns)
        earliest = F.min(struct("run_no", "received_at", "file_id")).alias("original")
        by_digest = (
            processed.union(new_metadata)
            .groupBy("digest")
            .agg(earliest, F.max("run_no").alias("last_run"))
        )
        originals = materialise(
            by_digest.filter(col("last_run") == run_no), "originals"
        )

        ids_to_load = originals.filter(col("original.run_no") == run_no).select(
            "original.file_id"
        )
        lines = validate_lines(new_files.join(ids_to_load, "file_id", "left_semi"))
        loaded = parquet_sink(select_valid_records(lines), f"{bronze}/run_no={run_no}")

        is_duplicate = col("original.file_id") != col("file_id")
        entries = (
            spread_join(new_metadata, originals, ["digest"])
            .join(loaded.groupBy("file_id").count(), "file_id", "left")
            .select(
                "file_id",
                when(is_duplicate, "duplicate").otherwise("loaded").alias("status"),
                when(is_duplicate, col("original.file_id")).alias("duplicate_of"),
                zeroifnull("count").alias("rows_loaded"),
                "received_at",
                "digest",
            )
        )
        parquet_sink(entries, f"{ledger}/run_no={run_no}")
    write_record(spark, f"{ledger}/_finished_runs.json", run_no)
    return read_ledger(spark, ledger).drop("received_at", "digest")


def quarantine_csv_lines(
    deliveries: DataFrame, bronze: str, quarantine: str
) -> DataFrame:
    """Write valid lines to `bronze`; quarantine and return invalid ones with their location and error reason.

    Each file is decoded and parsed once, into a scratch table that feeds both outputs.
    """
    require_disjoint_paths(deliveries.sparkSession, bronze, quarantine)
    is_invalid = col("reason").isNotNull()
    error_columns = [
        when(is_invalid, col(name)).alias(name)
        for name in ("line_no", "reason", "raw_line")
    ]
    columns = ["file_id", *error_columns, *map(field_named, DELIVERED_COLUMNS)]
    with scratch_scope(deliveries.sparkSession):
        lines = materialise(validate_lines(deliveries).select(columns), "lines")
        parquet_sink(
            filter_valid_lines(lines).select("file_id", *DELIVERED_COLUMNS), bronze
        )
        return parquet_sink(
            lines.filter(is_invalid).drop(*DELIVERED_COLUMNS), quarantine
        )


def _get_columns_of_loaded_files(lines: DataFrame, rules: CleaningRules) -> set[str]:
    """Return the column names of all files with at least one row that passes the cleaning rules."""
    cleaned = clean(lines.select("names", *map(field_named, FIGURE_COLUMNS)), rules)
    column_names = (
        cleaned.select("names").distinct().select(explode("names")).distinct()
    )
    return {name for (name,) in column_names.collect() if name}


def evolve_silver_schema(
    deliveries: DataFrame, path: str, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Clean and merge files with different schemas into one silver table, and return it.

    The table has every named column of every file that contributes a row; columns outside `FIGURE_COLUMNS`
    remain strings. If no file contributes a row, the table is empty and has only `FIGURE_COLUMNS`.
    """
    with scratch_scope(deliveries.sparkSession):
        lines = materialise(
            filter_valid_lines(validate_lines(deliveries)).select("names", "fields"),
            "lines",
        )
        loaded_columns = _get_columns_of_loaded_files(lines, rules) or set(
            FIGURE_COLUMNS
        )
        columns = [*FIGURE_COLUMNS, *sorted(loaded_columns.difference(FIGURE_COLUMNS))]
        silver = clean(lines.select(*map(field_named, columns)), rules)
        return parquet_sink(
            silver.select([quoted(name) for name in columns if name in loaded_columns]),
            path,
        )
