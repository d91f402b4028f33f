"""Model silver as a star schema for dashboards: a narrow fact table and three dimensions with stable surrogate keys."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, when, zeroifnull
from pyspark.sql.types import IntegerType, LongType, StringType

from quayside.operators.joins import null_safe_join, spread_join
from quayside.operators.running import running_sums
from quayside.runtime.filesystem import read_json_metadata, write_record
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import schema_of
from quayside.sources.parquet import parquet_scan, parquet_sink
from quayside.sources.partitioned import PartitionedTable

DIMENSIONS = ("country", "commodity", "category")
_FACT_COLUMNS = ("record_id", "yearnum", "foodvalue")
_SURROGATE_KEYS = tuple(f"{name}_key" for name in DIMENSIONS)


def _finished_runs(spark: SparkSession, path: str) -> int:
    return read_json_metadata(spark, f"{path}/_finished_runs.json") or 0


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the committed members and surrogate keys of one of the `DIMENSIONS`. Countries include their region."""
    string_fields = dict.fromkeys(
        (name, "region_name") if name == "country" else (name,), StringType()
    )
    schema = schema_of(
        **{f"{name}_key": LongType()}, **string_fields, run_no=IntegerType()
    )
    members = PartitionedTable(spark, f"{path}/{name}", "run_no", schema).read()
    return members.filter(col("run_no") <= _finished_runs(spark, path)).drop("run_no")


def _build_new_members(
    values: DataFrame, existing_members: DataFrame, name: str
) -> DataFrame:
    """Assign the next surrogate keys, in code point order, to `values` not yet in the dimension. Null gets key 0."""
    key_column = f"{name}_key"
    max_key = existing_members.agg(zeroifnull(F.max(key_column))).first()[0]
    new_values = null_safe_join(values, existing_members, [name], "left_anti")
    ranked = running_sums(new_values, [], [asc_nulls_last(name)], {"place": lit(1)})
    return ranked.select(
        when(isnull(name), 0).otherwise(max_key + col("place")).alias(key_column), name
    )


def load_star_schema(
    silver: DataFrame, countries: DataFrame, path: str, load_id: str = "all"
) -> None:
    """Load silver rows into the star schema at `path` under `load_id`, inserting any new dimension members.

    Surrogate keys never change, and rerunning a load overwrites only its own fact partition. New
    members are committed only after all three dimensions are written, and facts are written last,
    so an interrupted load leaves no key gaps or orphaned facts.
    """
    if not re.fullmatch(r"[\w-]+", load_id):
        raise ValueError(
            "A load id consists of letters, digits, underscores and hyphens"
        )
    spark = silver.sparkSession
    run_no = _finished_runs(spark, path) + 1
    with scratch_scope(spark):
        facts = materialise(silver.select(*_FACT_COLUMNS, *DIMENSIONS), "facts")
        dimension_values = materialise(
            facts.unpivot([], list(DIMENSIONS), "dimension", "value").distinct(),
            "names",
        )
        for name in DIMENSIONS:
            values = dimension_values.filter(col("dimension") == name).select(
                col("value").alias(name)
            )
            new_members = _build_new_members(
                values, read_dimension(spark, path, name), name
            )
            if name == "country":
                new_members = new_members.join(
                    countries.select("country", "region_name"), "country", "left"
                )
            parquet_sink(new_members, f"{path}/{name}/run_no={run_no}")
        write_record(spark, f"{path}/_finished_runs.json", run_no)
        for name in DIMENSIONS:
            facts = spread_join(facts, read_dimension(spark, path, name), [name])
        parquet_sink(
            facts.select(*_FACT_COLUMNS, *_SURROGATE_KEYS),
            f"{path}/facts/load_id={load_id}",
        )


def read_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table joined to its dimensions, including surrogate keys, member names and region."""
    facts = parquet_scan(spark, f"{path}/facts").select(
        *_FACT_COLUMNS, *_SURROGATE_KEYS
    )
    for name, key_column in zip(DIMENSIONS, _SURROGATE_KEYS):
        facts = spread_join(facts, read_dimension(spark, path, name), [key_column])
    return facts
