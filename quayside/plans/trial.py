"""Temporary lakes for running jobs on the source tables without modifying a real lake."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quayside.lake import Lake
from quayside.operators.marts import total_by_country
from quayside.runtime.scratch import new_scratch_path
from quayside.sources.parquet import parquet_sink
from quayside.sources.tables import load_silver


@contextmanager
def trial_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield an empty lake in the scratch directory. On exit, drop its catalog entries but keep its files."""
    root = new_scratch_path(spark, "lake")
    database = f"trial_{uuid.uuid4().hex}"
    try:
        yield Lake.under(root, database=database, database_location=f"{root}/database")
    finally:
        if spark.catalog.databaseExists(database):
            spark.sql(f"DROP DATABASE {database} CASCADE")


@contextmanager
def lake_with_silver(spark: SparkSession, tables_dir: str) -> Iterator[Lake]:
    """Yield a temporary lake whose silver layer contains the cleaned records with all their columns."""
    with trial_lake(spark) as lake:
        parquet_sink(load_silver(spark, tables_dir), lake.silver)
        yield lake


@contextmanager
def lake_with_country_mart(spark: SparkSession, tables_dir: str) -> Iterator[Lake]:
    """Yield a temporary lake containing the country mart."""
    with trial_lake(spark) as lake:
        parquet_sink(
            total_by_country(load_silver(spark, tables_dir)), lake.country_mart
        )
        yield lake
