"""Readers and writers for Parquet, the storage format of the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. Raises an error if the path does not exist."""
    return spark.read.parquet(path)


def count_parquet_rows(spark: SparkSession, *paths: str) -> int:
    """Return the total row count across `paths` without reading any columns."""
    return spark.read.schema(StructType()).parquet(*paths).count()


def parquet_sink(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Overwrite a Parquet directory with `df` and return the stored table."""
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
