"""External catalog tables backed by Parquet directories. They work with or without a Hive metastore."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.columns import quoted
from quayside.runtime.filesystem import qualify_path, require_disjoint_paths


def _quote_identifier(name: str) -> str:
    return ".".join(quoted(part) for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, since the catalog resolves relative paths against its warehouse."""
    return f"LOCATION {_quote_literal(qualify_path(spark, path))}"


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The session's current database does not change."""
    location_clause = _location_clause(spark, location) if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table `database.table` exists in the catalog."""
    return spark.catalog.tableExists(_quote_identifier(name))


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register the external table `database.table` at `path`. An existing table is left unchanged."""
    schema_ddl = schema.toNullable().toDDL()
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema_ddl}) USING parquet"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    clauses.append(_location_clause(spark, path))
    if properties:
        pairs = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(" ".join(clauses))


def replace_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Drop the table `name` if it exists and register it again, preserving the files at `path`.

    Dropping a managed table deletes its files, so this raises ValueError if its location overlaps `path`.
    """
    if table_exists(spark, name):
        details = dict(
            spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)}")
            .drop("comment")
            .collect()
        )
        if details.get("Type") == "MANAGED":
            require_disjoint_paths(spark, path, details["Location"])
    spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
    register_table(spark, name, path, schema, properties, partition_by)


def sync_table(spark: SparkSession, name: str) -> None:
    """Recover partitions and refresh the table to pick up files written directly to storage."""
    table = _quote_identifier(name)
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, raising an error if it does not exist.

    The session's cached file listing is invalidated first, as a job may have rewritten the directory.
    """
    spark.catalog.refreshTable(_quote_identifier(name))
    return spark.table(_quote_identifier(name))


def run_query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run SQL with `:name` markers bound to `parameters` and unqualified table names resolved in `database`."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(
        _quote_identifier(database) if database else previous_database
    )
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
