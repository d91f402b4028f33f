"""Tables and document directories that support upserts and deletes by key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from quayside.functions.columns import hash_bucket
from quayside.operators.joins import null_safe_join
from quayside.runtime.filesystem import read_json_metadata, write_record
from quayside.schemas import schema_of
from quayside.sources.partitioned import PartitionedTable

_MAX_UNCOMPACTED_BATCHES = 64


class KeyedTable:
    """A merge-on-read table, hash-partitioned by key into `bucket=number` directories, with a change log.

    Changes are appended to the log, so write cost scales with the batch size. The log is compacted into the
    buckets once its key count exceeds `backlog` times their row count; until then, `read` applies it.
    With a backlog of 0 the buckets are always up to date, for readers that do not support the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        file_format: str = "parquet",
        backlog: float = 1.0,
    ):
        self._spark = spark
        self._columns = schema.names
        self._keys = list(keys)
        self._backlog = backlog
        bucket_schema = StructType(
            [*schema.toNullable(), *schema_of(bucket=IntegerType())]
        )
        log_schema = StructType(
            [
                *schema.toNullable(),
                *schema_of(tombstone=BooleanType(), version=IntegerType()),
            ]
        )
        self._buckets = PartitionedTable(
            spark, path, "bucket", bucket_schema, file_format, tuple(keys)
        )
        self._log = PartitionedTable(
            spark, f"{path}/_changes/log", "version", log_schema, order=tuple(keys)
        )
        self._log_record = f"{path}/_changes/batches.json"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        base_df = self._buckets.read().drop("bucket")
        if not self._waiting():
            return base_df
        keys, rows = self._net_effect(self._logged_changes())
        return null_safe_join(base_df, keys, self._keys, "left_anti").unionByName(rows)

    def create(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._buckets.create(self._bucketed(rows, rows.count()))

    def upsert(
        self, changed_keys_df: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Replace the rows for each key in `changed_keys_df` with `rows`. Keys without new rows are deleted."""
        version = max(self.recover() + 1, version or 0)
        keys = changed_keys_df.select(self._keys)
        rows = rows.select(self._columns)
        logged_counts = self._waiting()
        size = self._buckets.read().count()
        pending_counts = {**logged_counts, version: keys.count()}
        if not pending_counts[version]:
            return
        changes_df = keys.withColumn("tombstone", lit(True)).unionByName(
            rows, allowMissingColumns=True
        )
        changes_df = changes_df.withColumn("version", lit(version)).to(self._log.schema)
        if (
            sum(pending_counts.values()) <= self._backlog * size
            and len(pending_counts) <= _MAX_UNCOMPACTED_BATCHES
        ):
            self._log.overwrite_partitions(changes_df, [version])
            write_record(self._spark, self._log_record, list(pending_counts.items()))
            return
        if logged_counts:
            keys, rows = self._net_effect(
                self._logged_changes().unionByName(changes_df)
            )
        self._buckets.merge(
            keys, self._bucketed(rows, max(size, *pending_counts.values())), version
        )
        if logged_counts:
            self._log.create(changes_df.limit(0))

    def recover(self) -> int:
        """Complete any interrupted upsert and return the table version."""
        return max([self._buckets.recover(), *self._waiting()])

    def _waiting(self) -> dict[int, int]:
        """Return the key count for each committed log version that has not been compacted yet."""
        compacted_version = self._buckets.version()
        return {
            version: key_count
            for version, key_count in read_json_metadata(self._spark, self._log_record)
            or []
            if version > compacted_version
        }

    def _logged_changes(self) -> DataFrame:
        return self._log.read().filter(col("version").isin(list(self._waiting())))

    def _net_effect(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the changed keys and the non-tombstone rows from each key's latest version."""
        versioned_df = changes_df.withColumn(
            "_last", F.max("version").over(Window.partitionBy(*self._keys))
        )
        rows = versioned_df.filter("version = _last AND tombstone IS NULL")
        return changes_df.filter("tombstone").select(self._keys), rows.select(
            self._columns
        )

    def _bucketed(self, rows: DataFrame, size: int) -> DataFrame:
        """Assign hash buckets. Their count and size scale with sqrt(`size`), so each holds a shrinking share of the table."""
        return rows.withColumn(
            "bucket", hash_bucket(self._keys, 2 ** (math.isqrt(size) // 4).bit_length())
        )
