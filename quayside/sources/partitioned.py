"""Hive-style partitioned tables that support overwriting individual partitions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from quayside.functions.columns import quoted
from quayside.operators.joins import spread_join
from quayside.runtime.filesystem import (
    list_partition_values,
    read_json_metadata,
    write_record,
)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one `column=number` directory per partition, readable by any Spark reader.

    `column` is a non-null integer partition column, such as a year or a hash bucket, and is part of
    `schema`. Files are sorted by `order` to enable data skipping on lookups. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    column: str
    schema: StructType
    file_format: str = "parquet"
    order: tuple[str, ...] = ()

    def partitions(self) -> list[int]:
        """List the partition values that have a directory."""
        return list_partition_values(self.spark, self.path, self.column)

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if nothing has been written."""
        if not self.partitions():
            return self._no_rows()
        stored_df = self.spark.read.load(self.path, self.file_format, self.schema)
        return stored_df.select(*map(quoted, self.schema.names))

    def create(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._writer(self._clustered(rows)).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files, leaving existing files unchanged."""
        self.recover()
        self._writer(self._clustered(rows)).save(self.path, mode="append")

    def overwrite_partitions(self, rows: DataFrame, partitions: Iterable[int]) -> None:
        """Overwrite `partitions` with their matching `rows`, which must not be derived from this table."""
        self.recover()
        target_partitions = list(partitions)
        self._install(
            self._clustered(rows.filter(col(self.column).isin(target_partitions))),
            target_partitions,
        )

    def merge(
        self, keys_df: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Delete the stored rows that match `keys_df` and insert `rows`.

        Only affected partitions are rewritten. Their new contents are staged and recorded as
        pending before any partition changes, so `recover` can complete an interrupted merge.
        The table version is set to `version`, or incremented by default.
        """
        current_version = self.recover()
        stored_df = self.read()
        affected_partitions = self._partitions_of(rows)
        other_partitions = set(self.partitions()).difference(affected_partitions)
        if other_partitions:
            other_partitions_df = stored_df.filter(
                col(self.column).isin(other_partitions)
            )
            affected_partitions += self._partitions_of(
                spread_join(other_partitions_df, keys_df, keys_df.columns, "left_semi")
            )
        unmatched_df = spread_join(
            stored_df.filter(col(self.column).isin(affected_partitions)),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        merged_df = unmatched_df.unionByName(rows, allowMissingColumns=True).to(
            self.schema
        )
        self._rewrite(
            merged_df,
            affected_partitions,
            current_version + 1 if version is None else version,
        )

    def compact(self, partitions: Iterable[int]) -> None:
        """Compact `partitions` into well-sized files, with the same recovery guarantees as `merge`."""
        version = self.recover()
        target_partitions = list(partitions)
        self._rewrite(
            self.read().filter(col(self.column).isin(target_partitions)),
            target_partitions,
            version,
        )

    def version(self) -> int:
        """Return the version of the last recorded merge, or 0 if there is none."""
        return self._recorded()["version"]

    def recover(self) -> int:
        """Complete any interrupted merge and return the table version."""
        state = self._recorded()
        if state["pending"]:
            self._install(self.spark.read.parquet(self._staged_rows), state["pending"])
            write_record(self.spark, self._state, {**state, "pending": []})
            self._no_rows().write.parquet(self._staged_rows, mode="overwrite")
        return state["version"]

    def _recorded(self) -> dict:
        return read_json_metadata(self.spark, self._state) or {
            "version": 0,
            "pending": [],
        }

    @property
    def _state(self) -> str:
        return f"{self.path}/_merge/state.json"

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_merge/rows"

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [value for (value,) in rows.select(self.column).distinct().collect()]

    def _no_rows(self) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(columns).limit(0)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; Spark splits large partitions across tasks."""
        return rows.hint("rebalance", self.column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer whose directory names use the table's partition column casing, regardless of that in `rows`."""
        sorted_df = rows.withColumnRenamed(
            self.column, self.column
        ).sortWithinPartitions(self.column, *self.order)
        return sorted_df.write.format(self.file_format).partitionBy(self.column)

    def _rewrite(self, rows: DataFrame, partitions: list[int], version: int) -> None:
        self._clustered(rows).write.parquet(self._staged_rows, mode="overwrite")
        write_record(
            self.spark, self._state, {"version": version, "pending": partitions}
        )
        self.recover()

    def _install(self, rows: DataFrame, partitions: list[int]) -> None:
        observation = Observation()
        self._writer(
            rows.observe(observation, collect_set(self.column).alias("filled"))
        ).save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those individually.
        for value in (
            set(partitions)
            .difference(observation.get["filled"])
            .intersection(self.partitions())
        ):
            self._no_rows().drop(self.column).write.save(
                f"{self.path}/{self.column}={value}", self.file_format, mode="overwrite"
            )
