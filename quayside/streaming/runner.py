"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.runtime.scratch import scratch_scope
from quayside.runtime.session import session_settings
from quayside.sources.csv_files import READ_OPTIONS
from quayside.sources.deliveries import as_deliveries
from quayside.sources.parquet import parquet_sink

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Each task holds three uncompressed copies of its share of a batch: about 40 times the Parquet size.
BYTES_PER_STATE_TASK = 4 * 2**20


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for a streaming query.

    Without a trigger `interval` such as "1 minute", the query processes the available input and stops.
    A checkpoint and its output must be kept or reset together. `state_partitions` defaults to the
    session's shuffle partition count and is fixed for the lifetime of the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def branch(self, sink_name: str) -> "StreamRun":
        """Copy these settings with a separate checkpoint subdirectory for one of a job's sinks."""
        return replace(self, checkpoint=f"{self.checkpoint}/{sink_name}")

    def bytes_per_batch(self, spark: SparkSession) -> int:
        """Return the maximum input bytes per batch for a query that keeps state per row or record.

        The state partition count is fixed, so only a batch size limit stops a backlog from exhausting memory.
        """
        return BYTES_PER_STATE_TASK * (
            self.state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None, bytes_per_batch: int | None = None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, even if they have just arrived.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows with the given `schema` from Parquet files, or CSV files with headers, arriving under `path`.

    Each batch reads up to `files_per_batch` files if set, otherwise as many as fit in `bytes_per_batch`
    (at least one). Remaining files are deferred to later batches.
    """
    read_options = READ_OPTIONS if file_format == "csv" else {}
    return _build_stream_reader(spark, files_per_batch, bytes_per_batch).load(
        path, file_format, schema, **read_options
    )


def read_delivery_stream(
    spark: SparkSession,
    path: str,
    charset: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one delivery row for each file that arrives under `path`."""
    return as_deliveries(
        _build_stream_reader(spark, files_per_batch).load(
            path, "binaryFile", _BINARY_FILE_SCHEMA
        ),
        charset,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun
) -> StreamingQuery:
    """Start a query, keeping state off-heap in RocksDB unless the session configures a state store."""
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    conf_overrides = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_CONF)
    )
    if run.state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    with session_settings(spark, conf_overrides):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{run.checkpoint}/progress"
        )


def append_to_folder(stream_df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append a stream to a Parquet directory, exactly once across restarts."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        run,
    )


def for_each_batch_single_pass(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    run: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like `for_each_batch`, but without materializing the batch, for a callback that reads it exactly once."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run,
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. A batch may be replayed after a restart.

    The batch is materialized first, so the callback can read it repeatedly with adaptive query execution enabled.
    """
    spark = stream_df.sparkSession
    staging_path = f"{run.checkpoint}/latest_batch"

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        parquet_sink(batch_df, staging_path)
        with scratch_scope(spark):
            process_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )

    return for_each_batch_single_pass(
        stream_df, materialize_and_process, run, output_mode
    )


def append_batch(
    batch_df: DataFrame, path: str, batch_id: int, compression: str = "snappy"
) -> DataFrame:
    """Write a batch to its `batch_no=` Parquet partition and return the stored rows. A replay overwrites the partition."""
    return parquet_sink(batch_df, f"{path}/batch_no={batch_id}", compression)


def append_batches(
    stream_df: DataFrame, path: str, run: StreamRun, output_mode: str
) -> StreamingQuery:
    """Append a stream's output in any `output_mode` to a Parquet table, exactly once across restarts."""
    return for_each_batch_single_pass(
        stream_df,
        lambda batch_df, batch_id: append_batch(batch_df, path, batch_id),
        run,
        output_mode,
    )
