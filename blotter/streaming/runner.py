"""Stream files from a landing location and apply each micro-batch to warehouse tables exactly once."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.operators.merge import compact
from blotter.scratch import scratch_scope
from blotter.warehouse import CommitMetadata, Table

# Caps the micro-batch size so that retries stay cheap when processing a large backlog.
MAX_BYTES_PER_TRIGGER = 256 << 30

# Each micro-batch may add a directory to a partition. Above this threshold, the directories are compacted.
_FOLDERS_PER_PARTITION = 16

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SETTING_LOCK = Lock()

# A target table and the function that writes a micro-batch to it with the given commit metadata.
Sink = tuple[Table, Callable[[DataFrame, CommitMetadata], object]]


def read_landing(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, which may be a directory or a single file."""
    rate_limit = (
        ("maxFilesPerTrigger", max_files)
        if max_files
        else ("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    )
    # Spark treats a plain path as a directory. A glob matching only this path works for a file or a directory.
    path_glob = re.sub(r"([\w.-]+)/*$", r"{\1}", path)
    return spark.readStream.schema(schema).option(*rate_limit).parquet(path_glob)


def start_append_stream(
    df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append ``df`` to ``table`` using Spark's file sink, whose metadata log provides exactly-once semantics.

    The query stops after processing the available data, unless a ``trigger_interval`` such as "5 minutes" is given.
    """
    if table.exists:
        table.register()
    else:
        table.adopt(f"{table.location}/appended", df.schema)
    with _default_to_rocksdb(table.spark):
        return (
            _create_stream_writer(df, table, trigger_interval)
            .format("parquet")
            .toTable(table.external_name)
        )


def start_merge_stream(
    df: DataFrame,
    sinks: Sequence[Sink],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Merge each micro-batch of ``df`` into the sinks in order. See `start_append_stream` for ``trigger_interval``.

    On restart, Spark replays the last micro-batch. Each table commits the batch ID atomically with the data,
    so batches that were already applied are skipped. Each micro-batch cleans up its own intermediate results.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sinks read the batch several times, and stateful operators must run exactly once even if no sink reads it.
        batch_df.persist().count()
        try:
            for table, write_batch in sinks:
                if table.marks.get("micro_batch", -1) < batch_id:
                    with scratch_scope(table.spark):
                        write_batch(batch_df, {"micro_batch": batch_id})
                    compact(table, _FOLDERS_PER_PARTITION)
        finally:
            batch_df.unpersist()

    first_table, _ = sinks[0]
    with _default_to_rocksdb(first_table.spark):
        return (
            _create_stream_writer(df, first_table, trigger_interval)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _create_stream_writer(
    df: DataFrame, table: Table, trigger_interval: str | None
) -> DataStreamWriter:
    # Store the checkpoint under the table location so that batch IDs cannot reset while the data still exists.
    writer = df.writeStream.option("checkpointLocation", f"{table.location}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Start queries with RocksDB unless a state store is configured, since Spark's default keeps state on the heap."""
    with _SETTING_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE, None)
        spark.conf.set(_STATE_STORE, configured_provider or _ROCKSDB)
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE)
