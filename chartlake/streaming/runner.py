"""Shared helpers for running streaming queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartlake.sources.store import Store
from chartlake.sources.stored import StoredTable

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass `{"processingTime": "1 minute"}` to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Late rows are never dropped, so state grows with the data. RocksDB keeps it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(
    writer: DataStreamWriter, store: Store, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with its checkpoint in the store, so that it resumes where it stopped.

    `STATE_STORE_SETTINGS` apply to this query only and do not override values already set on the session.
    """
    conf = store.spark.conf
    spark_context = store.spark.sparkContext
    settings = dict(STATE_STORE_SETTINGS)
    if spark_context.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(spark_context.defaultParallelism)
    unset_keys = [key for key in settings if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, settings[key])
    try:
        return (
            writer.option("checkpointLocation", f"{store.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's latest write came from this micro-batch."""
    latest_write = next(table.newest_first(), None)
    return (
        latest_write is not None and latest_write.notes.get("micro_batch") == batch_id
    )


def write_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently, since Spark replays the last micro-batch after a failure."""
    if is_batch_committed(table, batch_id):
        # The batch must still be evaluated for the streaming state to be updated.
        rows.write.format("noop").mode("append").save()
    else:
        table.write(rows, micro_batch=batch_id)
