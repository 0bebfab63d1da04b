"""Exactly-once streaming sink that writes micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paceline.session import set_defaults
from paceline.sources.files import Folder
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse

ApplyBatch = Callable[[Transaction, DataFrame, Scratch], object]

# Streaming state holds every page key seen so far. Use RocksDB so it need not fit on the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_CONF = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _last_batch_key(name: str) -> str:
    return f"{name}.last_batch"


def commit_batch(
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Apply a micro-batch idempotently, committing its batch id in the same transaction.

    Stateful operators save their state when a batch is evaluated, so ``apply_batch`` must evaluate
    a stateful stream's batch exactly once. Replayed batches are evaluated and then discarded.
    """
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        if batch_id > txn.progress.get(_last_batch_key(name), -1):
            apply_batch(txn, batch_df, scratch)
            txn.progress[_last_batch_key(name)] = batch_id
        else:
            batch_df.write.format("noop").mode("append").save()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the warehouse.

    With an interval such as ``every="1 minute"`` it runs until stopped. Without one it works off
    what has landed and ends. The session is given RocksDB as its state store unless it names one.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.path}/_checkpoints/{name}")
    if _last_batch_key(name) in warehouse.snapshot().progress and not checkpoint.has(
        "offsets"
    ):
        # Spark would restart batch ids at 0, and new batches would be skipped as replays.
        raise RuntimeError(
            f"The stream {name} has run before, but {checkpoint.path} is gone."
        )
    set_defaults(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(
            lambda df, batch_id: commit_batch(
                warehouse, name, apply_batch, df, batch_id
            )
        )
        .start()
    )
