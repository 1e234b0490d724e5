"""Exactly-once micro-batch writes to a target."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geosluice.sinks.target import Transaction, Target

CHECKPOINT_FOLDER = "_checkpoint"

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_rocksdb_state_store(stream: DataFrame) -> DataFrame:
    """Use the RocksDB state store unless the session configures another provider.

    Without a watermark, state grows without bound and would exhaust the heap.
    """
    for key, value in _STATE_STORE_SETTINGS.items():
        if stream.sparkSession.conf.get(key, None) is None:
            stream.sparkSession.conf.set(key, value)
    return stream


def write_batches_to_target(
    stream: DataFrame,
    target: Target,
    load_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Write each micro-batch with ``load_batch`` and commit it as one version of the target.

    The batch ID is committed together with the rows, so when Spark replays a batch after a
    restart, the ID shows whether it has already been written.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.refresh()
        last_committed_id = target.notes.get("batch_id", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint is behind the tables in {target.folder.root}"
            )
        if batch_id == last_committed_id:
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        with target.change() as transaction:
            transaction.notes["batch_id"] = batch_id
            load_batch(batch_df, transaction)

    checkpoint_path = target.folder.path(CHECKPOINT_FOLDER)
    return stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_path
    )


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], target: Target, table: str
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, writing only the keys updated by each batch."""

    def merge_updates(updates_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(table, updates_df, keys)

    return write_batches_to_target(
        with_rocksdb_state_store(aggregates), target, merge_updates
    ).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
