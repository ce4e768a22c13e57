"""Streaming query runner and shared sink helpers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from examlake.operators.joins import bloom_filter
from examlake.session import temporary_settings
from examlake.sources.batches import BatchId
from examlake.sources.files import Folder
from examlake.sources.partitions import partitions_of
from examlake.sources.warehouse import Table

Sink = Callable[[DataFrame, BatchId], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
ROCKSDB_SETTINGS = {
    # Keep state on disk rather than on the heap, and upload only each micro-batch's changelog.
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query with the given checkpoint location and trigger.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, dedicated to this job and its outputs.
        every: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available input and then stops.
        state_partitions: Number of state store partitions. Spark fixes this on the first run,
            so size it for the expected peak load. Defaults to the session's number of
            shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch of ``df`` to ``sink`` at least once."""

        def write_batch(batch: DataFrame, batch_number: int) -> None:
            # The query ID is stored in the checkpoint, so it changes whenever batch numbers reset.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            sink(batch, BatchId(query_id, batch_number))

        spark = df.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with temporary_settings(spark, self._defaults(spark), overrides):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        defaults = {
            # Merge session windows before the shuffle to reduce skew from hot keys.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        if (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        ):
            defaults |= ROCKSDB_SETTINGS
        if Folder(spark, self.checkpoint).is_local():
            defaults |= LOCAL_DISK_SETTINGS
        return defaults

    def has_run(self, spark: SparkSession) -> bool:
        """Return whether the job has committed at least one micro-batch."""
        return bool((Folder(spark, self.checkpoint) / "commits").names())

    def state(self, spark: SparkSession, operator: int) -> DataFrame:
        """Read a stateful operator's state as of the last batch. Operators are numbered from the sink."""
        return spark.read.load(self.checkpoint, "statestore", operatorId=operator)


def upsert_sink(table: Table) -> Sink:
    """Return an idempotent update-mode sink that upserts each micro-batch into ``table``."""

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        table.upsert(batch_df)
        table.compact_if_due()

    return write_batch


def upsert_and_read_groups(
    table: Table, batch: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``table`` and return all stored rows of the affected groups.

    Bloom filter false positives may add a few other groups, but every returned group is complete.
    A group must not span multiple partitions.
    """
    table.upsert(batch)
    table.compact_if_due()
    return bloom_filter(
        table.read(partitions_of(batch, table.spec)), batch, group_columns
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written to multiple sinks, then unpersist it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
