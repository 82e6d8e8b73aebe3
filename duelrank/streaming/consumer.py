"""Base classes and helpers for stream consumers that commit each micro-batch atomically.

On restart, Spark replays the micro-batch that was in progress when the query stopped. A consumer
commits its tables together with the batch ID, so it can detect and skip a replayed batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duelrank.errors import SavedStateError
from duelrank.operators.ratings import pairs, select_valid_pairs
from duelrank.sources.files import exists
from duelrank.sources.journal import Change, Journal, Table
from duelrank.sources.schemas import PAIRS_SCHEMA
from duelrank.sources.scratch import scratch_scope

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Consumer(ABC):
    """Base stream consumer that maintains its tables and checkpoint under ``path``."""

    TABLES: ClassVar[Mapping[str, Table]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.journal = Journal(spark, path, self.TABLES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`absorb`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> Change:
        """Return the table changes to commit for a micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from any checkpoint; ``trigger`` is forwarded to Spark.

        Raises:
            SavedStateError: If the tables exist but the checkpoint is missing. Spark would restart
                batch IDs from zero, and new batches would be mistaken for replays.
        """
        checkpoint_path = f"{self.journal.path}/_progress"
        if "delivery" in self.journal.notes and not exists(self.spark, checkpoint_path):
            raise SavedStateError(
                f"the stream's progress is missing from {checkpoint_path}"
            )
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._deliver)
        writer = writer.option("checkpointLocation", checkpoint_path)
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available data, then stop the query."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.journal.notes.get("delivery", -1):
            # Upstream stateful operators commit their state only if the micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            change = self.absorb(batch_df)
            metadata = {**change.notes, "delivery": batch_id}
            self.journal.commit(Change(change.append, change.replace, metadata))


SEEN_PAIRS_TABLE = Table(PAIRS_SCHEMA, pairs, bucket_by=["user_id"])
"""The ``seen`` table, for consumers that need the rating history of a micro-batch's users."""


class HistoryConsumer(Consumer):
    """Consumer that persists the distinct pairs of a rating history with its first micro-batch.

    Later micro-batches read only the buckets for their own users and never rescan the history.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame) -> None:
        super().__init__(spark, path)
        self._history = history

    def seen_by(self, users_df: DataFrame) -> DataFrame:
        """Return a superset of the pairs seen so far for each ``user_id`` in ``users_df``."""
        return (
            self.journal.read("seen", users_df)
            if self.journal.commits
            else select_valid_pairs(self._history)
        )

    def newly_seen(self, *new_pair_dfs: DataFrame) -> dict[str, DataFrame]:
        """Return the pairs to append to ``seen``, including the history on the first commit."""
        dfs = new_pair_dfs if self.journal.commits else (self._history, *new_pair_dfs)
        return {"seen": pairs(*dfs)} if dfs else {}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    No watermark is used because late rows must not be lost, so the state holds one key per distinct
    row. Spark shuffles all duplicates of a row to the same task, so each Arrow batch is
    deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless one is configured."""
    unset_keys = [key for key in _STATE_STORE if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
