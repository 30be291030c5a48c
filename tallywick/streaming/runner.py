"""Helpers for running checkpointed streams and incrementally updating daily result tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.execution import default_settings, get_parallelism
from tallywick.periods import DAY
from tallywick.sources.folders import Folder
from tallywick.sources.ledgers import MicroBatchStore, Transform
from tallywick.sources.tables import SummaryTable

# Default streaming config. Values set on the session take precedence.
STREAM_SETTINGS = {
    # State has one row per user, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits on a Spark watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_stream_start_lock = Lock()


def run_stream(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and returns. After a restart, the last batch may be
    replayed with the same batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_stream_settings(stream_df.sparkSession):
        query = writer.option(
            "checkpointLocation", folder.path_of("checkpoint")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_daily_results(
    stream_df: DataFrame,
    folder: Folder,
    aggregate_batch: Transform,
    combine: Transform,
    every: str | None,
) -> DataFrame:
    """Update ``DailyResults`` with the output of ``aggregate_batch`` for each micro-batch."""
    results = DailyResults(folder, aggregate_batch(stream_df).schema, combine)
    run_stream(
        stream_df,
        folder,
        lambda batch_df, batch_id: results.add(batch_id, aggregate_batch(batch_df)),
        every,
    )
    return results.table.read()


class DailyResults:
    """A day-partitioned ``results`` table and the per-batch increments it is derived from.

    ``combine`` aggregates the stored increments for a set of days into result rows. Its first
    output column must be the result date: the event day plus ``days_later``. Only days affected by
    a batch are read, only changed partitions are rewritten, and adding a batch is idempotent.
    """

    def __init__(
        self,
        folder: Folder,
        increment_schema: StructType,
        combine: Transform,
        days_later: int = 0,
    ) -> None:
        self._ledger = MicroBatchStore(folder / "ledger", increment_schema)
        self._combine = combine
        self._shift = days_later * DAY
        result_schema = combine(self._ledger.read([])).schema
        self.table = SummaryTable(
            folder / "results", result_schema, day_column=result_schema.names[0]
        )

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Record a micro-batch's increments and recompute results for the affected days."""
        if updated_days := self._ledger.record(batch_id, increments_df):
            result_dates = [day + self._shift for day in updated_days]
            self.table.update_days(
                self._combine(self._ledger.read(updated_days)), result_dates
            )


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults temporarily, since a query copies the session config at startup."""
    # AQE does not coalesce streaming shuffle partitions, and each one needs its own state store.
    settings = {
        **STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    with _stream_start_lock, default_settings(spark, settings):
        yield
