"""Streaming deduplication that stores each feed event exactly once, even if it is redelivered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import default_settings, num_partitions_for_rows
from tallywick.functions.actions import count_likes, count_views
from tallywick.functions.times import minute_of_day
from tallywick.periods import rows_per_day, with_day
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED
from tallywick.sources.ledgers import MicroBatchStore
from tallywick.sources.schemas import BINARY, DATE, FEED_EVENT, FEED_LOG, INT, columns
from tallywick.sources.tables import AppendOnlyLogTable
from tallywick.streaming.runner import run_stream

STORED_FEED = columns(*FEED_LOG, day=DATE)
EVENT_INDEX = columns(day=DATE, cell=INT, digest=BINARY)

# Log rows are over 10x larger in memory than in Parquet, so default-sized splits spill to disk.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def stream_feed_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated feed events to a day-partitioned table and return daily event counts.

    Duplicates can arrive arbitrarily far apart, so every stored event's digest is indexed by day
    and minute. Duplicates share the same event minute, so a batch reads only the minutes it
    contains. Events are written in timestamp order, which lets index entries be built from the
    written files without another shuffle. Rows with a null timestamp are quarantined.
    """
    folder = output_folder(spark, out_dir, "feed_dedup_stream")
    events_table = AppendOnlyLogTable(folder / FEED.file_name, STORED_FEED)
    index = MicroBatchStore(folder / "index", EVENT_INDEX, from_sorted_files=True)
    quarantine_folder = folder / f"{FEED.name}_quarantine"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        row_counts = _quarantine_and_count(
            batch, quarantine_folder.path_of(f"batch_id={batch_id}")
        )
        incoming_df = _with_index_entry(with_day(batch))
        delivery = f"batch-{batch_id}"
        num_partitions = num_partitions_for_rows(sum(row_counts.values()))
        new_df = _exclude_indexed_rows(
            incoming_df, index.read_near(incoming_df), num_partitions
        )
        # Write events before the index: a replay either overwrites them or finds no new events.
        events_table.deliver(delivery, _deduplicate_events(new_df, num_partitions))
        written_day_counts = {
            day: count
            for day, count in row_counts.items()
            if events_table.has_delivery(delivery, day)
        }
        written_df = _with_index_entry(
            events_table.read_delivery(delivery, written_day_counts.keys())
        )
        index.record(
            batch_id, written_df.select(*EVENT_INDEX.names), written_day_counts
        )

    # Each batch splits files using this session's config, not the stream's copy of it.
    with default_settings(spark, SMALL_SPLITS):
        run_stream(
            FEED.stream(spark, data_dir, files_per_batch), folder, process_batch, every
        )
    return (
        events_table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("n_events"),
            count_views().alias("n_views"),
            count_likes().alias("n_likes"),
        )
    )


def _quarantine_and_count(batch: DataFrame, path: str) -> dict[date, int]:
    """Write rows with a null timestamp to ``path`` and count the rest per day in the same scan."""

    def write_quarantine(rows: DataFrame) -> None:
        rows.filter(F.isnull("ts")).drop("day").write.mode("overwrite").parquet(path)

    row_counts = rows_per_day(
        batch.withColumn("day", F.to_date("ts")), during=write_quarantine
    )
    return {day: count for day, count in row_counts.items() if day is not None}


def _exclude_indexed_rows(
    rows: DataFrame, index_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Anti-join ``rows`` against ``index_df``. ``num_partitions`` is sized for ``rows`` alone."""
    repartitioned_index_df = index_df.repartition(
        num_partitions + num_partitions_for_rows(index_df.count()), *EVENT_INDEX.names
    )
    return rows.join(repartitioned_index_df, EVENT_INDEX.names, "left_anti")


def _deduplicate_events(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate events, keeping the earliest ``loaded_at``, and sort them by timestamp.

    A single shuffle co-locates duplicates and gives each task a contiguous time range to write.
    Range partitioning uses all event columns, so even events with the same timestamp are spread
    across tasks.
    """
    event_columns = ["ts", *(name for name in FEED_EVENT.names if name != "ts")]
    grouped = (
        rows.select(*FEED_LOG.names)
        .repartitionByRange(num_partitions, *event_columns)
        .groupBy(*event_columns)
    )
    deduplicated_df = with_day(grouped.agg(F.min("loaded_at").alias("loaded_at")))
    return deduplicated_df.sortWithinPartitions("day", "ts")


def _with_index_entry(events_df: DataFrame) -> DataFrame:
    return events_df.withColumns(
        {"cell": minute_of_day(F.col("ts")), "digest": _event_digest()}
    )


def _event_digest() -> Column:
    """Hash all event fields with SHA-256 truncated to 128 bits, distinguishing null from text."""
    event_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in FEED_EVENT.names))
    )
    return F.substring(F.unhex(F.sha2(event_json, 256)), 1, 16)
