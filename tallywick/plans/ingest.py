"""Ingest logs and text exports into typed tables, and audit log delivery.

Invalid rows are never dropped: they are written to a quarantine table with a rejection reason.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import (
    run_concurrently,
    default_settings,
    materialize,
    num_partitions_for_files,
)
from tallywick.functions.times import timestamp_ntz_literal
from tallywick.operators import exports, quality
from tallywick.operators.audience import union_logs
from tallywick.periods import collect_distinct_days
from tallywick.plans.defaults import GRACE_MINUTES, NOW
from tallywick.sources.deliveries import ingest_new_files
from tallywick.sources.folders import Folder, output_folder
from tallywick.sources.inputs import (
    FEED,
    FEED_LINES,
    MESSAGE_LINES,
    MESSAGES,
    InputTable,
    read_logs,
)
from tallywick.sources.schemas import (
    BIGINT,
    DATE,
    EXPORT_LINES,
    FEED_EVENT,
    MESSAGE_EVENT,
    TEXT,
    columns,
)
from tallywick.sources.tables import (
    DailyPartitionedTable,
    UnpartitionedTable,
    AppendOnlyLogTable,
)

INGESTED_FEED = columns(*FEED_EVENT, line_id=BIGINT, day=DATE)
QUARANTINED_LINES = columns(*EXPORT_LINES, status=TEXT)

# When grouped by event, log rows take about 20 times their Parquet size in memory.
AUDITED_BYTES_PER_TASK = 4 * 1024 * 1024

# Small enough to sort in memory if a log is unordered. A lower value only produces smaller files.
STORED_BYTES_PER_TASK = 8 * 1024 * 1024
# Each open file has its own buffers. A task that reaches this many day partitions falls back to
# sorting its remaining rows.
OPEN_DAYS_PER_TASK = 16


def event_logs_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write both logs' valid rows partitioned by day, quarantine the rest and return row counts.

    Each input file is ingested once and appended to the data from earlier runs. ``out_dir`` can
    then be used as the ``data_dir`` of other jobs, which read only the partitions they need.

    Each task reads a small split of a log, so it covers few days. It keeps one writer open per day
    and streams rows to it, avoiding Spark's default of buffering all rows to sort them by day.
    """
    log_dfs = read_logs(
        spark, data_dir
    )  # Fails on a schema mismatch before anything is written.
    folder = output_folder(spark, out_dir, "event_logs")
    ingest_steps = [
        partial(_ingest_log, folder, FEED, data_dir, quality.feed_rejection_reason()),
        partial(
            _ingest_log, folder, MESSAGES, data_dir, quality.message_rejection_reason()
        ),
    ]
    num_partitions = max(
        num_partitions_for_files(log_df, STORED_BYTES_PER_TASK) for log_df in log_dfs
    )
    concurrent_writer_conf = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS_PER_TASK),
    }
    with default_settings(spark, concurrent_writer_conf):
        outcomes_df = union_logs(*run_concurrently(spark, ingest_steps))
    return outcomes_df.groupBy("service", "day", "outcome").agg(
        F.count("*").alias("n_rows")
    )


def feed_lines_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append valid export lines to a typed feed table; return every line's status and values.

    Lines are deduplicated on ``line_id``, so an export can be reprocessed or overlap an earlier
    one.
    """
    folder = output_folder(spark, out_dir, "feed_lines")
    parsed_df = materialize(
        exports.parse_lines(FEED_LINES.read(spark, data_dir), FEED_EVENT)
    )
    valid_df = _with_day_partition(parsed_df.filter("status = 'ok'")).select(
        *INGESTED_FEED.names
    )
    DailyPartitionedTable(folder / "exported_feed", INGESTED_FEED).append_missing(
        valid_df, ["line_id"]
    )
    _quarantine_lines(folder, FEED_LINES, parsed_df)
    return parsed_df.select("line_id", "status", *FEED_EVENT.names)


def message_lines_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the message log with missing exported messages and return counts per message.

    The export is reconciled against the log in ``out_dir``, which retains rows from earlier merges
    and first ingests any new input log files. If ``out_dir`` is the stored log's own folder,
    nothing is copied. Backfilled rows have ``loaded_at`` set to ``now``.
    """
    folder = output_folder(spark, out_dir, "message_lines")
    merged_table = _log_table(folder, MESSAGES)

    def copy_batch(batch_id: str, rows: DataFrame) -> None:
        merged_table.deliver(batch_id, _with_day_partition(rows))

    if not folder.is_same(Folder(spark, data_dir)):
        ingest_new_files(MESSAGES, data_dir, folder, copy_batch)
    lines_df = MESSAGE_LINES.read(spark, data_dir)
    parsed_df = materialize(
        exports.parse_lines(lines_df, MESSAGE_EVENT, allow_nulls=False)
    )
    _quarantine_lines(folder, MESSAGE_LINES, parsed_df)

    valid_df = parsed_df.filter("status = 'ok'")
    days = collect_distinct_days(_with_day_partition(valid_df))
    counts_df = materialize(
        exports.find_missing_messages(valid_df, merged_table.read(days))
    )
    missing_df = exports.repeat_rows(
        counts_df.select(*MESSAGE_EVENT.names, "n_added"), "n_added"
    )
    merged_table.append(
        _with_day_partition(
            missing_df.withColumn("loaded_at", timestamp_ntz_literal(now))
        )
    )
    return exports.count_log_matches(counts_df, merged_table.read(days), "n_after")


def log_delivery_audit(
    spark: SparkSession, data_dir: str, *, grace_minutes: int = GRACE_MINUTES
) -> DataFrame:
    """Count duplicate, late and early rows per log and day as data quality indicators.

    To detect duplicates, each task holds all its distinct events in memory, both before and after
    the shuffle. The partition count of both stages therefore scales with the size of the logs.
    """
    grace_period = timedelta(minutes=grace_minutes)
    log_dfs = read_logs(spark, data_dir)
    feed_metrics_df, message_metrics_df = (
        quality.compute_delivery_metrics(log_df, grace_period) for log_df in log_dfs
    )
    num_partitions = max(
        num_partitions_for_files(log_df, AUDITED_BYTES_PER_TASK) for log_df in log_dfs
    )
    small_partition_conf = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # Prevent AQE from coalescing the shuffle partitions back into large tasks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    # These settings apply at execution time, so materialize the small result while they are set.
    with default_settings(spark, small_partition_conf):
        return materialize(
            union_logs(feed_metrics_df, message_metrics_df).select(
                "service", *feed_metrics_df.columns
            )
        )


def _with_day_partition(rows: DataFrame) -> DataFrame:
    """Add the ``day`` partition column; rows with a null timestamp are kept with a null day."""
    return rows.withColumn("day", F.to_date("ts"))


def _log_table(folder: Folder, log: InputTable) -> AppendOnlyLogTable:
    return AppendOnlyLogTable(folder / log.file_name, columns(*log.schema, day=DATE))


def _ingest_log(
    folder: Folder, log: InputTable, data_dir: str, defect: Column
) -> DataFrame:
    """Append to a log's main and quarantine tables; return every row's ``day`` and ``outcome``.

    Logs are in arrival order, so each task covers few days and valid rows need no shuffle.
    The rare invalid rows are rebalanced so that each task does not write its own tiny file.
    """
    log_table = _log_table(folder, log)
    quarantine_table = AppendOnlyLogTable(
        folder / f"{log.name}_quarantine", columns(*log_table.schema, reason=TEXT)
    )

    def write_batch(batch_id: str, rows: DataFrame) -> None:
        checked_df = _with_day_partition(rows).withColumn("reason", defect)
        log_table.deliver(
            batch_id, checked_df.filter(F.isnull("reason")).drop("reason")
        )
        quarantine_table.deliver(
            batch_id, checked_df.filter(F.isnotnull("reason")).hint("rebalance", "day")
        )

    ingest_new_files(log, data_dir, folder, write_batch)
    valid_df = log_table.read().select("day", F.lit("stored").alias("outcome"))
    return valid_df.unionByName(
        quarantine_table.read().select("day", F.col("reason").alias("outcome"))
    )


def _quarantine_lines(
    folder: Folder, export_table: InputTable, parsed_df: DataFrame
) -> None:
    invalid_df = parsed_df.filter("status != 'ok'").select(*QUARANTINED_LINES.names)
    quarantine_table = UnpartitionedTable(
        folder / f"{export_table.name}_quarantine", QUARANTINED_LINES
    )
    quarantine_table.append_missing(invalid_df, ["line_id"])
