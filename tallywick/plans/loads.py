"""Jobs that build the nightly activity rollup by gender, age and OS, and maintain its table.

The report table is partitioned by ``date``, the load date; its metrics cover the previous day.
``table_dir`` is the table's directory. If omitted, the job creates a new table in shared storage.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.operators import rollups, units
from tallywick.operators.audience import union_logs
from tallywick.periods import DAY, Period, collect_distinct_days, filter_days, with_day
from tallywick.plans.defaults import LOAD_TIME, RUN_DATE
from tallywick.sources import schemas
from tallywick.sources.deliveries import compute_content_hash
from tallywick.sources.folders import Folder, output_folder
from tallywick.sources.inputs import DAILY_REPORT, FEED, MESSAGES, read_logs
from tallywick.sources.ledgers import UpsertTable
from tallywick.sources.tables import SummaryTable

DAYS_PER_COMMIT = 15


def feed_user_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count yesterday's views and likes by user, gender, age band and OS."""
    return rollups.feed_activity(
        FEED.read(spark, data_dir, Period.before(run_date))
    ).drop("day")


def message_user_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count yesterday's messages sent and received per user."""
    return rollups.message_counts(
        MESSAGES.read(spark, data_dir, Period.before(run_date))
    )


def user_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Join yesterday's feed and message counts, keeping only users of both services."""
    feed, messages = read_logs(spark, data_dir, Period.before(run_date))
    joined = rollups.join_activity(
        rollups.feed_activity(feed), rollups.message_activity(messages)
    )
    return joined.drop("day")


def dimension_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    stamp_event_day: bool = False,
) -> DataFrame:
    """Build the rows for the nightly load; ``stamp_event_day`` sets ``date`` to the event date."""
    slices = rollups.build_report_slices(
        *read_logs(spark, data_dir, Period.before(run_date))
    )
    return (
        slices.withColumn("date", F.date_sub("date", 1)) if stamp_event_day else slices
    )


def dimension_slices_all_users(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build yesterday's rollup for all users; the nightly load has only users of both services."""
    return rollups.build_report_slices(
        *read_logs(spark, data_dir, Period.before(run_date)), how="full"
    )


def daily_report_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    table_dir: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Run the nightly load: overwrite the run date's partition with yesterday's rollup.

    Previous loads are first imported from the ``daily_report`` input. The job is idempotent and
    returns the full table. If ``catalog_name`` is set, the table is also registered for SQL access.
    """
    table = _report_table(spark, table_dir)
    _import_existing_report(table, data_dir)
    table.replace_days(dimension_slices(spark, data_dir, run_date=run_date), [run_date])
    if catalog_name is not None:
        table.register(catalog_name)
    return table.read()


def daily_report_append(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    table_dir: str | None = None,
) -> DataFrame:
    """Append yesterday's rollup to the report table without modifying existing rows.

    Previous loads are first imported from the ``daily_report`` input. Reruns append duplicate rows,
    which suits an append-only history of all loads; otherwise use ``daily_report_load``.
    """
    table = _report_table(spark, table_dir)
    _import_existing_report(table, data_dir)
    table.append(dimension_slices(spark, data_dir, run_date=run_date))
    return table.read()


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    table_dir: str | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Backfill every day in the feed log that is missing from the report table; return the table.

    Days are committed in batches, so an interrupted run loses at most one batch of work.
    """
    table = _report_table(spark, table_dir)
    feed, messages = read_logs(spark, data_dir)
    missing_days = _find_missing_days(table, collect_distinct_days(with_day(feed)))
    for start in range(0, len(missing_days), days_per_commit):
        _load_days(table, feed, messages, missing_days[start : start + days_per_commit])
    return table.read()


def daily_report_late_restate(
    spark: SparkSession,
    data_dir: str,
    *,
    table_dir: str | None = None,
    load_time: time = LOAD_TIME,
    loaded_since: datetime = datetime.min,
) -> DataFrame:
    """Restate the report table to include late-arriving rows, and return the changes.

    Missing dates are first backfilled as of their nightly load at ``load_time``. Only days that
    received late rows at or after ``loaded_since`` are recomputed, so a scheduled run should pass
    the previous run's timestamp. Only partitions whose metrics changed are rewritten.
    """
    table = _report_table(spark, table_dir)
    feed, messages = read_logs(spark, data_dir)
    is_late = rollups.missed_nightly_load(load_time)
    max_late_arrival = F.max(F.when(is_late, F.col("loaded_at")))
    late_arrival_by_day = dict(
        with_day(union_logs(feed, messages))
        .groupBy("day")
        .agg(max_late_arrival)
        .collect()
    )
    _load_days(
        table,
        feed.filter(~is_late),
        messages.filter(~is_late),
        _find_missing_days(table, late_arrival_by_day),
    )

    late_days = [
        day
        for day, arrival in late_arrival_by_day.items()
        if arrival and arrival >= loaded_since
    ]
    restated = rollups.build_report_slices(
        filter_days(feed, late_days), filter_days(messages, late_days)
    )
    existing = table.read([day + DAY for day in late_days])
    changes = materialize(rollups.find_changed_slices(existing, restated))
    changed_dates = collect_distinct_days(changes, "date")
    table.replace_days(
        rollups.upsert_slices(table.read(changed_dates), changes), changed_dates
    )
    return changes


def user_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batch: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Upsert one feed batch into the running totals per user and group; return the totals.

    The batch is the entire feed table in ``data_dir``. Its ID is ``batch``, or a content hash if
    omitted. The upsert is idempotent, and batches may arrive in any order.
    """
    folder = output_folder(spark, table_dir, "user_totals")
    return merge_into_totals(FEED.read(spark, data_dir), folder, batch)


def merge_into_totals(
    feed: DataFrame, folder: Folder, batch: str | None = None
) -> DataFrame:
    """Idempotently merge a feed batch's totals into the table in ``folder``; return the table."""
    table = UpsertTable(folder, schemas.USER_TOTALS, units.merge_totals)
    table.upsert(
        batch or compute_content_hash(feed.drop("day")), units.batch_totals(feed)
    )
    return table.read()


def _report_table(spark: SparkSession, table_dir: str | None) -> SummaryTable:
    folder = output_folder(spark, table_dir, "daily_report")
    return SummaryTable(folder, schemas.DAILY_REPORT, "date")


def _import_existing_report(table: SummaryTable, data_dir: str) -> None:
    """Append dates missing from the table from the ``daily_report`` input, if it exists."""
    spark = table.folder.spark
    if DAILY_REPORT.exists(spark, data_dir):
        existing_report = DAILY_REPORT.read(spark, data_dir)
        table.append(existing_report.filter(~F.col("date").isin(sorted(table.days()))))


def _find_missing_days(table: SummaryTable, days: Iterable[date]) -> list[date]:
    return sorted(set(days) - {load_date - DAY for load_date in table.days()})


def _load_days(
    table: SummaryTable, feed: DataFrame, messages: DataFrame, days: list[date]
) -> None:
    slices = rollups.build_report_slices(
        filter_days(feed, days), filter_days(messages, days)
    )
    table.replace_days(slices, [day + DAY for day in days])
