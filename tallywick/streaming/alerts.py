"""Streaming metrics and alerts for 15-minute slots.

A slot accepts rows until a grace period after its end, based on each row's ``loaded_at``.
Rows are never dropped for any other reason, so the final results are independent of batch
boundaries and file arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.functions.bands import Bands
from tallywick.functions.times import timestamp_ntz_literal, minute_of_day
from tallywick.operators import alerts
from tallywick.operators.audience import union_logs
from tallywick.operators.shaping import sum_by
from tallywick.operators.sketches import user_sketch
from tallywick.operators.slots import FEED_METRICS, MESSAGE_METRICS, METRICS
from tallywick.operators.tallies import (
    feed_metric_entries,
    compute_metric_increments,
    message_metric_entries,
    metric_totals,
)
from tallywick.periods import SLOT, Period, with_slot
from tallywick.plans.defaults import (
    BASELINE_DAYS,
    GRACE_MINUTES,
    MAJOR_SIGMAS,
    MINOR_SIGMAS,
)
from tallywick.sources.folders import Folder, output_folder
from tallywick.sources.inputs import stream_logs
from tallywick.sources.ledgers import MicroBatchStore
from tallywick.sources.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    DATE,
    DOUBLE,
    INT,
    SLOT_HISTORY,
    TEXT,
    columns,
)
from tallywick.sources.tables import SummaryTable
from tallywick.streaming.runner import DailyResults, maintain_daily_results, run_stream

ALARMS = columns(*SLOT_HISTORY, mean=DOUBLE, std=DOUBLE, level=TEXT)

_GAINS = columns(day=DATE, slot=TIMESTAMP_NTZ, metric=TEXT, gain=BIGINT)
_MEMBERS = columns(day=DATE, cell=INT, metric=TEXT, member=BIGINT)
_DISTINCT_METRICS = ("n_users", "n_senders", "n_receivers")
_SLOT_KEY = ("day", "slot")

# Each log has an extra metric that counts the rows used to track its event-time progress.
_METRICS_BY_PROGRESS = {
    "feed_progress": FEED_METRICS,
    "message_progress": MESSAGE_METRICS,
}

_FINISHED_FILE = "_finished_slots"


def stream_slot_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_minutes: int = GRACE_MINUTES,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the six alert metrics per 15-minute slot, including open slots."""
    logs = stream_logs(spark, data_dir, files_per_batch)
    folder = output_folder(spark, out_dir, "slot_metrics_stream")
    results = DailyResults(
        folder,
        _GAINS,
        lambda increments_df: metric_totals(increments_df, _SLOT_KEY, METRICS),
    )
    _run_slot_count_streams(
        *logs, timedelta(minutes=grace_minutes), folder, results.add, every
    )
    return results.table.read().drop("day")


def stream_sigma_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
    grace_minutes: int = GRACE_MINUTES,
    include_open: bool = True,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each 15-minute slot after its grace period ends and return the alerts.

    Progress is tracked per log, so a stalled messenger log does not delay feed alerts. Only alerts
    for finalized slots are persisted. With ``include_open``, the result also includes provisional
    alerts for open slots, based on the data received so far.
    """
    logs = stream_logs(spark, data_dir, files_per_batch)
    grace_period = timedelta(minutes=grace_minutes)
    folder = output_folder(spark, out_dir, "sigma_alerts_stream")
    scorer = _SlotScorer(folder, grace_period, days, Bands(minor, major))
    _run_slot_count_streams(*logs, grace_period, folder, scorer.add, every)
    finalized_df = scorer.alarms.read()
    return (
        finalized_df.unionByName(scorer.open_alarms()) if include_open else finalized_df
    ).drop("day")


def stream_slot_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_minutes: int = GRACE_MINUTES,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Estimate distinct users per service and slot by merging per-batch HyperLogLog sketches."""
    logs_df = union_logs(*stream_logs(spark, data_dir, files_per_batch))
    events_df = _filter_on_time_events(
        logs_df, timedelta(minutes=grace_minutes)
    ).select("slot", "service", "user_id")

    def build_sketches(batch_df: DataFrame) -> DataFrame:
        aggregates = F.count("*").alias("n_rows"), user_sketch().alias("sketch")
        return (
            batch_df.groupBy("slot", "service")
            .agg(*aggregates)
            .withColumn("day", F.to_date("slot"))
        )

    def merge_sketches(sketches_df: DataFrame) -> DataFrame:
        n_users = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users")
        return sketches_df.groupBy(*_SLOT_KEY, "service").agg(
            F.sum("n_rows").alias("n_rows"), n_users
        )

    folder = output_folder(spark, out_dir, "slot_users_stream")
    return maintain_daily_results(
        events_df, folder, build_sketches, merge_sketches, every
    ).drop("day")


def _filter_on_time_events(log_df: DataFrame, grace_period: timedelta) -> DataFrame:
    return with_slot(log_df).filter(
        F.col("loaded_at") <= F.col("slot") + (SLOT + grace_period)
    )


def _run_slot_count_streams(
    feed: DataFrame,
    messages: DataFrame,
    grace_period: timedelta,
    folder: Folder,
    write_increments: Callable[[int, DataFrame], None],
    every: str | None,
) -> None:
    """Run the streams, passing each batch's increments by slot and metric to ``write_increments``.

    The IDs seen in each slot are stored in a table, from which a batch reads only its own slots.
    There is therefore no state to evict, and out-of-order files are still counted in full.
    """
    feed, messages = (
        _filter_on_time_events(log_df, grace_period).withColumn("stage", F.lit(0))
        for log_df in (feed, messages)
    )
    # Future-dated rows caused by clock skew must not advance the log's progress.
    slot_has_started = F.col("loaded_at") > F.col("slot")
    entries_df = feed_metric_entries(
        feed, ["slot"], feed_progress=slot_has_started
    ).unionByName(
        message_metric_entries(messages, ["slot"], message_progress=slot_has_started)
    )
    member_store = MicroBatchStore(folder / "members", _MEMBERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup_columns = {
            "day": F.to_date("slot"),
            "cell": minute_of_day(F.col("slot")),
        }
        increments_df = materialize(
            compute_metric_increments(batch_df, ["slot"]).withColumns(lookup_columns)
        )
        new_df = increments_df.join(
            member_store.read_near(increments_df), _MEMBERS.names, "left_anti"
        )
        # Write increments first: if a replayed batch finds its IDs, its increments are stored too.
        write_increments(batch_id, sum_by(new_df, [*_SLOT_KEY, "metric"], ["gain"]))
        new_ids_df = new_df.filter(
            F.col("metric").isin(*_DISTINCT_METRICS) & F.isnotnull("member")
        )
        member_store.record(batch_id, new_ids_df.select(*_MEMBERS.names))

    run_stream(entries_df, folder, process_batch, every)


class _SlotScorer:
    """Writes finalized slots to the history table and their alerts to the alerts table.

    When files are processed in arrival order, a finalized slot and its baseline never change, so
    each alert is written only once. An out-of-order file triggers rescoring from the earliest day
    it affects.
    """

    def __init__(
        self, folder: Folder, grace_period: timedelta, days: int, bands: Bands
    ) -> None:
        self.history = SummaryTable(folder / "history", SLOT_HISTORY)
        self.alarms = SummaryTable(folder / "alerts", ALARMS)
        self._ledger = MicroBatchStore(folder / "ledger", _GAINS)
        self._folder = folder
        self._grace = grace_period
        self._days = days
        self._bands = bands

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Record a micro-batch's increments and score the slots it finalizes or changes."""
        updated_days = self._ledger.record(batch_id, increments_df)
        positive_increments_df = self._ledger.read(updated_days).filter("gain > 0")
        latest_slots = dict(
            positive_increments_df.groupBy("metric").agg(F.max("slot")).collect()
        )
        watermarks = self._finished_slots()
        for progress_metric in watermarks.keys() & latest_slots.keys():
            start, end = (
                watermarks[progress_metric],
                latest_slots[progress_metric] - SLOT - self._grace,
            )
            updated_days |= {
                day for day in self._ledger.days() if start.date() <= day <= end.date()
            }
            watermarks[progress_metric] = max(start, end)
        if not updated_days:
            return

        self.history.update_days(
            self._values(updated_days).filter(_is_slot_finalized(watermarks)),
            updated_days,
        )
        days_to_score = [
            day
            for day in self.history.days()
            if updated_days & self._baseline_days([day])
        ]
        baseline_df = self.history.read(self._baseline_days(days_to_score))
        self.alarms.update_days(self._raised(baseline_df, days_to_score), days_to_score)
        serialized_watermarks = " ".join(map(datetime.isoformat, watermarks.values()))
        self._folder.write_text(_FINISHED_FILE, serialized_watermarks)

    def open_alarms(self) -> DataFrame:
        """Return provisional alerts for slots that are not yet finalized."""
        watermarks = self._finished_slots()
        days = [
            day for day in self._ledger.days() if day >= min(watermarks.values()).date()
        ]
        alerts_df = self._raised(self._values(self._baseline_days(days)), days)
        return materialize(alerts_df.filter(~_is_slot_finalized(watermarks)))

    def _values(self, days: Collection[date]) -> DataFrame:
        increments_df = self._ledger.read(days).filter(F.col("metric").isin(*METRICS))
        return sum_by(
            increments_df, [*_SLOT_KEY, "metric"], ["gain"]
        ).withColumnRenamed("gain", "value")

    def _raised(self, values: DataFrame, days: list[date]) -> DataFrame:
        scored_df = alerts.with_trailing_baseline(values, self._days).filter(
            F.col("day").isin(days)
        )
        return (
            alerts.assign_alert_levels(scored_df, self._bands)
            .filter("is_alarm")
            .select(*ALARMS.names)
        )

    def _baseline_days(self, days: Collection[date]) -> set[date]:
        return {
            baseline_day
            for day in days
            for baseline_day in Period.ending(day, self._days).days()
        }

    def _finished_slots(self) -> dict[str, datetime]:
        """Return each log's watermark (its last finalized slot), keyed by progress metric."""
        stored_watermarks = map(
            datetime.fromisoformat,
            (self._folder.read_text(_FINISHED_FILE) or "").split(),
        )
        return {
            progress_metric: next(stored_watermarks, datetime.min)
            for progress_metric in _METRICS_BY_PROGRESS
        }


def _is_slot_finalized(watermarks: dict[str, datetime]) -> Column:
    is_finalized = F.lit(False)
    for progress_metric, metrics in _METRICS_BY_PROGRESS.items():
        is_finalized |= F.col("metric").isin(*metrics) & (
            F.col("slot") <= timestamp_ntz_literal(watermarks[progress_metric])
        )
    return is_finalized
