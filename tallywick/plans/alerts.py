"""Anomaly detection on 15-minute slots, plus jobs for tuning and auditing it.

Traffic has daily seasonality, so each slot is compared with the same time of day over the last
``days`` days. ``minor`` and ``major`` are the alert thresholds, in standard deviations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.functions.bands import Bands
from tallywick.functions.times import timestamp_ntz_literal
from tallywick.operators import alerts, lateness, slots
from tallywick.operators.shaping import pad_with_null_rows
from tallywick.periods import Period, filter_slots, last_complete_slot
from tallywick.plans.defaults import (
    BASELINE_DAYS,
    DASHBOARD_LINK,
    MAJOR_SIGMAS,
    MINOR_SIGMAS,
    NOW,
)
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED, MESSAGES, InputTable, read_logs
from tallywick.sources.outputs import write_outputs
from tallywick.sources.schemas import SLOT_HISTORY
from tallywick.sources.tables import SummaryTable

OUTAGE_PERIOD = Period(date(2024, 1, 20), date(2024, 1, 30))

_SCORE = ("metric", "value", "mean", "std", "diff", "level")


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
    include_scored: bool = True,
    fill_missing: bool = False,
    link: str = DASHBOARD_LINK,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the six metrics for the last complete slot and write the alert outputs.

    Writes a message for each alerting metric and a chart series for each surge or drop. The
    scored value is included in its own baseline unless ``include_scored`` is false. A log with no
    rows in the slot triggers no alert, unless ``fill_missing`` is set to treat that as zero.
    """
    wide_df = _read_comparable_metrics(spark, data_dir, now, days)
    if fill_missing:
        wide_df = slots.zero_fill_slots(wide_df, slots.comparable_slots(now, days))
    history_df = materialize(slots.unpivot_metrics(wide_df))
    scored_df = materialize(
        _grade_metrics(history_df, now, Bands(minor, major), include_scored)
    )
    write_outputs(
        output_folder(spark, out_dir, "anomaly_alerts"),
        {
            "alert_messages.parquet": alerts.build_alert_messages(scored_df, link),
            "alert_charts.parquet": alerts.build_chart_series(history_df, scored_df),
        },
    )
    return scored_df.select(*_SCORE, "is_alarm", "is_chart")


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
    link: str = DASHBOARD_LINK,
) -> DataFrame:
    """Build a message for each metric outside its expected range in the last complete slot."""
    history_df = slots.unpivot_metrics(
        _read_comparable_metrics(spark, data_dir, now, days)
    )
    return alerts.build_alert_messages(
        _grade_metrics(history_df, now, Bands(minor, major)), link
    )


def alert_chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Return the daily series of each metric that surged or dropped in the last complete slot."""
    history_df = materialize(
        slots.unpivot_metrics(_read_comparable_metrics(spark, data_dir, now, days))
    )
    return alerts.build_chart_series(
        history_df, _grade_metrics(history_df, now, Bands(major, major))
    )


def same_slot_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
) -> DataFrame:
    """Return the six metrics for the last complete slot and the same slot on previous days."""
    return slots.rank_by_recency(
        _read_comparable_metrics(spark, data_dir, now, days), now
    )


def segment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Score feed metrics per OS, source and country to help localize an anomaly."""
    history_df = slots.segment_history(
        _read_comparable_rows(FEED, spark, data_dir, now, days)
    )
    segment_cols = ["variable", "segment"]
    scored_df = alerts.score_slot(
        history_df, last_complete_slot(now), Bands(minor, major), segment_cols
    )
    n_days = F.col("n").cast("int").alias("n_days")
    return scored_df.select(
        *segment_cols, "metric", "value", n_days, "mean", "std", "level"
    )


def slot_metric_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the six metrics for every logged slot to a long-format table and return the table.

    Recomputed days are overwritten, so a daily run can pass just the recent ``period``.
    """
    history_df = slots.slot_history(*read_logs(spark, data_dir, period)).filter(
        F.isnotnull("value")
    )
    folder = output_folder(spark, out_dir, "slot_history")
    table = SummaryTable(folder / "slot_history", SLOT_HISTORY)
    table.overwrite_days(history_df.withColumn("day", F.to_date("slot")))
    return table.read().drop("day")


def alert_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Backtest the anomaly check on every slot in the logs."""
    history_df = slots.slot_history(*read_logs(spark, data_dir))
    scored_df = alerts.assign_alert_levels(
        alerts.with_trailing_baseline(history_df, days), Bands(minor, major)
    )
    return scored_df.select("slot", *_SCORE)


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BASELINE_DAYS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Group consecutive major alerts into incidents, to separate outages from brief anomalies."""
    history_df = slots.slot_history(*read_logs(spark, data_dir))
    baseline_df = alerts.with_trailing_baseline(history_df, days)
    return alerts.find_incidents(
        alerts.assign_alert_levels(baseline_df, Bands(major, major))
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BASELINE_DAYS,
    sigma_tenths: Sequence[int] = (1, 2, 3, 10, 20, 30),
) -> DataFrame:
    """Compute each metric's historical alert rate at several thresholds, to help choose one."""
    return alerts.compute_alert_rates(
        slots.slot_history(*read_logs(spark, data_dir)), days, sigma_tenths
    )


def outage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = OUTAGE_PERIOD,
    days: int = BASELINE_DAYS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Find slots in ``period`` far below their trailing baseline, including slots with no events.

    Start ``period`` once the logs cover a full baseline, because days with no data count as zero.
    """
    read_period = Period(Period.ending(period.first, days).first, period.last)
    wide_df = slots.reindex_slots(
        slots.slot_metrics(*read_logs(spark, data_dir, read_period)), read_period
    )
    outages_df = alerts.detect_outages(slots.unpivot_metrics(wide_df), days, major)
    return outages_df.filter(F.col("slot") >= timestamp_ntz_literal(period.first))


def late_data_alert_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    check_delay_minutes: int = 5,
    days: int = BASELINE_DAYS,
    minor: float = MINOR_SIGMAS,
    major: float = MAJOR_SIGMAS,
) -> DataFrame:
    """Find alerts that were incorrect only because late data arrived after the check ran."""
    delay = timedelta(minutes=check_delay_minutes)
    return lateness.find_regraded_slots(
        *read_logs(spark, data_dir), delay, days, Bands(minor, major)
    )


def clipped_alert_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    sigmas: float = 3.0,
) -> DataFrame:
    """Compute a baseline per metric and time of day, sigma-clipped to exclude past incidents."""
    log_dfs = read_logs(spark, data_dir, Period.ending(now.date(), days))
    return alerts.compute_clipped_baselines(slots.slot_history(*log_dfs), sigmas)


def _read_comparable_rows(
    log: InputTable, spark: SparkSession, data_dir: str, now: datetime, days: int
) -> DataFrame:
    slot_starts = slots.comparable_slots(now, days)
    return filter_slots(
        log.read(
            spark, data_dir, Period.ending(slot_starts[0].date(), len(slot_starts))
        ),
        slot_starts,
    )


def _read_comparable_metrics(
    spark: SparkSession, data_dir: str, now: datetime, days: int
) -> DataFrame:
    log_dfs = (
        _read_comparable_rows(log, spark, data_dir, now, days)
        for log in (FEED, MESSAGES)
    )
    return slots.slot_metrics(*log_dfs)


def _grade_metrics(
    history_df: DataFrame, now: datetime, bands: Bands, include_scored: bool = True
) -> DataFrame:
    """Assign alert levels to all six metrics, including any missing from ``history_df``."""
    padded_df = pad_with_null_rows(history_df, metric=slots.METRICS)
    slot = last_complete_slot(now)
    return alerts.score_slot(padded_df, slot, bands, include_scored=include_scored)
