"""The six alert metrics, aggregated into 15-minute slots.

Wide format has one column per metric; long format (a *history*) has one row per ``slot`` and
``metric``. If a log has no rows in a slot, its metrics are null, not zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.times import timestamp_ntz_literal, format_hour_minute
from tallywick.operators.kpis import feed_counts
from tallywick.operators.shaping import unpivot_segments, cross_join_values, single_row
from tallywick.periods import (
    DAY,
    SLOT,
    SLOTS_PER_DAY,
    Period,
    last_complete_slot,
    with_slot,
)

FEED_METRICS = ("n_users", "n_views", "n_likes")
MESSAGE_METRICS = ("n_senders", "n_receivers", "n_messages")
METRICS = (*FEED_METRICS, *MESSAGE_METRICS)


def comparable_slots(now: datetime, days: int) -> list[datetime]:
    """Return the last complete slot, then the same time on earlier days of a ``days``-day window.

    The window ends on the date of ``now``. Just after midnight the last complete slot falls on
    the previous day, so one fewer slot is returned.
    """
    latest_slot = last_complete_slot(now)
    n_slots = max(days - (now.date() - latest_slot.date()).days, 1)
    return [latest_slot - days_ago * DAY for days_ago in range(n_slots)]


def feed_metrics(feed_df: DataFrame) -> DataFrame:
    """Count distinct users, views and likes per non-empty slot."""
    return feed_counts(with_slot(feed_df), ["slot"])


def message_metrics(messages_df: DataFrame) -> DataFrame:
    """Count distinct senders, distinct receivers and messages with a sender per non-empty slot."""
    return (
        with_slot(messages_df)
        .groupBy("slot")
        .agg(
            F.count_distinct("user_id").alias("n_senders"),
            F.count_distinct("receiver_id").alias("n_receivers"),
            F.count("user_id").alias("n_messages"),
        )
    )


def slot_metrics(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute all six metrics in wide format for each slot present in either log."""
    return feed_metrics(feed_df).join(message_metrics(messages_df), "slot", "full")


def unpivot_metrics(
    wide_df: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metrics from wide to long format, keeping rows with null values."""
    return wide_df.unpivot([*by, "slot"], list(metrics), "metric", "value")


def slot_history(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute all six metrics in long format for each slot present in either log."""
    return unpivot_metrics(slot_metrics(feed_df, messages_df))


def segment_history(feed_df: DataFrame) -> DataFrame:
    """Compute feed metrics in long format per ``variable``, ``segment`` and slot."""
    segment_cols = ["variable", "segment"]
    segmented_df = unpivot_segments(with_slot(feed_df), ["slot", "user_id", "action"])
    return unpivot_metrics(
        feed_counts(segmented_df, [*segment_cols, "slot"]), FEED_METRICS, segment_cols
    )


def reindex_slots(wide_df: DataFrame, period: Period) -> DataFrame:
    """Return exactly one row per slot in ``period``, with null metrics for missing slots."""
    range_df = wide_df.sparkSession.range(
        0, len(period.days()) * SLOTS_PER_DAY, numPartitions=1
    )
    slots_df = range_df.select(
        (timestamp_ntz_literal(period.first) + F.lit(SLOT) * F.col("id")).alias("slot")
    )
    return slots_df.join(wide_df, "slot", "left")


def zero_fill_slots(wide_df: DataFrame, slot_starts: Sequence[datetime]) -> DataFrame:
    """Return exactly one row per slot in a short list, filling missing metrics with zero."""
    slots_df = cross_join_values(
        single_row(wide_df.sparkSession),
        slot=[start.isoformat() for start in slot_starts],
    )
    return (
        slots_df.select(F.col("slot").cast("timestamp_ntz"))
        .join(wide_df, "slot", "left")
        .fillna(0)
    )


def rank_by_recency(wide_df: DataFrame, now: datetime) -> DataFrame:
    """Add date and time columns and a row number, most recent first, to a daily series."""
    day = F.to_date("slot")
    return wide_df.select(
        day.alias("day"),
        "slot",
        format_hour_minute(F.col("slot")).alias("hm"),
        F.datediff(F.lit(now.date()), day).alias("days_ago"),
        F.row_number().over(Window.orderBy(F.desc("slot"))).alias("position"),
        *(name for name in wide_df.columns if name != "slot"),
    )
