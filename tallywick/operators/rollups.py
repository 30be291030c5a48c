"""Daily per-user activity and its rollup into the report table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.actions import count_likes, count_views
from tallywick.functions.labels import UNKNOWN_LABEL, age_band, gender_label, or_unknown
from tallywick.operators.audience import drop_null_users
from tallywick.operators.shaping import sum_by
from tallywick.periods import with_day

PROFILE_DIMENSIONS = ("gender", "age", "os")
FEED_COUNT_COLUMNS = ("views", "likes")
MESSAGE_COUNT_COLUMNS = ("messages_sent", "messages_received")
COUNT_COLUMNS = (*FEED_COUNT_COLUMNS, *MESSAGE_COUNT_COLUMNS)
SLICE_KEY = ("date", "variable", "value")


def feed_activity(feed_df: DataFrame) -> DataFrame:
    """Count views and likes per day, user and profile. A user on two OSes has two rows."""
    profile_cols = [
        gender_label(F.col("gender")).alias("gender"),
        age_band(F.col("age")).alias("age"),
        or_unknown("os"),
    ]
    return (
        with_day(drop_null_users(feed_df))
        .groupBy("day", "user_id", *profile_cols)
        .agg(count_views().alias("views"), count_likes().alias("likes"))
    )


def message_counts(messages_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count messages sent and received per group and user, with 0 for a direction that has none.

    Unpivoting each message into a sender row and a receiver row takes one scan and one shuffle,
    whereas an outer join of senders and receivers would take two of each.
    """
    participants_df = messages_df.unpivot(
        list(group_cols), ["user_id", "receiver_id"], "role", "party"
    )
    return drop_null_users(
        participants_df.groupBy(*group_cols, F.col("party").alias("user_id")).agg(
            F.count_if(F.col("role") == "user_id").alias("messages_sent"),
            F.count_if(F.col("role") == "receiver_id").alias("messages_received"),
        )
    )


def message_activity(messages_df: DataFrame) -> DataFrame:
    """Count messages sent and received per day and user."""
    return message_counts(with_day(messages_df), ["day"])


def join_activity(
    feed_activity_df: DataFrame, message_activity_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a user's full daily message counts to each of their feed profile rows.

    ``inner`` keeps users of both services. ``left`` and ``full`` also keep single-service users,
    filling missing counts with 0 and missing profile values with ``unknown``.
    """
    joined_df = feed_activity_df.join(message_activity_df, ["day", "user_id"], how)
    return joined_df.fillna(0, list(COUNT_COLUMNS)).fillna(
        UNKNOWN_LABEL, list(PROFILE_DIMENSIONS)
    )


def aggregate_by_dimension(activity_df: DataFrame) -> DataFrame:
    """Sum joined activity separately by gender, age and OS, setting ``date`` to the next day."""
    unpivoted_df = activity_df.unpivot(
        ["day", *COUNT_COLUMNS], list(PROFILE_DIMENSIONS), "variable", "value"
    )
    report_date = F.date_add("day", 1).alias("date")
    return sum_by(unpivoted_df, [report_date, "variable", "value"], COUNT_COLUMNS)


def build_report_slices(
    feed_df: DataFrame, messages_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build the report table rows for every day in the given logs."""
    return aggregate_by_dimension(
        join_activity(feed_activity(feed_df), message_activity(messages_df), how)
    )


def missed_nightly_load(load_time: time) -> Column:
    """Return whether a log row arrived after its day's load, run at ``load_time`` the next day."""
    load_offset = F.make_dt_interval(
        *map(F.lit, (1, load_time.hour, load_time.minute, load_time.second))
    )
    return F.col("loaded_at") > F.to_date("ts").cast("timestamp_ntz") + load_offset


def find_changed_slices(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return new and modified slices, with ``change`` set to ``insert`` or ``update``."""
    diff_df = recomputed_df.join(existing_df, [*SLICE_KEY, *COUNT_COLUMNS], "left_anti")
    existing_keys_df = (
        existing_df.select(*SLICE_KEY).distinct().withColumn("change", F.lit("update"))
    )
    changes_df = diff_df.join(existing_keys_df, list(SLICE_KEY), "left").fillna(
        {"change": "insert"}
    )
    return changes_df.select(*SLICE_KEY, "change", *COUNT_COLUMNS)


def upsert_slices(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert ``changes_df`` into the existing slices, matching on ``SLICE_KEY``."""
    return existing_df.join(changes_df, list(SLICE_KEY), "left_anti").unionByName(
        changes_df.drop("change")
    )
