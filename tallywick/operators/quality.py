"""Data quality checks on the raw logs: row validation and delivery metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.actions import is_like, is_view
from tallywick.functions.times import interval_to_seconds


def feed_rejection_reason() -> Column:
    """Return the first rejection reason for a feed row, or null if the row is valid."""
    return (
        _missing_field_reason("post_id")
        .when(is_view() | is_like(), None)
        .otherwise("bad_action")
    )


def message_rejection_reason() -> Column:
    """Return the first rejection reason for a message row, or null if the row is valid."""
    return _missing_field_reason("receiver_id")


def compute_delivery_metrics(log_df: DataFrame, late_after: timedelta) -> DataFrame:
    """Count duplicate, late and early rows per day. Rows with a null ``ts`` fall under a null day.

    A duplicate matches an earlier row on every column except ``loaded_at``. An early row was
    loaded before its event time, which indicates that the device clock is running ahead.
    """
    event_cols = [name for name in log_df.columns if name not in ("loaded_at", "day")]
    delay = F.col("delay")
    event_stats_df = (
        log_df.withColumn("delay", F.col("loaded_at") - F.col("ts"))
        .groupBy(*event_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(delay > late_after).alias("late"),
            F.count_if(delay < timedelta(0)).alias("early"),
            F.max(delay).alias("delay"),
        )
    )
    return event_stats_df.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.sum("late").alias("n_late"),
        F.sum("early").alias("n_early"),
        F.floor(interval_to_seconds(F.max(delay)))
        .cast("long")
        .alias("max_delay_seconds"),
    )


def _missing_field_reason(target_col: str) -> Column:
    return (
        F.when(F.isnull("ts"), "no_time")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull(target_col), "no_target")
    )
