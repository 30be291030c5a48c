"""Approximate metrics from fixed-size sketches. Only sketches are shuffled, not raw IDs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.actions import is_view
from tallywick.functions.labels import or_unknown
from tallywick.operators.audience import (
    union_logs,
    drop_null_users,
    overlap_from_counts,
)
from tallywick.periods import with_day

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
USER_SKETCH_BITS = 14

# Overlap is a difference of estimates, so its sketches are sized for half that error.
OVERLAP_SKETCH_BITS = 16


def user_sketch(
    user_id: Column | str = "user_id", bits: int = USER_SKETCH_BITS
) -> Column:
    """Aggregate distinct non-null users into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(user_id, bits)


def daily_user_sketches(events_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and a user ``sketch``, grouped by day and the string columns ``by``."""
    return (
        with_day(drop_null_users(events_df))
        .groupBy("day", *map(or_unknown, by))
        .agg(F.count("*").alias("n_rows"), user_sketch().alias("sketch"))
    )


def estimate_rolling_users(
    sketches_df: DataFrame, by: Sequence[str], window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct users over each trailing window by merging daily sketches."""
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("day"))
    estimates = {
        f"users_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def estimate_overlap(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Estimate daily users of one or both services by inclusion-exclusion on two sketches."""

    def build_service_sketch(service: str) -> Column:
        user_id = F.when(F.col("service") == service, F.col("user_id"))
        return user_sketch(user_id, OVERLAP_SKETCH_BITS).alias(service)

    events_df = with_day(drop_null_users(union_logs(feed_df, messages_df)))
    sketches_df = events_df.groupBy("day").agg(
        build_service_sketch("feed"), build_service_sketch("messenger")
    )
    n_feed = F.hll_sketch_estimate("feed")
    n_messenger = F.hll_sketch_estimate("messenger")
    n_union = F.hll_sketch_estimate(F.hll_union("feed", "messenger"))
    # Clamp the union estimate to its valid range so none of the three counts goes negative.
    total = F.least(F.greatest(n_union, n_feed, n_messenger), n_feed + n_messenger)
    return sketches_df.select("day", *overlap_from_counts(n_feed, n_messenger, total))


def estimate_heavy_hitter_posts(
    feed_df: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find posts with at least ``min_share`` of each day's views, using a frequent-items sketch.

    No post below ``min_share - tolerance`` is returned, and the error in ``n_views`` is less than
    ``tolerance`` of the day's views. Both bounds are guaranteed: with ``m`` counters the sketch
    error is at most ``3.5 / m``, which is kept under half the tolerance.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError(
            "The tolerance must be positive and below the share, which is at most 1."
        )
    n_counters = math.ceil(10 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    candidates = F.expr(f"approx_top_k(post_id, {top_k}, {max(n_counters, top_k)})")
    return (
        with_day(feed_df)
        .filter(is_view() & F.col("post_id").isNotNull())
        .groupBy("day")
        .agg(candidates.alias("candidates"), F.count("*").alias("day_views"))
        .select("day", F.inline("candidates").alias("post_id", "n_views"), "day_views")
        .filter(F.col("n_views") >= (min_share - tolerance / 2) * F.col("day_views"))
    )
