"""Daily feed and messenger KPIs, and week-over-week comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.actions import count_likes, count_views
from tallywick.functions.labels import TOTAL_LABEL, or_unknown
from tallywick.operators.shaping import SEGMENT_COLUMNS
from tallywick.periods import with_day

FEED_KPI_COLUMNS = ("n_users", "n_views", "n_likes", "ctr")
DAYS_PER_WEEK = 7


def feed_counts(feed_df: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Count distinct users, views and likes per group. A user with any action counts as active."""
    return feed_df.groupBy(*group_cols).agg(
        F.count_distinct("user_id").alias("n_users"),
        count_views().alias("n_views"),
        count_likes().alias("n_likes"),
    )


def with_ctr(counts_df: DataFrame) -> DataFrame:
    """Add ``ctr`` as ``n_likes / n_views``, or null if there are no views."""
    return counts_df.withColumn("ctr", F.try_divide("n_likes", "n_views"))


def feed_kpis(feed_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute feed KPIs by day and the string columns ``group_cols``, omitting empty groups."""
    return with_ctr(
        feed_counts(with_day(feed_df), ["day", *map(or_unknown, group_cols)])
    )


def messenger_kpis(messages_df: DataFrame) -> DataFrame:
    """Count messages and distinct senders for each day with data."""
    agg_exprs = F.count("*").alias("n_messages"), F.count_distinct("user_id").alias(
        "n_users"
    )
    return with_day(messages_df).groupBy("day").agg(*agg_exprs)


def latest_days(daily_df: DataFrame, days: int) -> DataFrame:
    """Return the latest ``days`` rows of a series with one row per day."""
    return daily_df.orderBy(F.desc("day")).limit(days)


def compare_with_previous_week(daily_df: DataFrame) -> DataFrame:
    """Return the latest seven rows of a daily feed series with their KPIs lagged by seven rows.

    The lag is by row rather than by date, so a missing day shifts the comparison. The window is
    unpartitioned because the input has only one row per day.
    """
    day_window = Window.orderBy("day")
    prev_week_cols = {
        f"{name}_prev_week": F.lag(name, DAYS_PER_WEEK).over(day_window)
        for name in FEED_KPI_COLUMNS
    }
    return latest_days(daily_df.withColumns(prev_week_cols), DAYS_PER_WEEK)


def join_previous_week_kpis(
    daily_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's KPIs from exactly seven days earlier, if any, and ``users_change``."""
    prev_week_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    prev_week_cols = {
        f"{name}_prev_week": F.max(name).over(prev_week_window)
        for name in FEED_KPI_COLUMNS
    }
    users_change = F.try_divide("n_users", "n_users_prev_week") - 1
    return daily_df.withColumns(prev_week_cols).withColumn("users_change", users_change)


def feed_cube(
    feed_df: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute daily feed KPIs for every subset of ``dimensions``, identified by ``split_by``.

    A plain cube with a distinct count would shuffle each user once per grouping set. A user with
    a single profile on a day falls in exactly one cell of each grouping set, so those users are
    pre-aggregated and summed. Only the few users with multiple profiles need a distinct count.
    """
    sum_exprs = F.sum("n_views").alias("n_views"), F.sum("n_likes").alias("n_likes")
    n_profiles = F.count("*").over(Window.partitionBy("day", "user_id"))
    has_single_profile = F.col("is_settled")
    user_id = F.col("user_id")
    profiles_df = (
        with_day(feed_df)
        .groupBy("day", "user_id", *map(or_unknown, dimensions))
        .agg(count_views().alias("n_views"), count_likes().alias("n_likes"))
        .withColumn("is_settled", n_profiles == 1)
        .groupBy(
            "day",
            *dimensions,
            F.when(~has_single_profile, user_id).alias("roaming_user"),
        )
        .agg(
            F.count(F.when(has_single_profile, user_id)).alias("settled_users"),
            *sum_exprs,
        )
    )

    subset_sizes = range(len(dimensions) + 1)
    grouping_sets = [
        ["day", *subset]
        for size in subset_sizes
        for subset in combinations(dimensions, size)
    ]
    n_users = (F.sum("settled_users") + F.count_distinct("roaming_user")).alias(
        "n_users"
    )
    cube_df = with_ctr(
        profiles_df.groupingSets(grouping_sets, "day", *dimensions).agg(
            n_users, *sum_exprs
        )
    )

    # Source nulls were replaced with ``unknown`` above, so a null marks a rolled-up dimension.
    grouping_label = F.concat_ws(
        "+", *(F.when(F.isnotnull(name), name) for name in dimensions)
    )
    split_by = (
        F.when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("split_by")
    )
    return cube_df.select("day", split_by, *dimensions, *FEED_KPI_COLUMNS).fillna(
        TOTAL_LABEL, list(dimensions)
    )
