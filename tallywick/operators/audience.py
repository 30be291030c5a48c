"""Active-user metrics and audience overlap for the feed and messenger services.

A user is active if they have a feed event or send a message. Receiving a message does not count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.actions import count_likes, count_views
from tallywick.operators.kpis import with_ctr
from tallywick.operators.shaping import unpivot_columns
from tallywick.periods import with_day

OVERLAP_METRICS = ("feed_only", "messenger_only", "both_services", "total_dau")


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs (batch or streaming), setting ``service`` to ``feed`` or ``messenger``."""
    return feed.withColumn("service", F.lit("feed")).unionByName(
        messages.withColumn("service", F.lit("messenger")), allowMissingColumns=True
    )


def drop_null_users(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return events.filter(F.col("user_id").isNotNull())


def active_users(events: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs."""
    return drop_null_users(events).select("user_id").distinct()


def get_known_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct IDs of all feed users, message senders and message receivers."""
    participants = messages.select(
        F.explode(F.array("user_id", "receiver_id")).alias("user_id")
    )
    return active_users(feed.select("user_id").unionByName(participants))


def classify_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Assign active users a daily ``user_type``: ``feed only``, ``messenger only`` or ``both``."""
    user_days = drop_null_users(_aggregate_user_days(feed, messages))
    return user_days.select("user_id", "day", _user_type().alias("user_type"))


def compute_app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily KPIs for both services and their overlap, scanning each log once.

    ``has_feed`` distinguishes a day with no feed rows from one whose feed counts are all zero.
    """

    def count_users_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("user_id")))

    user_type = _user_type()
    agg_exprs = [
        F.bool_or("in_feed").alias("has_feed"),
        count_users_if(F.col("in_feed")).alias("n_users"),
        F.sum("n_views").alias("n_views"),
        F.sum("n_likes").alias("n_likes"),
        count_users_if(F.col("messages") > 0).alias("messenger_dau"),
        F.sum("messages").alias("messages"),
        count_users_if(user_type == "feed only").alias("feed_only"),
        count_users_if(user_type == "messenger only").alias("messenger_only"),
        count_users_if(user_type == "both").alias("both_services"),
        F.count("user_id").alias("total_dau"),
    ]
    return with_ctr(_aggregate_user_days(feed, messages).groupBy("day").agg(*agg_exprs))


def compute_service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users by type and in total for each day with at least one active user."""
    return compute_app_kpis(drop_null_users(feed), drop_null_users(messages)).select(
        "day", *OVERLAP_METRICS
    )


def overlap_from_counts(
    n_feed: Column, n_messenger: Column, n_total: Column
) -> list[Column]:
    """Derive the overlap metrics from per-service and total user counts by inclusion-exclusion."""
    type_counts = (
        n_total - n_messenger,
        n_total - n_feed,
        n_feed + n_messenger - n_total,
    )
    return [
        metric.alias(name)
        for metric, name in zip((*type_counts, n_total), OVERLAP_METRICS)
    ]


def count_rolling_users(
    feed: DataFrame, messages: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute exact rolling distinct user counts per service and for the whole app.

    ``window_sizes`` are in days. Each user is counted once per window, on their latest active day,
    which remains the latest until they are next active. Users can therefore be pre-aggregated by
    day and by the gap to their next activity (``stay``). Only these few counts, rather than
    user-level rows, are then exploded across the days they cover.
    """
    lookahead_window = Window.partitionBy("user_id").orderBy(F.desc("day"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)

    def days_until_next_activity(is_active: Column) -> Column:
        next_active_day = F.min(F.when(is_active, F.col("day"))).over(lookahead_window)
        gap_days = F.least(F.datediff(next_active_day, "day"), F.lit(max(window_sizes)))
        return F.when(is_active, gap_days).otherwise(0)

    def count_users_within(days: int) -> Column:
        in_window = (F.col("elapsed") < days) & (F.col("stay") > 0)
        return F.sum(F.when(in_window, F.col("count")).otherwise(0)).alias(
            f"users_{days}d"
        )

    activity_gaps = unpivot_columns(
        drop_null_users(_aggregate_user_days(feed, messages)),
        ["day"],
        "service",
        feed=days_until_next_activity(F.col("in_feed")),
        messenger=days_until_next_activity(F.col("messages") > 0),
        app=days_until_next_activity(F.lit(True)),
    )
    return (
        activity_gaps.groupBy("day", "service", F.col("value").alias("stay"))
        .count()
        .withColumn("elapsed", F.explode(F.expr("sequence(0, greatest(stay - 1, 0))")))
        .groupBy(F.date_add("day", "elapsed").alias("day"), "service")
        .agg(
            *map(count_users_within, window_sizes),
            F.bool_or(F.col("elapsed") == 0).alias("is_logged"),
        )
        .filter("is_logged")
        .drop("is_logged")
    )


def _aggregate_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate to one row per day and user, keeping null user IDs so totals stay complete."""
    return (
        with_day(union_logs(feed, messages))
        .groupBy("day", "user_id")
        .agg(
            F.bool_or(F.col("service") == "feed").alias("in_feed"),
            count_views().alias("n_views"),
            count_likes().alias("n_likes"),
            F.count_if(F.col("service") == "messenger").alias("messages"),
        )
    )


def _user_type() -> Column:
    return (
        F.when(F.col("messages") == 0, "feed only")
        .when(F.col("in_feed"), "both")
        .otherwise("messenger only")
    )
