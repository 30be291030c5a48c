"""Retention of daily new-user cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.labels import UNKNOWN_LABEL
from tallywick.operators.audience import union_logs, drop_null_users
from tallywick.operators.shaping import unpivot_columns
from tallywick.periods import with_day


def retention(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute daily active users and retention per ``service``, ``source`` and ``cohort_day``.

    A user's cohort day is their first active day in that service, or in either service for
    ``app``. Their source is the earliest one in the feed log, with ties broken by the smaller
    value. The logs are first aggregated to one row per user and day, so window partitions have at
    most one row per calendar day.
    """
    is_feed = F.col("service") == "feed"
    timestamped_source = F.when(F.isnotnull("source"), F.struct("first_ts", "source"))
    user_days_df = (
        with_day(drop_null_users(union_logs(feed_df, messages_df)))
        .groupBy("user_id", "day", "service", "source")
        .agg(F.min("ts").alias("first_ts"))
        .groupBy("user_id", "day")
        .agg(
            F.bool_or(is_feed).alias("feed"),
            F.bool_or(~is_feed).alias("messenger"),
            F.min(timestamped_source).alias("origin"),
        )
    )

    user_window = Window.partitionBy("user_id")
    activity_flags = {
        "feed": F.col("feed"),
        "messenger": F.col("messenger"),
        "app": F.lit(True),
    }
    cohort_days = {
        service: F.when(
            is_active, F.min(F.when(is_active, F.col("day"))).over(user_window)
        )
        for service, is_active in activity_flags.items()
    }
    first_source = F.coalesce(
        F.min("origin").over(user_window)["source"], F.lit(UNKNOWN_LABEL)
    )
    user_days_df = user_days_df.withColumn("source", first_source)
    activity_df = unpivot_columns(
        user_days_df, ["source", "day"], "service", **cohort_days
    )

    cohort_cols = ["service", "source", "cohort_day"]
    # Every member is active on the cohort day, so the cohort size is the maximum daily count.
    cohort_size = F.max("count").over(Window.partitionBy(*cohort_cols))
    return (
        activity_df.withColumnRenamed("value", "cohort_day")
        .filter(F.isnotnull("cohort_day"))
        .groupBy(*cohort_cols, F.datediff("day", "cohort_day").alias("days_since"))
        .count()
        .select(
            *cohort_cols,
            "days_since",
            cohort_size.alias("cohort_size"),
            F.col("count").alias("n_active"),
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
