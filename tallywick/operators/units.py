"""Like and view metrics per experiment unit, where a unit is a user within an experiment group.

Operators that compare a unit with its group scan ``units_df`` twice, so materialize it first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary
from tallywick.functions.actions import (
    count_likes,
    count_views,
    linearized_likes,
    pooled_ctr,
    smoothed_ctr,
)
from tallywick.functions.hashing import salted_bucket
from tallywick.operators.audience import drop_null_users

PROFILE_COLUMNS = ("country", "os", "source", "age", "gender")


def filter_groups(df: DataFrame, groups: Iterable[int]) -> DataFrame:
    """Filter to rows in the given experiment groups."""
    return df.filter(F.col("exp_group").isin(*groups))


def user_rates(feed_df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` (null if there are no views) per user and ``by``."""
    return (
        drop_null_users(feed_df)
        .groupBy("user_id", *by)
        .agg(count_likes().alias("likes"), count_views().alias("views"))
        .withColumn("ctr", F.try_divide("likes", "views"))
    )


def experiment_units(feed_df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute user rates per ``exp_group``. A user seen in two groups is included in both."""
    return user_rates(feed_df.filter(F.isnotnull("exp_group")), ["exp_group", *by])


def with_smoothed_ctr(units_df: DataFrame, strength: float) -> DataFrame:
    """Add the group's ``global_ctr`` and ``smoothed_ctr``, the unit's CTR shrunk towards it."""
    group_ctr_df = units_df.groupBy("exp_group").agg(pooled_ctr().alias("global_ctr"))
    smoothed = smoothed_ctr(F.col("global_ctr"), strength).alias("smoothed_ctr")
    return join_group_summary(units_df, group_ctr_df, ["exp_group"]).select(
        *units_df.columns, "global_ctr", smoothed
    )


def with_linearized_likes(
    units_df: DataFrame, is_control: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``control_ctr`` per comparison key ``by``, and ``linearized_likes`` relative to it."""
    control_ctr_df = units_df.groupBy(*by).agg(
        pooled_ctr(is_control).alias("control_ctr")
    )
    linearized = linearized_likes(F.col("control_ctr"))
    return join_group_summary(units_df, control_ctr_df, by).withColumn(
        "linearized_likes", linearized
    )


def bucket_totals(
    units_df: DataFrame, by: Sequence[str], salt: Column, n_buckets: int
) -> DataFrame:
    """Aggregate each group's units into hash buckets, with totals and pooled ``ctr`` per bucket."""
    bucket = salted_bucket(F.col("user_id"), salt, n_buckets).alias("bucket")
    return units_df.groupBy(*by, bucket).agg(
        F.count("*").alias("n_units"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        pooled_ctr().alias("ctr"),
    )


def batch_totals(feed_df: DataFrame) -> DataFrame:
    """Compute per-unit totals for one batch of events, as input to ``merge_totals``."""
    return (
        drop_null_users(feed_df)
        .filter(F.isnotnull("exp_group"))
        .groupBy("user_id", "exp_group")
        .agg(
            count_views().alias("views"),
            count_likes().alias("likes"),
            F.try_divide(count_likes(), count_views()).alias("ctr"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.lit(1).alias("n_batches"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge per-unit totals across batches. The result does not depend on batch order."""
    return totals.groupBy("user_id", "exp_group").agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        pooled_ctr().alias("ctr"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_batches").cast("int").alias("n_batches"),
    )
