"""Cohort analysis of user profiles, split by a click-through rate (CTR) threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary, materialize
from tallywick.functions.actions import (
    count_likes,
    count_views,
    pooled_ctr,
    smoothed_ctr,
)
from tallywick.functions.labels import TOTAL_LABEL, ctr_cohort
from tallywick.operators.audience import drop_null_users
from tallywick.operators.rollups import FEED_COUNT_COLUMNS
from tallywick.operators.shaping import (
    sum_by,
    unpivot_segments,
    transpose,
    pad_with_null_rows,
)
from tallywick.operators.units import PROFILE_COLUMNS, user_rates

COHORTS = ("low_ctr", "high_ctr")
AVERAGED_COLUMNS = ("likes", "views", "ctr", "age", "gender")


def with_cohort(profiles: DataFrame, threshold: float) -> DataFrame:
    """Add a ``cohort`` column by comparing each profile's CTR with ``threshold``."""
    return profiles.withColumn("cohort", ctr_cohort(F.col("ctr"), threshold))


def compute_cohort_means(profiles: DataFrame) -> DataFrame:
    """Compute the profile count and the means of numeric fields, with one column per cohort."""
    summary = profiles.groupBy("cohort").agg(
        F.count("*").alias("profiles"),
        *(F.avg(name).alias(name) for name in AVERAGED_COLUMNS),
    )
    statistics = {
        "profiles": F.zeroifnull("profiles"),
        **{name: F.col(name) for name in AVERAGED_COLUMNS},
    }
    return transpose(summary, "cohort", COHORTS, statistics)


def cohort_counts(profiles: DataFrame) -> DataFrame:
    """Count each cohort's profiles by OS, source and country, with a total row per dimension."""
    segment_keys = ["variable", "segment"]
    count_exprs = [
        F.count_if(F.col("cohort") == cohort).alias(cohort) for cohort in COHORTS
    ]
    return (
        unpivot_segments(profiles, ["cohort"])
        .groupingSets([segment_keys, ["variable"]], *segment_keys)
        .agg(
            (F.grouping("segment") == 1).alias("is_total"),
            *count_exprs,
            F.count("*").alias("total"),
        )
        .fillna({"segment": TOTAL_LABEL})
        .withColumnRenamed("segment", "value")
    )


def decompose_ctr_by_post_mix(
    test_feed: DataFrame, control_feed: DataFrame, threshold: float, strength: float
) -> DataFrame:
    """Decompose each cohort's CTR, relative to control, into post mix and response effects.

    A post's baseline CTR is its smoothed CTR in ``control_feed``, and ``expected_ctr`` is the mean
    baseline CTR over a cohort's views. ``mix_ratio`` is ``expected_ctr`` divided by the overall
    control CTR, and ``response_ratio`` is the cohort's observed CTR divided by ``expected_ctr``.
    """
    count_exprs = count_views().alias("views"), count_likes().alias("likes")
    post_counts = materialize(
        drop_null_users(control_feed).groupBy("post_id").agg(*count_exprs)
    )
    control_summary = post_counts.agg(pooled_ctr().alias("overall_ctr"))
    baseline_ctr = smoothed_ctr(F.col("overall_ctr"), strength).alias("usual_ctr")
    post_baselines = join_group_summary(post_counts, control_summary).select(
        "post_id", baseline_ctr
    )

    cohort_posts = _counts_by_cohort_and_post(test_feed, threshold).join(
        post_baselines, "post_id", "left"
    )
    expected_likes = F.sum(F.col("views") * F.coalesce("usual_ctr", "overall_ctr"))
    expected_ctr = F.try_divide(expected_likes, F.sum("views"))
    return (
        pad_with_null_rows(
            join_group_summary(cohort_posts, control_summary), cohort=COHORTS
        )
        .groupBy("cohort")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in FEED_COUNT_COLUMNS),
            F.count(F.when(F.col("views") > 0, F.col("post_id"))).alias("n_posts"),
            pooled_ctr().alias("ctr"),
            expected_ctr.alias("expected_ctr"),
            F.try_divide(expected_ctr, F.max("overall_ctr")).alias("mix_ratio"),
            F.try_divide(pooled_ctr(), expected_ctr).alias("response_ratio"),
        )
    )


def _counts_by_cohort_and_post(feed: DataFrame, threshold: float) -> DataFrame:
    """Sum likes and views by cohort and post.

    Both sides of the join are materialized so Spark can split the skewed partition of a profile
    that viewed most posts.
    """
    profile_key = F.struct("user_id", *PROFILE_COLUMNS).alias("profile")
    post_rates = user_rates(feed, [*PROFILE_COLUMNS, "post_id"])
    profile_posts = materialize(
        post_rates.select(profile_key, "post_id", *FEED_COUNT_COLUMNS)
    )
    cohort = ctr_cohort(pooled_ctr(), threshold).alias("cohort")
    labeled_posts = profile_posts.join(
        materialize(profile_posts.groupBy("profile").agg(cohort)), "profile"
    )
    return sum_by(labeled_posts, ["cohort", "post_id"], FEED_COUNT_COLUMNS)
