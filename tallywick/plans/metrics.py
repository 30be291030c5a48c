"""Jobs for per-user experiment metrics, their summary statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.functions.hashing import salted_bucket
from tallywick.functions.labels import arm_label
from tallywick.operators import (
    audience,
    cohorts,
    comparisons,
    experiments,
    summaries,
    units,
)
from tallywick.operators.shaping import transpose
from tallywick.periods import Period
from tallywick.plans.defaults import (
    BINS_PER_PAIR,
    BUCKET_SALT,
    BUCKETS,
    COHORT_THRESHOLD,
    CONTROL_GROUP,
    EXPERIMENT_WEEK,
    SMOOTHING_STRENGTH,
    TEST_GROUP,
    TESTED_PAIRS,
)
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED, read_logs
from tallywick.sources.outputs import write_outputs


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    groups: Sequence[int] | None = None,
) -> DataFrame:
    """Compute likes, views and CTR per user and group, the base input for experiment analyses."""
    feed = FEED.read(spark, data_dir, period)
    return units.experiment_units(
        feed if groups is None else units.filter_groups(feed, groups)
    )


def user_ctr_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    group: int = TEST_GROUP,
) -> DataFrame:
    """Compute CTR per user and observed combination of profile attributes, for one group."""
    feed = units.filter_groups(FEED.read(spark, data_dir, period), [group])
    return units.experiment_units(feed, units.PROFILE_COLUMNS)


def hash_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    salt: str = BUCKET_SALT,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Assign every known user to a deterministic bucket by hashing the user ID and salt."""
    bucket = salted_bucket(F.col("user_id"), F.lit(salt), buckets)
    return audience.get_known_users(*read_logs(spark, data_dir)).withColumn(
        "bucket", bucket
    )


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    groups: Sequence[int] | None = None,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Shrink each user's CTR towards the group CTR to avoid extreme values at low view counts."""
    ctr_df = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    return units.with_smoothed_ctr(ctr_df, strength)


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Compute each user's linearized likes: ``likes - control_ctr * views``."""
    groups = [test_group, control_group]
    counts = materialize(
        user_ctr(spark, data_dir, period=period, groups=groups).drop("ctr")
    )
    return units.with_linearized_likes(counts, F.col("exp_group") == control_group)


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    salt: str = BUCKET_SALT,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Aggregate each group into hash buckets, whose CTRs are approximately normally distributed."""
    ctr_df = user_ctr(spark, data_dir, period=period)
    return units.bucket_totals(ctr_df, ["exp_group"], F.lit(salt), buckets)


def arm_ctr_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    groups: Sequence[int] | None = None,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Summarize CTR per group: spread, exact quartiles, users at CTR 0 or 1, and pooled CTR."""
    ctr_df = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    summary = summaries.describe_ctr(ctr_df)
    arm = arm_label(F.col("exp_group"), test_group, control_group).alias("arm")
    return summary.select("exp_group", arm, *summary.columns[1:])


def smoothed_ctr_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Summarize smoothed CTR with one row per statistic and a column each for control and test."""
    groups = [test_group, control_group]
    values = smoothed_ctr(
        spark, data_dir, period=period, groups=groups, strength=strength
    ).select(
        arm_label(F.col("exp_group"), test_group, control_group).alias("arm"),
        F.col("smoothed_ctr").alias("value"),
    )
    statistics = {
        "count": F.zeroifnull("n"),
        **{name: F.col(name) for name in ("mean", "std", "min", "max")},
        **{
            f"{quantile:.0%}": F.col(name)
            for name, quantile in summaries.QUARTILES.items()
        },
    }
    return transpose(
        summaries.describe(values, ["arm"]), "arm", ["control", "test"], statistics
    )


def metric_histogram_fixed(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[tuple[int, int]] = TESTED_PAIRS,
    bins: Sequence[int] = BINS_PER_PAIR,
) -> DataFrame:
    """Build CTR and linearized likes histograms for both groups of each ``(test, control)`` pair.

    ``bins`` has one bin count per pair. Output rows identify the group but not the pair, so pairs
    must not share a group.
    """
    groups = [group for pair in pairs for group in pair]
    if len(set(groups)) < len(groups):
        raise ValueError(f"A group occurs twice in {pairs}.")
    ctr_df = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    histograms = experiments.build_pair_histograms(
        experiments.build_pair_samples(ctr_df, pairs), pairs, bins
    )
    metric = (
        F.when(F.col("variant") == "raw", "ctr")
        .otherwise(F.col("variant"))
        .alias("metric")
    )
    return histograms.select("exp_group", metric, "bin", "lo", "hi", "n")


def ctr_histogram_auto(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Build control and test CTR histograms with shared bins and an automatic bin count."""
    ctr_df = user_ctr(spark, data_dir, period=period)
    samples = comparisons.build_ctr_samples(ctr_df, test_group, control_group)
    is_test = F.col("is_test")
    values = materialize(samples.select(is_test, "value"))
    bin_spec = summaries.automatic_bins(summaries.describe(values))
    return summaries.histogram(
        values, bin_spec, series={"n_control": ~is_test, "n_test": is_test}
    )


def ctr_cohort_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    group: int = TEST_GROUP,
    threshold: float = COHORT_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare a group's high- and low-CTR cohorts to identify who benefited from the treatment.

    Returns the cohort means. Also writes a CTR histogram for validating the threshold, and the
    cohort counts by OS, source and country.
    """
    ctr_df = user_ctr_profile(spark, data_dir, period=period, group=group)
    profiles = materialize(cohorts.with_cohort(ctr_df, threshold))
    values = profiles.select(F.col("ctr").alias("value"))
    bin_spec = summaries.automatic_bins(summaries.describe(values))
    write_outputs(
        output_folder(spark, out_dir, "cohort_analysis"),
        {
            "ctr_histogram.parquet": summaries.histogram(values, bin_spec),
            "cohort_counts.parquet": cohorts.cohort_counts(profiles),
        },
    )
    return cohorts.compute_cohort_means(profiles)


def cohort_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    group: int = TEST_GROUP,
    threshold: float = COHORT_THRESHOLD,
) -> DataFrame:
    """Count a group's high- and low-CTR profiles by OS, source and country."""
    profiles = user_ctr_profile(spark, data_dir, period=period, group=group)
    return cohorts.cohort_counts(cohorts.with_cohort(profiles, threshold))


def cohort_post_mix_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    threshold: float = COHORT_THRESHOLD,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Decompose the CTR of each test cohort into a post mix effect and a user response effect.

    A ``mix_ratio`` far from 1 attributes the difference to the posts shown, and a
    ``response_ratio`` far from 1 to user behaviour. Their product is cohort CTR / control CTR.
    """
    feed = FEED.read(spark, data_dir, period)
    test, control = (
        units.filter_groups(feed, [group]) for group in (test_group, control_group)
    )
    return cohorts.decompose_ctr_by_post_mix(test, control, threshold, strength)
