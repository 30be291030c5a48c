"""A/B test analysis: effects on click-through rate (CTR), their significance and validity checks.

All tests are two-sided, and statistics are computed as test minus control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import run_concurrently, materialize
from tallywick.operators import (
    comparisons,
    experiments,
    resampling,
    significance,
    summaries,
)
from tallywick.operators.shaping import single_row
from tallywick.operators.significance import (
    MEAN_COLUMNS,
    SAMPLE_SIZE_COLUMNS,
    WELCH_RESULT_COLUMNS,
)
from tallywick.periods import Period
from tallywick.plans.defaults import (
    BINS_PER_PAIR,
    BOOTSTRAP_REPLICATES,
    BUCKET_SALT,
    BUCKETS,
    CONTROL_GROUP,
    EXPERIMENT_WEEK,
    RANDOM_PAIRS,
    SEED,
    SIGNIFICANCE_LEVEL,
    SMOOTHING_STRENGTH,
    TEST_GROUP,
    TESTED_PAIRS,
    UNTREATED_WEEK,
)
from tallywick.plans.metrics import user_ctr
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import EXPERIMENTS, FEED, read_logs
from tallywick.sources.outputs import write_outputs


def ab_test_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    variants: Sequence[str] = ("raw", "smoothed", "bucketed"),
    salt: str = BUCKET_SALT,
    buckets: int = BUCKETS,
    strength: float = SMOOTHING_STRENGTH,
    replicates: int = BOOTSTRAP_REPLICATES,
    pairs: int = RANDOM_PAIRS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the Welch and Mann-Whitney tests on one experiment's raw, smoothed and bucketed CTR.

    A change that helps some users and hurts others can leave the mean unchanged, so no single
    test is sufficient. Supporting results are written to ``out_dir``: each group's summary and
    histogram, the bootstrap of its pooled CTR with histograms, and the probability of superiority
    estimated from random user pairs. ``variants`` also accepts ``linearized``.
    """
    ctr_df = user_ctr(spark, data_dir, period=period)
    units_df = materialize(comparisons.assign_arms(ctr_df, test_group, control_group))
    folder = output_folder(spark, out_dir, "ab_test")

    def run_tests() -> DataFrame:
        samples_df = experiments.build_metric_variants(
            units_df, [], F.lit(salt), buckets, strength
        )
        return experiments.build_scorecard(samples_df, single_row(spark), variants)

    def write_distributions() -> None:
        samples_df = experiments.build_raw_and_smoothed_samples(units_df, strength)
        summary_df, histograms_df = summaries.compare_distributions(
            samples_df, (test_group, control_group)
        )
        write_outputs(
            folder,
            {
                "ctr_summary.parquet": summary_df,
                "ctr_histograms.parquet": histograms_df,
            },
        )

    def write_bootstrap() -> None:
        replicates_df = materialize(
            resampling.bootstrap_replicates(units_df, replicates, seed)
        )
        differences_df = resampling.replicate_differences(
            units_df, replicates_df, test_group, control_group, replicates
        )
        weights_df = resampling.weight_totals(units_df, replicates, seed)
        histograms_df = resampling.replicate_histograms(
            differences_df, weights_df, test_group
        )
        outputs = {
            "bootstrap.parquet": replicates_df,
            "bootstrap_differences.parquet": differences_df,
            "bootstrap_histograms.parquet": histograms_df,
        }
        write_outputs(folder, outputs)

    def write_random_pairs() -> None:
        populations = resampling.IndexedPopulations(
            units_df.withColumnRenamed("ctr", "value")
        )
        superiority_df = resampling.estimate_superiority_probability(
            populations, pairs, seed
        )
        write_outputs(folder, {"random_pairs.parquet": superiority_df})

    steps = [run_tests, write_distributions, write_bootstrap, write_random_pairs]
    return run_concurrently(spark, steps)[0]


def welch_ttest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Run Welch's t-test for a difference in mean per-user CTR between two groups."""
    ctr_df = user_ctr(spark, data_dir, period=period)
    samples_df = comparisons.build_ctr_samples(ctr_df, test_group, control_group)
    return significance.welch_test(samples_df).select(
        *SAMPLE_SIZE_COLUMNS, *MEAN_COLUMNS, *WELCH_RESULT_COLUMNS
    )


def mann_whitney_u(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Run the Mann-Whitney U test of whether per-user CTR tends to be higher in one group."""
    ctr_df = user_ctr(spark, data_dir, period=period)
    samples_df = comparisons.build_ctr_samples(ctr_df, test_group, control_group)
    return significance.mann_whitney_test(samples_df)


def mann_whitney_all_arms(
    spark: SparkSession, data_dir: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Run pairwise Mann-Whitney U tests, with the exact probability of superiority of a over b."""
    ctr_df = user_ctr(spark, data_dir, period=period).filter(F.isnotnull("ctr"))
    counts_df = materialize(
        ctr_df.groupBy("exp_group", F.col("ctr").alias("value")).count()
    )
    samples_df = comparisons.join_all_group_pairs(counts_df)
    results_df = significance.mann_whitney_test(
        samples_df, ["group_a", "group_b"], "count"
    )
    return results_df.withColumnsRenamed({"n_test": "n_a", "n_control": "n_b"})


def linearization_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[tuple[int, int]] = TESTED_PAIRS,
    bins: Sequence[int] = BINS_PER_PAIR,
    out_dir: str | None = None,
) -> DataFrame:
    """Test each ``(test, control)`` pair on raw CTR and linearized likes, and write histograms.

    Linearized likes weight users by their views, so they can detect effects that are masked in
    raw CTR by noise from low-activity users.
    """
    groups = [group for pair in pairs for group in pair]
    units_df = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    samples_df = experiments.build_pair_samples(units_df, pairs)
    histograms_df = experiments.build_pair_histograms(samples_df, pairs, bins)
    write_outputs(
        output_folder(spark, out_dir, "linearization"),
        {"histograms.parquet": histograms_df},
    )
    return experiments.run_pair_tests(samples_df, pairs)


def welch_ttest_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Test the effect by OS, source and country, without correcting for multiple comparisons."""
    feed_df = comparisons.assign_arms(
        FEED.read(spark, data_dir, period), test_group, control_group
    )
    return experiments.compute_effect_by_segment(feed_df)


def experiment_daily_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Test linearized likes on the cumulative data as of the end of each day."""
    feed_df = comparisons.assign_arms(
        FEED.read(spark, data_dir, period), test_group, control_group
    )
    return experiments.compute_cumulative_effect(feed_df, period)


def pre_period_adjusted_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pre_period: Period = UNTREATED_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Test raw and CUPED-adjusted CTR, using each user's pre-period CTR to reduce variance."""
    feed_df = FEED.read(spark, data_dir)
    return experiments.compute_cuped_effect(
        feed_df, period, pre_period, test_group, control_group
    )


def messenger_guardrail_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
) -> DataFrame:
    """Test whether a feed experiment also changed how many messages its users send and receive."""
    feed_df, messages_df = read_logs(spark, data_dir, period)
    enrolled_df = comparisons.assign_arms(feed_df, test_group, control_group)
    return experiments.compute_messenger_effect(enrolled_df, messages_df)


def minimum_detectable_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = UNTREATED_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    alpha: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the minimum detectable effect for two groups from a pre-experiment period."""
    ctr_df = user_ctr(spark, data_dir, period=period)
    units_df = materialize(comparisons.assign_arms(ctr_df, test_group, control_group))
    samples_df = experiments.build_metric_variants(
        units_df, [], F.lit(BUCKET_SALT), BUCKETS, strength=0
    )
    return experiments.compute_min_detectable_lifts(units_df, samples_df, alpha, power)


def experiment_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = BUCKETS,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Run every test on every metric variant for all configured experiments in one feed scan."""
    experiments_df = EXPERIMENTS.read(spark, data_dir)
    units_df = materialize(
        comparisons.aggregate_experiment_units(
            FEED.read(spark, data_dir), experiments_df
        )
    )
    keys = ["experiment_id"]
    samples_df = experiments.build_metric_variants(
        units_df, keys, F.col("salt"), buckets, strength
    )
    return experiments.build_scorecard(samples_df, experiments_df.select(keys))


def experiment_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each configured experiment for sample ratio mismatch and users in both arms.

    Either problem invalidates the experiment's results.
    """
    experiments_df = EXPERIMENTS.read(spark, data_dir)
    units_df = comparisons.aggregate_experiment_units(
        FEED.read(spark, data_dir), experiments_df
    )
    return experiments.check_sample_ratio(
        units_df, experiments_df.select("experiment_id")
    )


def experiment_distribution_shift(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on test and control CTR for every configured experiment.

    A change that raises CTR for some users and lowers it for others shows up as a CDF gap in both
    directions, even if the mean is unchanged. Each experiment's histogram is written to
    ``out_dir``, with the same bins for both arms.
    """
    experiments_df = EXPERIMENTS.read(spark, data_dir)
    keys = ["experiment_id"]
    units_df = comparisons.aggregate_experiment_units(
        FEED.read(spark, data_dir), experiments_df
    )
    is_test = F.col("is_test")
    ctr = F.try_divide("likes", "views").alias("value")
    samples_df = materialize(units_df.select(*keys, is_test, ctr))

    bins_df = summaries.automatic_bins(summaries.describe(samples_df, keys))
    histograms_df = summaries.histogram(
        samples_df, bins_df, keys, {"n_control": ~is_test, "n_test": is_test}
    )
    write_outputs(
        output_folder(spark, out_dir, "distribution_shift"),
        {"histograms.parquet": histograms_df},
    )
    padded_samples_df = samples_df.unionByName(
        experiments_df.select(keys), allowMissingColumns=True
    )
    return significance.kolmogorov_smirnov_test(padded_samples_df, keys)
