"""Resampling jobs: A/A tests of the split, the Poisson bootstrap, and random pair comparisons.

Sampling is deterministic for a given ``seed``, on any cluster.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import run_concurrently, materialize
from tallywick.operators import (
    comparisons,
    experiments,
    resampling,
    significance,
    summaries,
    units,
)
from tallywick.operators.shaping import (
    cross_join_values,
    single_row,
    pad_with_null_rows,
)
from tallywick.periods import Period
from tallywick.plans.defaults import (
    AA_ITERATIONS,
    AA_SAMPLE_SIZE,
    BOOTSTRAP_REPLICATES,
    CONTROL_GROUP,
    EXPERIMENT_WEEK,
    RANDOM_PAIRS,
    SEED,
    SIGNIFICANCE_LEVEL,
    SMOOTHING_STRENGTH,
    TEST_GROUP,
    UNTREATED_GROUPS,
    UNTREATED_WEEK,
)
from tallywick.plans.metrics import user_ctr
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED
from tallywick.sources.outputs import write_outputs

P_VALUE_BINS = 100


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = UNTREATED_WEEK,
    groups: tuple[int, int] = UNTREATED_GROUPS,
    iterations: int = AA_ITERATIONS,
    size: int = AA_SAMPLE_SIZE,
    strength: float = SMOOTHING_STRENGTH,
    alpha: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the false positive rate from repeated A/A tests between two untreated groups.

    A valid split gives a ``share`` close to ``alpha`` for both raw and smoothed CTR. Per-group
    summaries and histograms, and the p-value histograms, are written to ``out_dir``.
    """
    ctr_df = materialize(
        comparisons.assign_arms(user_ctr(spark, data_dir, period=period), *groups)
    )
    samples = experiments.build_raw_and_smoothed_samples(ctr_df, strength)
    folder = output_folder(spark, out_dir, "aa_split_check")
    variants = ("raw", "smoothed")

    def compute_p_values(variant: str) -> DataFrame:
        populations = resampling.IndexedPopulations(
            samples.filter(F.col("variant") == variant)
        )
        tests = resampling.resampled_welch_tests(populations, iterations, size, seed)
        return materialize(tests.select(F.lit(variant).alias("variant"), "p_value"))

    def write_distributions() -> None:
        stats, histograms = summaries.compare_distributions(samples, groups)
        summary = summaries.describe_ctr(
            ctr_df, stats.filter("variant = 'raw'").drop("variant")
        )
        write_outputs(
            folder,
            {"ctr_summary.parquet": summary, "ctr_histograms.parquet": histograms},
        )

    tasks = [
        write_distributions,
        *(partial(compute_p_values, variant) for variant in variants),
    ]
    _, raw, smoothed = run_concurrently(spark, tasks)
    tests = raw.unionByName(smoothed)

    unit_range = {"min": F.lit(0.0), "max": F.lit(1.0), "bins": F.lit(P_VALUE_BINS)}
    bin_spec = cross_join_values(single_row(spark), variant=variants).withColumns(
        unit_range
    )
    p_value_hist = summaries.histogram(
        tests.withColumnRenamed("p_value", "value"), bin_spec, ["variant"]
    )
    write_outputs(folder, {"p_value_histograms.parquet": p_value_hist})

    welch_df = significance.welch_test(
        pad_with_null_rows(samples, variant=variants), ["variant"]
    )
    shares = significance.significant_share(
        pad_with_null_rows(tests, variant=variants), ["variant"], alpha
    )
    arm_stats = welch_df.select(
        "variant", *significance.SAMPLE_SIZE_COLUMNS, *significance.MEAN_COLUMNS
    )
    return arm_stats.toDF("variant", "n_a", "n_b", "mean_a", "mean_b").join(
        shares, "variant"
    )


def aa_resample_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = UNTREATED_WEEK,
    groups: tuple[int, int] = UNTREATED_GROUPS,
    iterations: int = AA_ITERATIONS,
    size: int = AA_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return each resampled A/A test of two untreated groups; p-values should be uniform."""
    populations = _build_populations(spark, data_dir, period, *groups)
    return resampling.resampled_welch_tests(populations, iterations, size, seed)


def salted_split_aa_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = UNTREATED_WEEK,
    salts: int = 100,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run one A/A test per salt on untreated users; about ``alpha`` of the tests should reject."""
    users = units.user_rates(FEED.read(spark, data_dir, period))
    return experiments.run_salted_aa_tests(
        users, [f"aa_{n}" for n in range(1, salts + 1)], alpha
    )


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap each group's pooled CTR, a ratio of sums to which a t-test does not apply."""
    counts = user_ctr(
        spark, data_dir, period=period, groups=[test_group, control_group]
    )
    return resampling.bootstrap_replicates(counts, replicates, seed)


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the difference in pooled CTR between test and control per bootstrap replicate."""
    groups = [test_group, control_group]
    counts = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    resampled = resampling.bootstrap_replicates(counts, replicates, seed)
    return resampling.replicate_differences(counts, resampled, *groups, replicates)


def bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    replicates: int = BOOTSTRAP_REPLICATES,
    alpha: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Return a percentile bootstrap confidence interval for the difference in pooled CTR."""
    differences = bootstrap_difference(
        spark,
        data_dir,
        period=period,
        test_group=test_group,
        control_group=control_group,
        replicates=replicates,
        seed=seed,
    )
    return resampling.percentile_interval(differences, alpha)


def bootstrap_weight_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's total bootstrap weight, which should be close to ``replicates``."""
    counts = user_ctr(
        spark, data_dir, period=period, groups=[test_group, control_group]
    )
    return resampling.weight_totals(counts, replicates, seed)


def bootstrap_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return bootstrap histograms of each group's CTR, their difference, and the user weights.

    The effect is significant if the ``diff`` histogram lies to one side of zero. The weight
    histograms should be narrow, bell-shaped and centered on the number of replicates.
    """
    groups = [test_group, control_group]
    counts = materialize(user_ctr(spark, data_dir, period=period, groups=groups))
    resampled = resampling.bootstrap_replicates(counts, replicates, seed)
    differences = resampling.replicate_differences(
        counts, resampled, *groups, replicates
    )
    weights = resampling.weight_totals(counts, replicates, seed)
    return resampling.replicate_histograms(differences, weights, test_group)


def superiority_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    pairs: int = RANDOM_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate how often a random test user's CTR strictly exceeds a random control user's."""
    populations = _build_populations(spark, data_dir, period, test_group, control_group)
    return resampling.estimate_superiority_probability(populations, pairs, seed)


def _build_populations(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    test_group: int,
    control_group: int,
) -> resampling.IndexedPopulations:
    ctr_df = user_ctr(spark, data_dir, period=period)
    return resampling.IndexedPopulations(
        comparisons.build_ctr_samples(ctr_df, test_group, control_group)
    )
