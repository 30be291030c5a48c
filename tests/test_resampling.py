"""Tests that resampling is reproducible and matches NumPy reference distributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.operators.resampling import (
    IndexedPopulations,
    bootstrap_replicates,
    resampled_welch_tests,
)
from tallywick.plans import experiments, metrics, resampling
from tallywick.plans.defaults import UNTREATED_WEEK
from tests.builders import activity, make_df, write_tables
from tests.checking import assert_rows_equal, assert_scalable, get_physical_plan


def compute_ks_distance(sample_a, sample_b):
    """Return the Kolmogorov-Smirnov distance between two samples."""
    points = np.concatenate([sample_a, sample_b])
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (sample_a, sample_b)
    )
    return np.abs(cdf_a - cdf_b).max()


def make_test_control_df(spark, test, control):
    rows = [
        (is_test, user_id, value)
        for is_test, values in ((True, test), (False, control))
        for user_id, value in enumerate(values)
    ]
    return make_df(spark, "is_test boolean, user_id bigint, value double", rows)


def test_poisson_bootstrap_matches_dense_weight_matrix(spark, awkward_dir):
    user_ctr = metrics.user_ctr(spark, awkward_dir).toPandas().sort_values("user_id")
    replicates = resampling.poisson_bootstrap(spark, awkward_dir).toPandas()
    rng, expected_ctr = np.random.default_rng(0), {}
    for group in (1, 2):
        counts = user_ctr.loc[
            user_ctr.exp_group == group, ["likes", "views"]
        ].to_numpy()
        likes, views = (rng.poisson(1, (50_000, len(counts))) @ counts).T
        actual, expected_ctr[group] = (
            replicates[replicates.exp_group == group],
            likes / views,
        )
        assert sorted(actual.replicate) == list(range(5000))
        assert compute_ks_distance(actual.weighted_likes, likes) < 0.03
        assert compute_ks_distance(actual.weighted_views, views) < 0.03
        assert compute_ks_distance(actual.ctr, expected_ctr[group]) < 0.03

    differences = resampling.bootstrap_difference(spark, awkward_dir).toPandas()
    assert (
        compute_ks_distance(differences["diff"], expected_ctr[2] - expected_ctr[1])
        < 0.03
    )
    assert set(differences.share_at_most_zero) == {(differences["diff"] <= 0).mean()}

    interval = resampling.bootstrap_interval(spark, awkward_dir, alpha=0.1).first()
    lower, upper = np.quantile(differences["diff"], [0.05, 0.95])
    assert (interval.lower, interval.upper) == pytest.approx((lower, upper))
    assert interval.significant == (lower * upper > 0)


def test_weight_totals_match_bootstrap_replicates(spark, sample_dir):
    totals = resampling.bootstrap_weight_totals(spark, sample_dir)
    weighted_users = totals.join(
        metrics.user_ctr(spark, sample_dir), ["user_id", "exp_group"]
    )
    weighted_views = weighted_users.groupBy("exp_group").agg(
        F.expr("sum(total_weight * views)")
    )
    replicates = resampling.poisson_bootstrap(spark, sample_dir)
    assert_rows_equal(
        weighted_views, replicates.groupBy("exp_group").sum("weighted_views").collect()
    )

    weights = totals.toPandas().total_weight
    assert weights.mean() == pytest.approx(5000, abs=4 * np.sqrt(5000 / len(weights)))
    assert weights.var() == pytest.approx(5000, rel=6 / np.sqrt(len(weights)))


def test_bootstrap_histograms_match_numpy(spark, sample_dir):
    series = dict(resampling.bootstrap_difference(spark, sample_dir).toPandas().items())
    weights = resampling.bootstrap_weight_totals(spark, sample_dir).toPandas()
    for name, group in ("weight_test", 2), ("weight_control", 1):
        series[name] = weights.total_weight[weights.exp_group == group]
    actual = (
        resampling.bootstrap_histograms(spark, sample_dir).toPandas().sort_values("bin")
    )
    assert actual.series.nunique() == 5
    for name, bins in actual.groupby("series"):
        counts, edges = np.histogram(series[name].astype(float), "auto")
        assert list(bins.n) == list(counts)
        assert np.allclose([*bins.lo, bins.hi.max()], edges)


def test_bootstrap_weights_depend_on_seed_not_partitioning(spark, awkward_dir):
    user_ctr = metrics.user_ctr(spark, awkward_dir)
    baseline = bootstrap_replicates(user_ctr, 20, seed=1).collect()
    assert_rows_equal(
        bootstrap_replicates(user_ctr.repartition(3), 20, seed=1), baseline
    )
    assert sorted(bootstrap_replicates(user_ctr, 20, seed=2).collect()) != sorted(
        baseline
    )


def test_draws_are_uniform_independent_and_skip_nulls(spark, many_partitions):
    populations = IndexedPopulations(
        make_test_control_df(spark, [1.0, None, 2.0, 2.0], [5.0, 6.0, 7.0])
    )
    pair_counts = (
        populations.draw(900, 100, seed=1).groupBy("test", "control").count().collect()
    )
    assert len(pair_counts) == 6
    for test_value, _, count in pair_counts:
        assert count == pytest.approx(10_000 * test_value, abs=500)


def test_sort_merge_and_broadcast_joins_give_same_draws(spark, many_partitions):
    samples = make_test_control_df(spark, map(float, range(300)), map(float, range(7)))
    sort_merge_draws = IndexedPopulations(
        samples.repartition(5), broadcast_values=10
    ).draw(20, 30, seed=4)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_draws)
    assert_rows_equal(
        sort_merge_draws, IndexedPopulations(samples).draw(20, 30, seed=4).collect()
    )


def test_per_iteration_statistics_match_draws(spark):
    populations = IndexedPopulations(
        make_test_control_df(spark, [0.1, 0.1, 0.7], [0.3])
    )
    draws = populations.draw(50, 3, seed=1).toPandas().groupby("iteration").test
    results = (
        resampled_welch_tests(populations, 50, 3, seed=1)
        .toPandas()
        .sort_values("iteration")
    )
    assert np.allclose(results.mean_a, draws.mean())
    assert np.allclose(results.var_a, draws.var())
    assert list(results.p_value.isna()) == list(draws.nunique() == 1)


def test_resampled_statistics_match_numpy_distributions(spark, awkward_dir):
    user_ctr = (
        metrics.user_ctr(spark, awkward_dir, period=UNTREATED_WEEK).dropna().toPandas()
    )
    rng = np.random.default_rng(0)
    shape = (20_000, 50)
    a, b = (
        rng.choice(sorted(user_ctr.ctr[user_ctr.exp_group == group]), shape)
        for group in (2, 3)
    )
    t = (a.mean(1) - b.mean(1)) / np.sqrt((a.var(1, ddof=1) + b.var(1, ddof=1)) / 50)
    results = resampling.aa_resample_pvalues(
        spark, awkward_dir, iterations=20_000, size=50
    )
    assert_scalable(results)
    actual = results.toPandas()
    for name, expected in ("mean_a", a.mean(1)), ("var_b", b.var(1, ddof=1)), ("t", t):
        assert compute_ks_distance(actual[name].round(9), expected.round(9)) < 0.02


def test_aa_false_positive_rate_is_five_percent(spark, tmp_path):
    counts = [(user_id % 7, user_id % 23) for user_id in range(100)]
    feed = [
        row
        for group in (2, 3)
        for user_id, likes_and_views in enumerate(counts)
        for row in activity(user_id, group, *likes_and_views, ts="2024-01-10")
    ]
    data_dir = write_tables(tmp_path / "in", feed_actions=feed)
    out_dir = tmp_path / "out"
    result = resampling.aa_split_check(
        spark, data_dir, iterations=20_000, out_dir=str(out_dir)
    )
    raw, smoothed = sorted(result.collect())
    assert (raw.n_a, smoothed.n_b) == (95, 99)
    assert raw.mean_a == pytest.approx(
        np.mean([likes / views for likes, views in counts if views])
    )

    histograms = spark.read.parquet(
        str(out_dir / "p_value_histograms.parquet")
    ).toPandas()
    for row in raw, smoothed:
        assert row.share == pytest.approx(0.05, abs=0.007)
        bin_counts = histograms[histograms.variant == row.variant].sort_values("bin").n
        assert (len(bin_counts), bin_counts.sum(), bin_counts.head(5).sum()) == (
            100,
            20_000,
            row.n_significant,
        )
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "ctr_summary.parquet")).select("n_zero"),
        [(14,)] * 2,
    )


def test_sampled_superiority_probability_approximates_exact_value(spark, awkward_dir):
    sampled = resampling.superiority_probability(spark, awkward_dir).first()
    exact = experiments.mann_whitney_u(spark, awkward_dir).first()
    assert sampled[:3] == (exact.n_test, exact.n_control, 100_000)
    assert sampled.probability == pytest.approx(exact.superiority, abs=0.006)


def test_resampling_handles_empty_input(spark, empty_dir):
    assert resampling.aa_resample_pvalues(spark, empty_dir).count() == 0
    assert resampling.poisson_bootstrap(spark, empty_dir).count() == 0
    assert resampling.bootstrap_histograms(spark, empty_dir).count() == 0
    assert_rows_equal(
        resampling.superiority_probability(spark, empty_dir), [(0, 0, 0, 0, None)]
    )
    assert_rows_equal(
        resampling.bootstrap_interval(spark, empty_dir), [(0, None, None, None, None)]
    )
    expected_differences = [(replicate, *[None] * 5) for replicate in range(3)]
    assert_rows_equal(
        resampling.bootstrap_difference(spark, empty_dir, replicates=3),
        expected_differences,
    )
    expected_aa_rows = [
        (variant, 0, 0, None, None, 0, 0, None) for variant in ("raw", "smoothed")
    ]
    assert_rows_equal(resampling.aa_split_check(spark, empty_dir), expected_aa_rows)
