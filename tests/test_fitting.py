"""Test model fitting against naive per-user reference implementations."""

import math
import random
from fractions import Fraction
from statistics import mean

import numpy as np
import pytest

from tallywick.operators import fitting
from tallywick.plans import metrics, models
from tests.builders import make_df
from tests.checking import assert_rows_equal, assert_scalable


def make_units_df(spark, groups):
    rows = [
        (group, likes, views, likes / views if views else None)
        for group, counts in enumerate(groups)
        for likes, views in counts
    ]
    return make_df(spark, "exp_group int, likes bigint, views bigint, ctr double", rows)


def reference_mixture_fit(counts, max_steps):
    likes, views = np.array([pair for pair in counts if 0 < pair[1] >= pair[0]]).T[
        :, :, None
    ]
    weights, rates = np.array([0.5, 0.5]), np.array([0.1, 0.3])
    for _ in range(max_steps):
        joint = weights * rates**likes * (1 - rates) ** (views - likes)
        posteriors = joint / joint.sum(1, keepdims=True)
        previous_params = np.array([weights, rates])
        weights, rates = posteriors.mean(0), (posteriors * likes).sum(0) / (
            posteriors * views
        ).sum(0)
        if np.abs(previous_params - [weights, rates]).max() <= 1e-8:
            break
    return [
        (name, len(likes), *params)
        for name, *params in zip(["low", "high"], weights, rates)
    ]


def reference_threshold_fit(counts):
    values = [Fraction(*pair) for pair in counts]
    threshold, previous_n_low = Fraction(1, 5), None
    while True:
        low, high = [v for v in values if v <= threshold], [
            v for v in values if v > threshold
        ]
        if not low or not high or len(low) == previous_n_low:
            means = (
                float(mean(cluster)) if cluster else None for cluster in (low, high)
            )
            return float(threshold), len(low), len(high), *means
        threshold, previous_n_low = (mean(low) + mean(high)) / 2, len(low)


def log_likelihood(counts, rate, alpha):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = alpha * rate, alpha * (1 - rate)
    return sum(
        log_beta(likes + a, views - likes + b) - log_beta(a, b)
        for likes, views in counts
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_mixture_fit_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = (
        metrics.user_ctr(spark, data_dir, groups=[2]).select("likes", "views").collect()
    )
    assert_rows_equal(
        models.ctr_mixture_fit(spark, data_dir), reference_mixture_fit(counts, 1000)
    )


def test_mixture_fit_matches_reference_after_fixed_em_steps(spark):
    counts = [(0, 9), (1, 12), (1, 12), (7, 20), (9, 15), (3, 1), (0, 0)]
    actual = fitting.fit_mixture(make_units_df(spark, [counts]), max_steps=6)
    assert_rows_equal(actual, reference_mixture_fit(counts, 6))


def test_mixture_fit_is_stable_for_extreme_counts(spark):
    units = make_units_df(spark, [[(0, 10**9), (0, 10**9), (0, 10**9), (10**9, 10**9)]])
    expected = [("low", 4, 0.75, 0.0), ("high", 4, 0.25, 1.0)]
    assert_rows_equal(fitting.fit_mixture(units), expected)


@pytest.mark.parametrize("counts", [[], [(0, 5), (3, 1)], [(2, 2), (1, 1)]])
def test_degenerate_input_returns_no_fit(spark, counts):
    units = make_units_df(spark, [counts])
    assert fitting.fit_mixture(units).count() == 0
    assert fitting.fit_smoothing_strength(units, 0.1, 10_000).count() == 0


def test_threshold_fit_matches_iterative_reference(spark, many_partitions):
    rng = random.Random(5)
    groups = [
        [(rng.randrange(5), rng.choice([2, 5, 10, 20, 40])) for _ in range(size)]
        for size in [1, 2, 3, 4, 6, 12, 50] * 60
    ]
    expected = [
        (group, *reference_threshold_fit(counts)) for group, counts in enumerate(groups)
    ]
    assert_rows_equal(
        fitting.fit_threshold(make_units_df(spark, groups), 0.2), expected
    )


def test_smoothing_strength_is_at_least_as_likely_as_grid_search(spark):
    rng = np.random.default_rng(2)
    views = rng.integers(1, 80, 300)
    simulated_likes = [
        rng.binomial(views, rng.beta(0.2 * k, 0.8 * k, 300)) for k in (2, 40)
    ]
    groups = [list(zip(likes.tolist(), views.tolist())) for likes in simulated_likes]
    groups += [
        [(2, 10)] * 30,
        [(0, 9), (9, 9)] * 5,
        [*groups[1][:20], (2 * 10**6, 10**7)],
    ]
    invalid_counts = [(5, 2), (0, 0)]
    units = make_units_df(spark, [counts + invalid_counts for counts in groups])
    fits = fitting.fit_smoothing_strength(units, 0.1, 10_000)
    assert_scalable(fits)
    fits = sorted(fits.collect())

    for fit, counts in zip(fits, groups, strict=True):
        grid_max = max(
            log_likelihood(counts, fit.global_ctr, a)
            for a in np.geomspace(0.1, 1e4, 1500)
        )
        assert fit.n_units == len(counts)
        expected_log_likelihood = log_likelihood(counts, fit.global_ctr, fit.alpha)
        assert fit.log_likelihood == pytest.approx(expected_log_likelihood)
        assert fit.log_likelihood >= grid_max * (1 + 1e-7)
    assert [fit.alpha for fit in fits[:4]] == pytest.approx(
        [2, 40, 10_000, 0.1], rel=0.3
    )
