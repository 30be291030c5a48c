"""Parameter estimation for the CTR mixture model, cohort threshold and smoothing strength.

Users with identical counts are interchangeable in all three fits, so each fit first aggregates
them into a frequency table, which grows far more slowly than the number of users.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary, materialize
from tallywick.functions.distributions import log_gamma
from tallywick.operators.ordering import with_running_totals
from tallywick.operators.shaping import cross_join_values, single_row, unpivot_columns

# Smaller differences between a rate and a threshold are treated as floating-point error.
_TIE_TOLERANCE = 1e-12

# Each grid search narrows the range 16-fold, so three estimate the strength to within 0.07%.
_GRID_STEPS = 32
_NUM_GRID_SEARCHES = 3


class MixtureComponent(NamedTuple):
    """A binomial mixture component: its share of users and their like probability per view."""

    weight: float
    rate: float


def fit_mixture(
    units: DataFrame,
    initial_rates: tuple[float, float] = (0.1, 0.3),
    tolerance: float = 1e-8,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit a binomial mixture with ``low`` and ``high`` components by expectation-maximization.

    Returns an empty DataFrame if there are no likes or if every view is liked.
    """
    frequencies = materialize(
        _to_binomial_counts(units).groupBy("likes", "views").count()
    )
    total_exprs = "sum(count)", "sum(count * likes)", "sum(count * views)"
    n_units, total_likes, total_views = frequencies.selectExpr(*total_exprs).first()
    components = [MixtureComponent(0.5, rate) for rate in initial_rates]
    if not total_likes or total_likes == total_views:
        return _components_to_df(frequencies, components, 0).limit(0)

    for _ in range(max_steps):
        prev_components = components
        components = [
            MixtureComponent(
                n_users / n_units, n_likes / n_views if n_views else prev.rate
            )
            for prev, (n_users, n_likes, n_views) in zip(
                prev_components, _expectation_step(frequencies, prev_components)
            )
        ]
        if np.abs(np.subtract(components, prev_components)).max() <= tolerance:
            break
    return _components_to_df(frequencies, components, n_units)


def fit_threshold(units: DataFrame, initial_threshold: float) -> DataFrame:
    """Fit a CTR threshold per group, equivalent to one-dimensional k-means with two clusters.

    The result is the fixed point of repeatedly moving the threshold to the midpoint of the two
    cluster means. That midpoint is non-decreasing in the threshold, so the threshold moves
    monotonically from ``initial_threshold`` and converges at the first stable split. Running
    totals give the midpoint of every split at once, so no iteration is needed.
    """
    ctr, count = F.col("ctr"), F.col("count")
    ctr_counts = units.filter(ctr.isNotNull()).groupBy("exp_group", "ctr").count()
    running_totals = with_running_totals(
        ctr_counts.withColumn("sum", ctr * count),
        ["exp_group"],
        "ctr",
        ["count", "sum"],
    )

    # Each CTR value represents the adjacent split in the direction of the initial threshold.
    is_above = ctr > initial_threshold
    n_low = F.col("count_before") + F.when(is_above, 0).otherwise(count)
    sum_low = F.col("sum_before") + F.when(is_above, 0).otherwise(F.col("sum"))
    n_high = F.col("count_total") - n_low
    mean_low = F.try_divide(sum_low, n_low)
    mean_high = F.try_divide(F.col("sum_total") - sum_low, n_high)
    threshold = F.coalesce((mean_low + mean_high) / 2, F.lit(initial_threshold))
    split = F.struct(
        n_low.alias("n_low"),
        n_high.alias("n_high"),
        threshold.alias("threshold"),
        mean_low.alias("mean_low"),
        mean_high.alias("mean_high"),
    )
    is_stable = (ctr > threshold + _TIE_TOLERANCE) == is_above
    candidate_splits = running_totals.groupBy("exp_group").agg(
        F.sum(F.when(is_above, 0).otherwise(count)).alias("n_low_at_start"),
        F.min(F.when(is_above & is_stable, split)).alias("upward"),
        F.max(F.when(~is_above & is_stable, split)).alias("downward"),
    )
    moved_up = F.col("upward.n_low") > F.col("n_low_at_start")
    final_split = F.when(moved_up, F.col("upward")).otherwise(
        F.coalesce("downward", "upward")
    )
    output_cols = "threshold", "n_low", "n_high", "mean_low", "mean_high"
    return candidate_splits.select(
        "exp_group", *(final_split[name].alias(name) for name in output_cols)
    )


def fit_smoothing_strength(
    units: DataFrame, min_strength: float, max_strength: float
) -> DataFrame:
    """Estimate the maximum-likelihood smoothing strength ``alpha`` per group by grid search.

    Smoothed CTR is the posterior mean under a beta prior centered on the group's CTR, with a
    weight of ``alpha`` views. The beta-binomial log-likelihood is a sum of three terms that each
    depend on a single count, so the search only needs a histogram of each count.
    """
    misses = F.col("views") - F.col("likes")
    count_exprs = {"likes": "likes", "misses": misses, "views": "views"}
    terms = unpivot_columns(
        _to_binomial_counts(units), ["exp_group"], "term", **count_exprs
    )
    histograms = materialize(terms.groupBy("exp_group", "term", "value").count())

    def sum_for_term(term: str, sql_expr: str) -> Column:
        return F.sum(F.when(F.col("term") == term, F.expr(sql_expr)))

    global_ctr = sum_for_term("likes", "count * value") / sum_for_term(
        "views", "count * value"
    )
    best_fit = (
        histograms.groupBy("exp_group")
        .agg(
            sum_for_term("views", "count").alias("n_units"),
            global_ctr.alias("global_ctr"),
        )
        .filter("global_ctr > 0 AND global_ctr < 1")
        .withColumn("alpha", F.lit(math.sqrt(min_strength * max_strength)))
    )
    group_cols = ["exp_group", "n_units", "global_ctr"]
    candidate_alpha = F.least(
        F.greatest(F.expr("alpha * factor"), F.lit(min_strength)), F.lit(max_strength)
    )
    log_radius = math.log(max_strength / min_strength) / 2
    for _ in range(_NUM_GRID_SEARCHES):
        factors = np.exp(np.linspace(-log_radius, log_radius, _GRID_STEPS + 1)).tolist()
        best_fit = (
            cross_join_values(
                join_group_summary(histograms, best_fit, ["exp_group"]), factor=factors
            )
            .withColumn("alpha", candidate_alpha)
            .withColumn("part", _log_likelihood_term())
            .groupBy(*group_cols, "alpha")
            .agg(F.sum("part").alias("log_likelihood"))
            .groupBy(*group_cols)
            .agg(F.max(F.struct("log_likelihood", "alpha")).alias("best"))
            .select(*group_cols, "best.alpha", "best.log_likelihood")
        )
        log_radius = 2 * log_radius / _GRID_STEPS
    return best_fit


def _log_likelihood_term() -> Column:
    """Return the log-likelihood contribution of one ``(term, value, count)`` histogram row."""
    global_ctr = F.col("global_ctr")
    term = F.col("term")
    prior_share = (
        F.when(term == "likes", global_ctr)
        .when(term == "misses", 1 - global_ctr)
        .otherwise(1)
    )
    pseudo_count = F.col("alpha") * prior_share
    sign = F.when(term == "views", -1).otherwise(1)
    return (
        sign
        * F.col("count")
        * (log_gamma(F.col("value") + pseudo_count) - log_gamma(pseudo_count))
    )


def _to_binomial_counts(units: DataFrame) -> DataFrame:
    """Keep units with at least one view and no more likes than views.

    Lost view events can leave a user with more likes than views, which is invalid under a
    binomial model.
    """
    return units.filter("views > 0 AND likes <= views")


def _expectation_step(
    frequencies: DataFrame, components: Sequence[MixtureComponent]
) -> Sequence:
    """Compute each component's expected users, likes and views in a single aggregation."""

    def log_probs(component: MixtureComponent) -> np.ndarray:
        probs = component.rate, 1 - component.rate, component.weight
        return np.log(np.maximum(probs, sys.float_info.min))

    low, high = components
    like_coef, miss_coef, intercept = (log_probs(high) - log_probs(low)).tolist()
    log_odds = f"likes * {like_coef}D + (views - likes) * {miss_coef}D + {intercept}D"
    expected_users = (f"count / (1 + exp({sign}({log_odds})))" for sign in "+-")
    agg_exprs = (
        f"array(sum({n_users}), sum({n_users} * likes), sum({n_users} * views))"
        for n_users in expected_users
    )
    return frequencies.selectExpr(*agg_exprs).collect()[0]


def _components_to_df(
    frequencies: DataFrame, components: Sequence[MixtureComponent], n_units: int
) -> DataFrame:
    component_structs = [
        F.struct(F.lit(name), F.lit(n_units).cast("long"), F.lit(weight), F.lit(rate))
        for name, (weight, rate) in zip(("low", "high"), components)
    ]
    component_rows = F.inline(F.array(*component_structs)).alias(
        "component", "n_units", "weight", "rate"
    )
    return single_row(frequencies.sparkSession).select(component_rows)
