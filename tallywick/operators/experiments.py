"""A/B test analyses that combine experiment units, metric variants and significance tests."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.execution import (
    join_group_summary,
    materialize,
    repartition_across_cores,
)
from tallywick.functions.actions import (
    is_like,
    is_view,
    linearized_likes,
    pooled_ctr,
    smoothed_ctr,
)
from tallywick.functions.distributions import normal_p_value
from tallywick.functions.hashing import salted_bucket
from tallywick.operators.audience import drop_null_users
from tallywick.operators.comparisons import (
    PAIR_KEY_COLUMNS,
    cross_join_pairs,
    join_group_pairs,
)
from tallywick.operators.rollups import (
    FEED_COUNT_COLUMNS,
    MESSAGE_COUNT_COLUMNS,
    message_counts,
)
from tallywick.operators.shaping import (
    SEGMENT_COLUMNS,
    sum_by,
    unpivot_segments,
    cross_join_values,
    single_row,
    unpivot_columns,
    pad_with_null_rows,
)
from tallywick.operators.significance import (
    MEAN_COLUMNS,
    SAMPLE_SIZE_COLUMNS,
    WELCH_RESULT_COLUMNS,
    mann_whitney_test,
    welch_test,
    welch_test_from_counts,
)
from tallywick.operators.summaries import fixed_bins, histogram
from tallywick.operators.units import (
    bucket_totals,
    user_rates,
    with_linearized_likes,
    with_smoothed_ctr,
)
from tallywick.periods import Period, filter_experiment_periods, with_day

METRIC_VARIANTS = ("raw", "smoothed", "linearized", "bucketed")


def build_metric_variants(
    units: DataFrame,
    group_cols: Sequence[str],
    salt: Column,
    num_buckets: int,
    strength: float,
) -> DataFrame:
    """Build samples for all four metric variants from materialized units assigned to arms."""
    is_test = F.col("is_test")
    pooled_rates = units.groupBy(*group_cols).agg(
        pooled_ctr(is_test).alias("test_ctr"), pooled_ctr(~is_test).alias("control_ctr")
    )
    arm_ctr = F.when(is_test, F.col("test_ctr")).otherwise(F.col("control_ctr"))
    arm_keys = [*group_cols, "is_test"]
    user_samples = unpivot_columns(
        join_group_summary(units, pooled_rates, group_cols),
        arm_keys,
        "variant",
        raw=F.try_divide("likes", "views"),
        smoothed=smoothed_ctr(arm_ctr, strength),
        linearized=linearized_likes(F.col("control_ctr")),
    )
    bucket_samples = unpivot_columns(
        bucket_totals(units, arm_keys, salt, num_buckets),
        arm_keys,
        "variant",
        bucketed="ctr",
    )
    return user_samples.unionByName(bucket_samples)


def build_scorecard(
    samples: DataFrame,
    comparisons: DataFrame,
    variants: Sequence[str] = METRIC_VARIANTS,
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on the output of ``build_metric_variants``.

    Every key in ``comparisons`` appears in the result, even if it has no data. Linearized likes
    are designed for comparing means, so they are excluded from the rank test.
    """
    if unknown := set(variants).difference(METRIC_VARIANTS):
        raise ValueError(
            f"Unknown variants {sorted(unknown)}; choose from {METRIC_VARIANTS}."
        )
    key_cols = [*comparisons.columns, "variant"]
    placeholder_rows = cross_join_values(comparisons, variant=variants)
    selected_samples = samples.filter(F.col("variant").isin(*variants))
    samples = selected_samples.unionByName(placeholder_rows, allowMissingColumns=True)
    value_counts = materialize(samples.groupBy(*key_cols, "is_test", "value").count())

    def to_scorecard_rows(
        results: DataFrame, method: str, statistic: Column
    ) -> DataFrame:
        method_col = F.lit(method).alias("method")
        return results.select(
            *key_cols,
            method_col,
            *SAMPLE_SIZE_COLUMNS,
            statistic.alias("statistic"),
            "p_value",
        )

    rank_results = mann_whitney_test(
        value_counts.filter(F.col("variant") != "linearized"), key_cols, "count"
    )
    return to_scorecard_rows(
        welch_test_from_counts(value_counts, key_cols, "count"), "welch", F.col("t")
    ).unionByName(
        to_scorecard_rows(
            rank_results, "mann_whitney", F.when(F.isnotnull("z"), F.col("u"))
        )
    )


def compute_min_detectable_lifts(
    units: DataFrame, samples: DataFrame, alpha: float, power: float
) -> DataFrame:
    """Compute the minimum relative lift in likes that Welch's t-test detects at the given ``power``.

    ``samples`` is the output of ``build_metric_variants`` for untreated ``units``. A lift shifts a
    rate in proportion to that rate, and linearized likes in proportion to mean likes. Smoothed
    rates are excluded: they share their group's pooled CTR, so their variance understates the
    standard error.
    """
    variants = ("raw", "linearized", "bucketed")
    selected_samples = pad_with_null_rows(
        samples.filter(F.col("variant").isin(*variants)), variant=variants
    )
    likes_summary = units.filter("is_test").agg(F.avg("likes").alias("mean_likes"))
    scale = F.expr("if(variant = 'linearized', mean_likes, mean_test)")
    standard_error = F.sqrt(
        F.try_divide("var_test", "n_test") + F.try_divide("var_control", "n_control")
    )
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    return join_group_summary(
        welch_test(selected_samples, ["variant"]), likes_summary
    ).select(
        "variant",
        *SAMPLE_SIZE_COLUMNS,
        standard_error.alias("standard_error"),
        F.try_divide(z_multiplier * standard_error, scale).alias("detectable_lift"),
    )


def build_raw_and_smoothed_samples(units: DataFrame, strength: float) -> DataFrame:
    """Build ``raw`` and ``smoothed`` samples from materialized units assigned to arms."""
    unit_keys = ["user_id", "exp_group", "is_test"]
    smoothed_units = with_smoothed_ctr(units, strength)
    return unpivot_columns(
        smoothed_units, unit_keys, "variant", raw="ctr", smoothed="smoothed_ctr"
    )


def build_pair_samples(units: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Build ``raw`` and ``linearized`` samples for each pair of groups."""
    linearized_units = with_linearized_likes(
        join_group_pairs(units, pairs), ~F.col("is_test"), PAIR_KEY_COLUMNS
    )
    arm_keys = [*PAIR_KEY_COLUMNS, "exp_group", "is_test"]
    return unpivot_columns(
        linearized_units, arm_keys, "variant", raw="ctr", linearized="linearized_likes"
    )


def run_pair_tests(samples: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Run Welch's t-test per pair and variant of ``build_pair_samples``, including empty ones."""
    key_cols = [*PAIR_KEY_COLUMNS, "variant"]
    pairs_df = cross_join_pairs(single_row(samples.sparkSession), pairs)
    placeholder_rows = cross_join_values(pairs_df, variant=("raw", "linearized"))
    results = welch_test(
        samples.unionByName(placeholder_rows, allowMissingColumns=True), key_cols
    )
    mean_diff = (F.col("mean_test") - F.col("mean_control")).alias("mean_diff")
    return results.select(
        *key_cols, *SAMPLE_SIZE_COLUMNS, mean_diff, *WELCH_RESULT_COLUMNS
    )


def build_pair_histograms(
    samples: DataFrame, pairs: Sequence[tuple[int, int]], bins: Sequence[int]
) -> DataFrame:
    """Build a histogram per pair, group and variant from the output of ``build_pair_samples``.

    ``bins`` lists the number of bins for each pair; the last entry applies to any remaining pairs.
    """
    num_bins_cases = [
        F.when(
            (F.col("test_group") == test_group)
            & (F.col("control_group") == control_group),
            num_bins,
        )
        for (test_group, control_group), num_bins in zip(pairs, bins)
    ]
    key_cols = [*PAIR_KEY_COLUMNS, "exp_group", "variant"]
    return histogram(
        samples,
        fixed_bins(samples, key_cols, F.coalesce(*num_bins_cases, F.lit(bins[-1]))),
        key_cols,
    )


def compute_effect_by_segment(feed: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR per OS, source and country, for feed rows assigned to arms."""
    unit_keys = ["is_test", "user_id"]
    profiles = user_rates(feed, ["is_test", *SEGMENT_COLUMNS])
    segment_keys = ["variable", "segment"]
    units = sum_by(
        unpivot_segments(profiles, [*unit_keys, *FEED_COUNT_COLUMNS]),
        [*segment_keys, *unit_keys],
        FEED_COUNT_COLUMNS,
    )
    results = welch_test(
        units.withColumn("value", F.try_divide("likes", "views")), segment_keys
    )
    return results.select(
        *segment_keys, *SAMPLE_SIZE_COLUMNS, *MEAN_COLUMNS, *WELCH_RESULT_COLUMNS
    )


def compute_cumulative_effect(feed: DataFrame, period: Period) -> DataFrame:
    """Run Welch's t-test on cumulative linearized likes for each day of ``period``."""
    user_window = Window.partitionBy("user_id", "is_test").orderBy("day")
    valid_until = F.coalesce(
        F.date_sub(F.lead("day").over(user_window), 1), F.lit(period.last)
    )
    running_totals = materialize(
        user_rates(with_day(feed), ["is_test", "day"]).select(
            "is_test",
            "day",
            valid_until.alias("until"),
            *(F.sum(name).over(user_window).alias(name) for name in FEED_COUNT_COLUMNS),
        )
    )
    units = running_totals.withColumn("day", F.explode(F.sequence("day", "until")))
    is_test = F.col("is_test")
    samples = with_linearized_likes(units, ~is_test, ["day"])
    results = welch_test(
        pad_with_null_rows(
            samples.withColumnRenamed("linearized_likes", "value"), day=period.days()
        ),
        ["day"],
        F.count_if(is_test).alias("test_units"),
        F.count_if(~is_test).alias("control_units"),
        pooled_ctr(is_test).alias("ctr_test"),
        pooled_ctr(~is_test).alias("ctr_control"),
    )
    sample_sizes = F.col("test_units").alias("n_test"), F.col("control_units").alias(
        "n_control"
    )
    return results.select(
        "day", *sample_sizes, "ctr_test", "ctr_control", *WELCH_RESULT_COLUMNS
    )


def check_sample_ratio(units: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Check for sample ratio mismatch (SRM).

    Counts the users in each arm and in both, then runs a sign test for an even split of the users
    who are in only one arm.
    """
    key_cols = comparisons.columns
    user_arms = units.groupBy(*key_cols, "user_id").agg(
        F.bool_or("is_test").alias("in_test"),
        F.bool_or(~F.col("is_test")).alias("in_control"),
    )
    z = F.expr("try_divide(n_test - n_control, sqrt(n_test + n_control - 2 * n_both))")
    return (
        user_arms.unionByName(comparisons, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.count_if("in_test").alias("n_test"),
            F.count_if("in_control").alias("n_control"),
            F.count_if(F.col("in_test") & F.col("in_control")).alias("n_both"),
        )
        .withColumn("z", z)
        .withColumn("p_value", normal_p_value(F.abs("z")))
    )


def compute_messenger_effect(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Run Welch's t-test on messages sent and received per user, including users with none."""
    users = drop_null_users(feed).select("user_id", "is_test").distinct()
    usage = users.join(message_counts(messages), "user_id", "left").fillna(
        0, list(MESSAGE_COUNT_COLUMNS)
    )
    samples = usage.unpivot("is_test", list(MESSAGE_COUNT_COLUMNS), "metric", "value")
    results = welch_test(
        pad_with_null_rows(samples, metric=MESSAGE_COUNT_COLUMNS), ["metric"]
    )
    return results.select(
        "metric", *SAMPLE_SIZE_COLUMNS, *MEAN_COLUMNS, *WELCH_RESULT_COLUMNS
    )


def run_salted_aa_tests(
    users: DataFrame, salts: Sequence[str], alpha: float
) -> DataFrame:
    """Run one A/A test per salt, hashing users into two arms and applying Welch's test to ``ctr``."""
    user_ctrs = users.filter(F.isnotnull("ctr")).select(
        "user_id", F.col("ctr").alias("value")
    )
    salted_users = cross_join_values(
        repartition_across_cores(pad_with_null_rows(user_ctrs), "user_id"),
        salt=dict.fromkeys(salts),
    )
    samples = salted_users.withColumn(
        "is_test", salted_bucket(F.col("user_id"), F.col("salt"), 2) == 1
    )
    is_significant = F.coalesce(F.col("p_value") <= alpha, F.lit(False)).alias(
        "significant"
    )
    return welch_test(samples, ["salt"]).select(
        "salt", *SAMPLE_SIZE_COLUMNS, *WELCH_RESULT_COLUMNS, is_significant
    )


def compute_cuped_effect(
    feed: DataFrame,
    period: Period,
    pre_period: Period,
    test_group: int,
    control_group: int,
) -> DataFrame:
    """Run Welch's t-test on raw and CUPED-adjusted user CTR, with pre-period CTR as the covariate.

    The treatment cannot affect pre-period CTR, so the adjustment reduces variance without biasing
    the effect estimate (Deng et al. 2013). ``theta`` is the regression slope on pre-period CTR.
    """
    units = materialize(
        _with_pre_period_ctr(feed, period, pre_period, test_group, control_group)
    )
    slope = F.when(F.min("earlier") < F.max("earlier"), F.regr_slope("ctr", "earlier"))
    regression = units.agg(
        F.zeroifnull(slope).alias("slope"), F.avg("earlier").alias("mean_earlier")
    )
    adjustment = F.zeroifnull(
        F.col("slope") * (F.col("earlier") - F.col("mean_earlier"))
    )
    variant_exprs = {"raw": "ctr", "adjusted": F.col("ctr") - adjustment}
    samples = unpivot_columns(
        join_group_summary(units, regression),
        ["is_test", "slope"],
        "variant",
        **variant_exprs,
    )
    theta = F.zeroifnull(F.max(F.when(F.col("variant") == "adjusted", F.col("slope"))))
    results = welch_test(
        pad_with_null_rows(samples, variant=variant_exprs),
        ["variant"],
        theta.alias("theta"),
    )
    return results.select(
        "variant", *SAMPLE_SIZE_COLUMNS, "theta", *WELCH_RESULT_COLUMNS
    )


def _with_pre_period_ctr(
    feed: DataFrame,
    period: Period,
    pre_period: Period,
    test_group: int,
    control_group: int,
) -> DataFrame:
    """Return units with a non-null ``ctr`` and their pre-period CTR (``earlier``) in one shuffle."""

    def compute_ctr(date_range: Period, condition: Column) -> Column:
        is_included = (
            F.col("day").between(date_range.first, date_range.last) & condition
        )
        return F.try_divide(
            F.count_if(is_included & is_like()), F.count_if(is_included & is_view())
        )

    group = F.col("exp_group")
    return (
        drop_null_users(filter_experiment_periods(feed, pre_period, period))
        .groupBy("user_id")
        .agg(
            compute_ctr(pre_period, F.lit(True)).alias("earlier"),
            compute_ctr(period, group == test_group).alias("test"),
            compute_ctr(period, group == control_group).alias("control"),
        )
        .unpivot("earlier", ["test", "control"], "side", "ctr")
        .filter(F.isnotnull("ctr"))
        .select((F.col("side") == "test").alias("is_test"), "ctr", "earlier")
    )
