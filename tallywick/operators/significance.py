"""Two-sided significance tests between test and control groups, for many comparisons at once.

Input ``samples`` have a boolean ``is_test``, a numeric ``value``, and key columns that identify
the comparison. Null values are ignored, but their comparison still gets an output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.distributions import (
    kolmogorov_p_value,
    normal_p_value,
    student_p_value,
)
from tallywick.operators.ordering import with_running_totals

SAMPLE_SIZE_COLUMNS = ("n_test", "n_control")
MEAN_COLUMNS = ("mean_test", "mean_control")
WELCH_RESULT_COLUMNS = ("t", "df", "p_value")


def moments(value: Column, group: str) -> list[Column]:
    """Return ``n_<group>``, ``mean_<group>`` and ``var_<group>`` aggregates of non-null values."""
    return _alias_moments(value, group, F.count(value), F.avg(value), F.var_samp(value))


def welch_test(
    samples: DataFrame, by: Sequence[str] = (), *extras: Column
) -> DataFrame:
    """Run Welch's t-test per comparison, computing ``extras`` in the same aggregation."""
    test, control = _split_test_control(F.col("value"))
    agg_exprs = [*moments(test, "test"), *moments(control, "control"), *extras]
    return with_welch_test(samples.groupBy(*by).agg(*agg_exprs))


def welch_test_from_counts(
    samples: DataFrame, by: Sequence[str], count: str
) -> DataFrame:
    """Run Welch's t-test on pre-aggregated samples, using ``count`` as the frequency weight."""
    agg_exprs = []
    for group, value in zip(("test", "control"), _split_test_control(F.col("value"))):
        weight = F.when(value.isNotNull(), F.col(count))
        n = F.zeroifnull(F.sum(weight))
        total = F.sum(weight * value)
        mean = F.try_divide(total, n)
        variance = F.try_divide(
            F.abs(F.sum(weight * value * value) - total * mean), n - 1
        )
        agg_exprs += _alias_moments(value, group, n, mean, variance)
    return with_welch_test(samples.groupBy(*by).agg(*agg_exprs))


def with_welch_test(moments_df: DataFrame) -> DataFrame:
    """Add ``t`` (test minus control), ``df`` and ``p_value`` from both groups' ``moments``.

    All three are null if either group has fewer than two values or both groups are constant.
    """
    test_se_sq = F.try_divide("var_test", "n_test")
    control_se_sq = F.try_divide("var_control", "n_control")
    variance = test_se_sq + control_se_sq
    t = F.try_divide(F.col("mean_test") - F.col("mean_control"), F.sqrt(variance))
    test_term = F.try_divide(test_se_sq**2, F.col("n_test") - 1)
    control_term = F.try_divide(control_se_sq**2, F.col("n_control") - 1)
    dof = F.try_divide(variance**2, test_term + control_term)
    stats_df = moments_df.withColumns({"t": t, "df": dof})
    return stats_df.withColumn("p_value", student_p_value(F.col("t"), F.col("df")))


def mann_whitney_test(
    samples: DataFrame, by: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Run the Mann-Whitney U test per comparison, with tie and continuity corrections.

    ``superiority`` is the fraction of test-control pairs in which the test value is greater (a
    win), and ``u`` is the wins plus half the ties. Wins come from cumulative counts of control
    values, which avoids a cross join. ``z`` and ``p_value`` are null if either group has fewer
    than two values or all values are tied. ``count`` optionally names a frequency weight column.
    """
    counts_df = _value_counts(samples, by, count)
    test_count = _to_decimal(F.col("tests"))
    tie_size = test_count + F.col("controls")
    sums_df = (
        with_running_totals(counts_df, by, "value", ["controls"])
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("tests")).alias("n_test"),
            F.zeroifnull(F.sum("controls")).alias("n_control"),
            F.sum(test_count * F.col("controls_before")).cast("double").alias("wins"),
            F.sum(test_count * F.col("controls")).cast("double").alias("ties"),
            F.sum(tie_size * tie_size * tie_size).alias("tie_cubes"),
        )
    )

    n = _to_decimal(F.col("n_test") + F.col("n_control"))
    n_pairs = F.col("n_test").cast("double") * F.col("n_control")
    tie_corrected_term = (n * n * n - F.col("tie_cubes")).cast("double")
    variance = n_pairs / 12 * F.try_divide(tie_corrected_term, n * (n - 1))
    u = F.zeroifnull(F.col("wins") + F.col("ties") / 2)
    z = F.when(
        F.least(*SAMPLE_SIZE_COLUMNS) >= 2,
        F.try_divide(F.abs(u - n_pairs / 2) - 0.5, F.sqrt(variance)),
    )
    return sums_df.select(
        *by,
        *SAMPLE_SIZE_COLUMNS,
        F.try_divide("wins", n_pairs).alias("superiority"),
        u.alias("u"),
        z.alias("z"),
    ).withColumn("p_value", normal_p_value(F.col("z")))


def kolmogorov_smirnov_test(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test per comparison.

    ``gap_down`` is the maximum of the test group's empirical CDF minus the control group's, and
    ``gap_up`` is the reverse. The p-value is asymptotic, and conservative when there are ties.
    Both gaps, ``distance`` and ``p_value`` are null if either group is empty.
    """
    cumulative_df = with_running_totals(
        _value_counts(samples, by), by, "value", ["tests", "controls"]
    )
    test_cdf, control_cdf = (
        F.try_divide(F.col(f"{group}_before") + F.col(group), f"{group}_total")
        for group in ("tests", "controls")
    )
    gaps_df = cumulative_df.groupBy(*by).agg(
        F.zeroifnull(F.sum("tests")).alias("n_test"),
        F.zeroifnull(F.sum("controls")).alias("n_control"),
        F.max(test_cdf - control_cdf).alias("gap_down"),
        F.max(control_cdf - test_cdf).alias("gap_up"),
    )
    effective_n = F.expr("try_divide(double(n_test) * n_control, n_test + n_control)")
    distance_df = gaps_df.withColumn("distance", F.greatest("gap_down", "gap_up"))
    return distance_df.withColumn(
        "p_value", kolmogorov_p_value(F.col("distance") * F.sqrt(effective_n))
    )


def significant_share(
    results_df: DataFrame, by: Sequence[str], alpha: float
) -> DataFrame:
    """Return the count and ``share`` of non-null p-values that are at most ``alpha``."""
    return (
        results_df.groupBy(*by)
        .agg(
            F.count("p_value").alias("n_tested"),
            F.count_if(F.col("p_value") <= alpha).alias("n_significant"),
        )
        .withColumn("share", F.try_divide("n_significant", "n_tested"))
    )


def _value_counts(
    samples: DataFrame, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Count the occurrences of each ``value`` per group, as ``tests`` and ``controls``."""
    weight = F.lit(1) if count is None else F.col(count)
    test, control = _split_test_control(F.when(F.isnotnull("value"), weight))
    return samples.groupBy(*by, "value").agg(
        F.zeroifnull(F.sum(test)).alias("tests"),
        F.zeroifnull(F.sum(control)).alias("controls"),
    )


def _split_test_control(value: Column) -> tuple[Column, Column]:
    is_test = F.col("is_test")
    return F.when(is_test, value), F.when(~is_test, value)


def _alias_moments(
    value: Column, group: str, n: Column, mean: Column, variance: Column
) -> list[Column]:
    # Force zero variance for constant values: merging partial aggregates leaves enough
    # floating-point error to produce a huge t-statistic.
    variance = F.when((n > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(variance)
    return [
        n.alias(f"n_{group}"),
        mean.alias(f"mean_{group}"),
        variance.alias(f"var_{group}"),
    ]


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since its cube overflows 64 bits at about two million users."""
    return count.cast("decimal(38,0)")
