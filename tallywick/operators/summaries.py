"""Per-group summary statistics of a ``value`` column: moments, quartiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary, materialize
from tallywick.functions.actions import pooled_ctr
from tallywick.operators.ordering import with_running_totals
from tallywick.operators.shaping import cross_join_values

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max`` per group.

    Nulls are ignored. Quartiles are linearly interpolated from cumulative counts of the distinct
    values, because Spark's built-in ``percentile`` would collect a group's values in one task.
    """
    value, count = F.col("value"), F.col("count")
    counts_df = df.groupBy(*by, "value").agg(F.count("value").alias("count"))
    cumulative_df = with_running_totals(
        counts_df.withColumn("sum", value * count), by, "value", ["count", "sum"]
    )

    mean = F.try_divide("sum_total", "count_total")
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(count * (value - mean) ** 2)
    )
    variance = F.try_divide(sum_of_squares, F.sum(count) - 1)
    return cumulative_df.groupBy(*by).agg(
        F.zeroifnull(F.sum(count)).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min(value).alias("min"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max"),
    )


def describe_ctr(units_df: DataFrame, stats_df: DataFrame | None = None) -> DataFrame:
    """Compute CTR statistics per group, with pooled CTR and counts of units at exactly 0 and 1.

    Pass ``stats_df`` to reuse an existing ``describe`` result for CTR by group.
    """
    if stats_df is None:
        stats_df = describe(units_df.withColumnRenamed("ctr", "value"), ["exp_group"])
    extra_stats_df = units_df.groupBy("exp_group").agg(
        F.count("*").alias("n_units"),
        F.count_if(F.col("ctr") == 0).alias("n_zero"),
        F.count_if(F.col("ctr") == 1).alias("n_one"),
        pooled_ctr().alias("global_ctr"),
    )
    stat_cols = ["n_units", *stats_df.columns[1:], "n_zero", "n_one", "global_ctr"]
    return stats_df.join(extra_stats_df, "exp_group").select("exp_group", *stat_cols)


def estimate_quartiles(
    df: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute exact ``n``, ``min`` and ``max``, and quartiles within ``rank_error * n`` ranks."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        df.filter(F.isnotnull("value"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max"),
        )
    )


def fixed_bins(df: DataFrame, by: Sequence[str], n_bins: Column) -> DataFrame:
    """Build a ``histogram`` bin spec with ``n_bins`` bins from each group's minimum to maximum."""
    bounds_df = df.groupBy(*by).agg(
        F.min("value").alias("min"), F.max("value").alias("max")
    )
    return bounds_df.withColumn("bins", n_bins)


def automatic_bins(stats_df: DataFrame) -> DataFrame:
    """Build a ``histogram`` bin spec, choosing the bin count from the output of ``describe``.

    Uses the Freedman-Diaconis rule, capped at ``2 * sqrt(n)`` so that an extreme outlier cannot
    produce millions of bins, with Sturges' rule as the lower bound.
    """
    n = F.col("n")
    freedman_diaconis = F.try_divide(
        F.expr("max - min") * F.cbrt(n), F.expr("2 * (q75 - q25)")
    )
    # The bit length of n - 1 equals ceil(log2(n)) and avoids rounding errors at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    n_bins = F.greatest(F.ceil(F.least(freedman_diaconis, 2 * F.sqrt(n))), sturges)
    return stats_df.withColumn("bins", n_bins)


def histogram(
    df: DataFrame,
    bin_spec_df: DataFrame,
    by: Sequence[str] = (),
    series: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count values per group in the equal-width bins of ``bin_spec_df``, including empty bins.

    The last bin includes the maximum, and constant values get a single bin. The count column is
    ``n``; pass ``series`` (column name to condition) for several counts on the same bins instead.
    """
    low = F.col("min")
    high = F.col("max")
    n_bins = F.col("bins")
    index = F.col("bin")
    effective_bins = F.when(low < high, n_bins).otherwise(1).cast("int").alias("bins")
    bin_spec_df = materialize(
        bin_spec_df.filter(low.isNotNull()).select(*by, low, high, effective_bins)
    )

    raw_index = F.zeroifnull(
        F.floor(F.try_divide(n_bins * (F.col("value") - low), high - low))
    )
    binned_df = join_group_summary(
        df.filter(F.isnotnull("value")), bin_spec_df, by, is_stored=True
    )
    binned_df = binned_df.withColumn("bin", F.least(raw_index, n_bins - 1).cast("int"))
    all_bins_df = bin_spec_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), n_bins - 1))
    )

    count_exprs = [
        F.count(F.when(condition, F.col("value"))).alias(name)
        for name, condition in (series or {"n": F.lit(True)}).items()
    ]
    lower_edge = low + index * (high - low) / n_bins
    upper_edge = F.when(
        index + 1 < n_bins, low + (index + 1) * (high - low) / n_bins
    ).otherwise(high)
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*by, "bin")
        .agg(F.max(lower_edge).alias("lo"), F.max(upper_edge).alias("hi"), *count_exprs)
    )


def compare_distributions(
    samples: DataFrame, groups: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return summary statistics and a histogram per ``variant`` and ``exp_group``.

    Groups within a variant share bin edges, so their counts can be compared bin by bin.
    """
    by = ["variant", "exp_group"]
    group = F.when(F.col("pooled"), 0).otherwise(F.col("exp_group"))
    expanded_df = cross_join_values(samples, pooled=(False, True)).withColumn(
        "exp_group", group
    )
    stats_df = materialize(describe(expanded_df, ["pooled", *by]))
    bin_spec_df = cross_join_values(
        automatic_bins(stats_df.filter("pooled")), exp_group=groups
    )
    return stats_df.filter("NOT pooled").drop("pooled"), histogram(
        samples, bin_spec_df, by
    )


def _quantile(probability: float) -> Column:
    """Aggregate cumulative counts to the value at zero-based rank ``probability * (n - 1)``."""
    position = probability * (F.col("count_total") - 1)
    lower, upper = (
        F.max(F.when(F.col("count_before") <= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
