"""Bootstrap resampling and random sampling.

Each draw is derived from a hash of the seed and the draw's key, so reruns and task retries are
deterministic. Draws are generated and aggregated within one task and are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import (
    BROADCAST_BYTES,
    join_group_summary,
    materialize,
    get_parallelism,
    repartition_across_cores,
)
from tallywick.functions.actions import pooled_ctr
from tallywick.functions.hashing import poisson_weight
from tallywick.operators.ordering import with_running_totals
from tallywick.operators.shaping import unpivot_columns
from tallywick.operators.significance import (
    WELCH_RESULT_COLUMNS,
    moments,
    with_welch_test,
)
from tallywick.operators.summaries import automatic_bins, describe, histogram

# Each row holds two 8-byte fields: an index and a value.
MAX_BROADCAST_VALUES = BROADCAST_BYTES // 16


def bootstrap_replicates(
    units_df: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Compute Poisson-weighted likes, views and CTR per group and ``replicate``.

    Unlike sampling with replacement, the Poisson bootstrap weights each unit independently
    (Chamandy et al. 2012).
    """
    weight = F.col("weight")
    return (
        _with_poisson_weights(units_df, n_replicates, seed)
        .groupBy("replicate", "exp_group")
        .agg(
            F.sum(weight * F.col("likes")).alias("weighted_likes"),
            F.sum(weight * F.col("views")).alias("weighted_views"),
        )
        .withColumn("ctr", F.try_divide("weighted_likes", "weighted_views"))
    )


def weight_totals(units_df: DataFrame, n_replicates: int, seed: int) -> DataFrame:
    """Sum the weights that ``bootstrap_replicates`` assigns to each unit for the same seed."""
    weighted_df = _with_poisson_weights(units_df, n_replicates, seed)
    return weighted_df.groupBy("user_id", "exp_group").agg(
        F.sum("weight").alias("total_weight")
    )


def replicate_differences(
    units_df: DataFrame,
    resampled_df: DataFrame,
    test_group: int,
    control_group: int,
    n_replicates: int,
) -> DataFrame:
    """Compute test CTR minus control CTR per replicate, along with the observed difference.

    ``share_at_most_zero`` is near 0 or 1 when nearly all replicates agree on the direction.
    """
    is_test = F.col("exp_group") == test_group
    is_control = F.col("exp_group") == control_group
    replicate_ids_df = units_df.sparkSession.range(0, n_replicates, numPartitions=1)
    padding_df = replicate_ids_df.select(F.col("id").cast("int").alias("replicate"))
    differences_df = materialize(
        resampled_df.unionByName(padding_df, allowMissingColumns=True)
        .groupBy("replicate")
        .agg(
            F.max(F.when(is_test, F.col("ctr"))).alias("ctr_test"),
            F.max(F.when(is_control, F.col("ctr"))).alias("ctr_control"),
        )
        .withColumn("diff", F.col("ctr_test") - F.col("ctr_control"))
    )
    observed_df = units_df.agg(
        (pooled_ctr(is_test) - pooled_ctr(is_control)).alias("observed_diff")
    )
    non_positive_share = F.avg((F.col("diff") <= 0).cast("int")).alias(
        "share_at_most_zero"
    )
    return join_group_summary(
        join_group_summary(differences_df, observed_df),
        differences_df.agg(non_positive_share),
    )


def replicate_histograms(
    differences_df: DataFrame, weights_df: DataFrame, test_group: int
) -> DataFrame:
    """Build a histogram for each ``series`` from ``replicate_differences`` and ``weight_totals``."""
    rate_cols = {name: name for name in ("ctr_test", "ctr_control", "diff")}
    series_name = F.when(F.col("exp_group") == test_group, "weight_test").otherwise(
        "weight_control"
    )
    totals_df = weights_df.select(
        series_name.alias("series"), F.col("total_weight").alias("value")
    )
    values_df = materialize(
        unpivot_columns(differences_df, [], "series", **rate_cols).unionByName(
            totals_df
        )
    )
    return histogram(
        values_df, automatic_bins(describe(values_df, ["series"])), ["series"]
    )


def percentile_interval(differences_df: DataFrame, alpha: float) -> DataFrame:
    """Return the ``1 - alpha`` percentile interval of ``replicate_differences`` as a single row."""
    return differences_df.agg(
        F.count("diff").alias("n_replicates"),
        F.max("observed_diff").alias("observed_diff"),
        F.percentile("diff", alpha / 2).alias("lower"),
        F.percentile("diff", 1 - alpha / 2).alias("upper"),
    ).withColumn("significant", (F.col("lower") > 0) | (F.col("upper") < 0))


class IndexedPopulations:
    """The non-null values of the test and control groups, indexed for random sampling.

    ``samples_df`` must contain ``is_test``, ``value`` and a ``user_id`` that is unique per group.
    """

    def __init__(
        self, samples_df: DataFrame, broadcast_values: int = MAX_BROADCAST_VALUES
    ) -> None:
        non_null_df = samples_df.filter(F.isnotnull("value"))
        unit_weights_df = non_null_df.select(
            "is_test", "user_id", "value", F.lit(1).alias("units")
        )
        indexed_df = with_running_totals(
            unit_weights_df, ["is_test"], "user_id", ["units"]
        )
        self._numbered = materialize(
            indexed_df.select("is_test", "units_before", "value")
        )
        group_sizes = dict(self._numbered.groupBy("is_test").count().collect())
        self.n_test = group_sizes.get(True, 0)
        self.n_control = group_sizes.get(False, 0)
        self._broadcast_values = broadcast_values

    def draw(self, iterations: int, sample_size: int, seed: int) -> DataFrame:
        """Draw ``sample_size`` independent pairs of ``test`` and ``control`` values per ``iteration``.

        Sampling is uniform and with replacement. The result is empty if either group is empty. A
        group too large to broadcast uses a shuffle join, which uniform draws cannot skew.
        """
        spark = self._numbered.sparkSession
        effective_iterations = iterations if self.n_test and self.n_control else 0
        draws_df = spark.range(
            0, effective_iterations, numPartitions=get_parallelism(spark)
        ).select(
            F.col("id").alias("iteration"),
            F.xxhash64(F.lit(seed), "id").alias("iteration_hash"),
        )
        draws_df = draws_df.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(sample_size), F.lit(1)))
        )
        for group, is_test, n in (
            ("test", True, self.n_test),
            ("control", False, self.n_control),
        ):
            lookup_df = self._numbered.filter(F.col("is_test") == is_test)
            lookup_df = lookup_df.select(
                F.col("units_before").alias("place"), F.col("value").alias(group)
            )
            if n <= self._broadcast_values:
                lookup_df = F.broadcast(lookup_df)
            row_index = F.pmod(
                F.xxhash64("iteration_hash", "draw", F.lit(is_test)), F.lit(max(n, 1))
            )
            draws_df = (
                draws_df.withColumn("place", row_index)
                .join(lookup_df, "place", "left")
                .drop("place")
            )
        return draws_df.select("iteration", "test", "control")


def resampled_welch_tests(
    populations: IndexedPopulations, iterations: int, sample_size: int, seed: int
) -> DataFrame:
    """Run Welch's t-test on new samples from groups a (test) and b (control) in each iteration."""
    agg_exprs = [*moments(F.col("test"), "test"), *moments(F.col("control"), "control")]
    moments_df = (
        populations.draw(iterations, sample_size, seed)
        .groupBy("iteration")
        .agg(*agg_exprs)
    )
    return with_welch_test(moments_df).select(
        F.col("iteration").cast("int"),
        F.col("mean_test").alias("mean_a"),
        F.col("mean_control").alias("mean_b"),
        F.col("var_test").alias("var_a"),
        F.col("var_control").alias("var_b"),
        *WELCH_RESULT_COLUMNS,
    )


def estimate_superiority_probability(
    populations: IndexedPopulations, n_pairs: int, seed: int
) -> DataFrame:
    """Return a single row estimating P(test > control) from ``n_pairs`` random pairs."""
    return (
        populations.draw(n_pairs, 1, seed)
        .agg(
            F.lit(populations.n_test).cast("long").alias("n_test"),
            F.lit(populations.n_control).cast("long").alias("n_control"),
            F.count("*").alias("n_draws"),
            F.count_if(F.col("test") > F.col("control")).alias("n_wins"),
        )
        .withColumn("probability", F.try_divide("n_wins", "n_draws"))
    )


def _with_poisson_weights(
    units_df: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    return (
        repartition_across_cores(units_df, "user_id")
        .withColumn("unit_hash", F.xxhash64(F.lit(seed), "user_id", "exp_group"))
        .withColumn(
            "replicate",
            F.explode(F.sequence(F.lit(0), F.lit(n_replicates - 1), F.lit(1))),
        )
        .withColumn("weight", poisson_weight(F.xxhash64("unit_hash", "replicate")))
    )
