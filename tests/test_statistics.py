"""Check significance tests, summaries and histograms against worked examples, NumPy and brute force."""

from itertools import product

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywick.operators import significance, summaries
from tallywick.operators.comparisons import assign_arms
from tallywick.operators.ordering import with_running_totals
from tallywick.plans import experiments, metrics, metrics_sql
from tests.builders import activity, make_df, write_tables
from tests.checking import assert_matches_sql, assert_rows_equal

# (likes, views) for ten users: five in the control group and five in the test group.
CONTROL_COUNTS = [(0, 5), (1, 10), (2, 10), (4, 20), (3, 10)]
TEST_COUNTS = [(1, 10), (3, 10), (8, 20), (5, 10), (4, 4)]

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
tied_values = st.lists(st.integers(-4, 9).map(lambda n: n / 7), min_size=2, max_size=40)


@pytest.fixture(scope="module")
def ten_users(tmp_path_factory):
    counts = enumerate(CONTROL_COUNTS + TEST_COUNTS)
    feed = [
        row
        for user_id, likes_and_views in counts
        for row in activity(user_id, 1 + user_id // 5, *likes_and_views)
    ]
    return write_tables(tmp_path_factory.mktemp("ten"), feed_actions=feed)


def make_samples_df(spark, comparisons):
    rows = [
        (comparison_id, is_test, value)
        for comparison_id, arms in enumerate(comparisons)
        for is_test, values in zip((True, False), arms)
        for value in values
    ]
    return make_df(spark, "number int, is_test boolean, value double", rows)


def test_ab_analysis_matches_worked_example(spark, ten_users, tmp_path):
    result = experiments.ab_test_analysis(spark, ten_users, out_dir=str(tmp_path))
    stats = {
        (row.variant, row.method): (row.statistic, row.p_value)
        for row in result.collect()
    }
    assert stats["raw", "welch"] == pytest.approx((1.889822, 0.118469), abs=1e-6)
    assert stats["smoothed", "welch"] == pytest.approx((2.864468, 0.033956), abs=1e-6)
    assert stats["raw", "mann_whitney"] == pytest.approx((21, 0.091690), abs=1e-6)

    outputs = {
        path.stem: spark.read.parquet(str(path)) for path in tmp_path.glob("*.parquet")
    }
    assert outputs["random_pairs"].first().n_draws == 100_000
    assert outputs["random_pairs"].first().probability == pytest.approx(
        20 / 25, abs=0.008
    )
    assert (
        outputs["bootstrap"].count()
        == 2 * outputs["bootstrap_differences"].count()
        == 10_000
    )
    observed_diff = outputs["bootstrap_differences"].first().observed_diff
    assert observed_diff == pytest.approx(21 / 54 - 10 / 55)
    expected_sizes = [(*key, 5) for key in product(["raw", "smoothed"], [1, 2])]
    assert_rows_equal(
        outputs["ctr_summary"].select("variant", "exp_group", "n"), expected_sizes
    )
    assert_rows_equal(
        outputs["ctr_histograms"].groupBy("variant", "exp_group").sum("n"),
        expected_sizes,
    )
    groups_per_bin = (
        outputs["ctr_histograms"].groupBy("variant", "bin", "lo", "hi").count()
    )
    assert_rows_equal(groups_per_bin.select("count").distinct(), [(2,)])
    assert outputs["bootstrap_histograms"].select("series").distinct().count() == 5


def test_linearization_matches_worked_example(spark, ten_users, tmp_path):
    pairs = [(2, 1), (1, 2)]
    results = experiments.linearization_analysis(
        spark, ten_users, pairs=pairs, out_dir=str(tmp_path)
    )
    row = results.filter("test_group = 2 AND variant = 'linearized'").first()
    assert (row.t, row.df, row.p_value) == pytest.approx(
        (2.236733, 5.398861, 0.071578), abs=1e-6
    )
    histograms = spark.read.parquet(str(tmp_path / "histograms.parquet"))
    assert_rows_equal(
        histograms.groupBy("test_group").count(), [(2, 4 * 70), (1, 4 * 100)]
    )


def test_cohort_analysis_writes_counts_and_histogram(spark, awkward_dir, tmp_path):
    metrics.ctr_cohort_analysis(spark, awkward_dir, out_dir=str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "cohort_counts.parquet"))
    assert_matches_sql(counts, metrics_sql.COHORT_CROSSTAB, awkward_dir)
    histogram_total = (
        spark.read.parquet(str(tmp_path / "ctr_histogram.parquet"))
        .agg(F.sum("n"))
        .first()[0]
    )
    assert (
        histogram_total
        == metrics.user_ctr_profile(spark, awkward_dir).filter("views > 0").count()
    )


def test_assign_arms_rejects_same_test_and_control_group(spark):
    with pytest.raises(ValueError, match="itself"):
        assign_arms(spark.range(1), 2, 2)


@few_examples
@given(st.lists(st.tuples(tied_values, tied_values), min_size=5, max_size=10))
def test_mann_whitney_matches_brute_force(spark, many_partitions, comparisons):
    expected = []
    for comparison_id, arms in enumerate(comparisons):
        signs = [np.sign(a - b) for a, b in product(*arms)]
        wins = signs.count(1)
        expected.append((comparison_id, wins / len(signs), wins + signs.count(0) / 2))
    results = significance.mann_whitney_test(
        make_samples_df(spark, comparisons), ["number"]
    )
    assert_rows_equal(results.select("number", "superiority", "u"), expected)


@few_examples
@given(st.lists(tied_values, min_size=5, max_size=10))
def test_summary_statistics_match_numpy(spark, many_partitions, groups):
    expected = []
    for group_id, values in enumerate(groups):
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (group_id, len(values), np.mean(values), np.std(values, ddof=1), *quantiles)
        )
    samples = make_samples_df(spark, [(values, [None]) for values in groups])
    assert_rows_equal(summaries.describe(samples, ["number"]), expected)


@few_examples
@given(tied_values, tied_values)
def test_welch_t_is_antisymmetric_and_matches_preaggregated_counts(
    spark, test, control
):
    samples = make_samples_df(spark, [(test, control), (control, test)])
    result_cols = "number", "t", "df", "p_value"
    original, swapped = sorted(
        significance.welch_test(samples, ["number"]).select(*result_cols).collect()
    )
    assert_rows_equal(
        [swapped[1:]], [(original.t and -original.t, original.df, original.p_value)]
    )
    value_counts = samples.groupBy(*samples.columns).count()
    from_counts = significance.welch_test_from_counts(value_counts, ["number"], "count")
    assert_rows_equal(from_counts.select(*result_cols), [original, swapped])


@pytest.mark.parametrize(
    "run", [significance.welch_test, significance.mann_whitney_test]
)
def test_degenerate_samples_return_null_p_value(spark, many_partitions, run):
    comparisons = [
        ([0.1], [0.2, 0.3]),
        ([None], [0.2, 0.3]),
        ([0.1] * 77, [0.1] * 31),
        ([None], []),
    ]
    results = run(make_samples_df(spark, comparisons).repartition(7), ["number"])
    expected = [(1, 2, None), (0, 2, None), (77, 31, None), (0, 0, None)]
    assert_rows_equal(results.select("n_test", "n_control", "p_value"), expected)


def test_mann_whitney_handles_millions_of_ties(spark):
    samples = spark.range(6_000_000).selectExpr(
        "id % 2 = 0 AS is_test", "double(id = 0) AS value"
    )
    row = significance.mann_whitney_test(samples).first()
    assert row.u == 3e6 * 3e6 / 2 + 3e6 / 2
    assert row.z == pytest.approx(1 - 0.5 / 1.5e6, rel=1e-12)


def test_running_totals_spread_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 8000, 0, id) AS key", "id", "1L AS one"
    )
    totals_df = with_running_totals(skewed_df, ["key"], "id", ["one"]).filter("key = 0")
    rows = totals_df.select(
        "id", "one_before", "one_total", F.spark_partition_id()
    ).collect()
    assert all(row[1:3] == (row.id, 8000) for row in rows)
    assert len({row[3] for row in rows}) > 2


@pytest.mark.parametrize("shape", ["normal", "heavy tail", "mostly zero"])
def test_auto_binned_histograms_match_numpy(spark, shape):
    rng = np.random.default_rng(3)
    values = {
        "normal": rng.normal(size=2000),
        "heavy tail": rng.standard_cauchy(1000),
        "mostly zero": rng.random(500) * (rng.random(500) < 0.1),
    }[shape]
    df = make_df(spark, "value double", [(value,) for value in values])
    actual = summaries.histogram(df, summaries.automatic_bins(summaries.describe(df)))
    counts, edges = (array.tolist() for array in np.histogram(values, "auto"))
    assert_rows_equal(actual, zip(range(len(counts)), edges, edges[1:], counts))


def test_histogram_uses_single_bin_for_constant_values_and_ignores_nulls(spark):
    df = make_samples_df(spark, [([0.5, 0.5], []), ([None], [])])
    actual = summaries.histogram(
        df, summaries.fixed_bins(df, ["number"], F.lit(70)), ["number"]
    )
    assert_rows_equal(actual, [(0, 0, 0.5, 0.5, 2)])
