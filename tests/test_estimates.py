"""Test that approximate aggregations stay within their documented error bounds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywick.operators import audience, sketches, summaries
from tallywick.periods import Period
from tallywick.plans import estimates, estimates_sql, metrics
from tests.checking import assert_matches_sql


def make_users_df(spark, start_id, end_id):
    """Build a DataFrame with one row per user, spread over three days."""
    ts = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 3)) AS ts"
    return spark.range(start_id, end_id).selectExpr(
        "id AS user_id", ts, "'Aland' AS country"
    )


def test_small_audiences_are_counted_exactly(spark, awkward_dir):
    users = estimates.approx_active_users(spark, awkward_dir)
    assert_matches_sql(users, estimates_sql.EXACT_ACTIVE_USERS, awkward_dir)
    overlap = estimates.approx_audience_overlap(spark, awkward_dir)
    assert_matches_sql(overlap, estimates_sql.EXACT_AUDIENCE_OVERLAP, awkward_dir)


def test_weekly_counts_reuse_sketches_from_previous_runs(spark, awkward_dir, tmp_path):
    for date_range in "2023-12-01..2024-01-17", "2024-01-16..2024-02-28":
        users = estimates.approx_active_users(
            spark, awkward_dir, period=Period.parse(date_range), out_dir=str(tmp_path)
        )
    assert_matches_sql(users, estimates_sql.EXACT_ACTIVE_USERS, awkward_dir)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    daily_sketches = sketches.daily_user_sketches(
        make_users_df(spark, 0, 900_000), ["country"]
    )
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    rows = sorted(
        sketches.estimate_rolling_users(daily_sketches, ["country"], [1, 7]).collect()
    )
    assert [row.users_1d for row in rows] == pytest.approx([300_000] * 3, rel=0.03)
    assert [row.users_7d for row in rows] == pytest.approx(
        [300_000, 600_000, 900_000], rel=0.03
    )


@pytest.mark.parametrize(
    "senders", [(0, 90_000), (600_000, 900_000), (450_000, 750_000)]
)
def test_large_overlap_estimates_are_accurate_and_non_negative(spark, senders):
    logs = make_users_df(spark, 0, 600_000), make_users_df(spark, *senders)
    logs = [log.withColumn("action", F.lit("view")) for log in logs]
    approx_df = sketches.estimate_overlap(*logs)
    exact_df = audience.compute_service_overlap(*logs)
    for estimate, exact in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert estimate[1:] == pytest.approx(exact[1:], abs=0.02 * exact.total_dau)
        assert min(estimate[1:]) >= 0
        assert sum(estimate[1:4]) == estimate.total_dau


def test_quartiles_are_within_rank_error(spark, awkward_dir):
    units = metrics.user_ctr(spark, awkward_dir).dropna().toPandas()
    rows = estimates.approx_ctr_quartiles(spark, awkward_dir).collect()
    assert len(rows) == units.exp_group.nunique()
    for row in rows:
        rates = units.ctr[units.exp_group == row.exp_group]
        assert (row.n, row.min, row.max) == (len(rates), rates.min(), rates.max())
        for name, quantile in summaries.QUARTILES.items():
            assert (
                (rates < row[name]).sum()
                <= quantile * row.n
                <= (rates <= row[name]).sum()
            )


def test_quartiles_are_accurate_for_large_group(spark):
    values = spark.range(500_000).selectExpr(
        "0 AS key", "double(id * 7919 % 500000) AS value"
    )
    row = summaries.estimate_quartiles(values, ["key"], 1e-3).first()
    assert (row.q25, row.q50, row.q75) == pytest.approx(
        (125_000, 250_000, 375_000), abs=500
    )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    # Per 1,000 views, post -1 gets 333, post -2 gets 5 and post -3 gets 3; other posts appear once.
    post_id_expr = """CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 338 THEN -2
                   WHEN id % 1000 < 341 THEN -3 ELSE id END AS post_id"""
    ts = "TIMESTAMP_NTZ '2024-01-01' AS ts"
    feed = spark.range(10**6).selectExpr(post_id_expr, "'view' AS action", ts)
    heavy_hitters = sketches.estimate_heavy_hitter_posts(
        feed, min_share=0.005, tolerance=0.001
    ).collect()
    views = {row.post_id: row.n_views for row in heavy_hitters}
    assert views == pytest.approx({-1: 333_000, -2: 5000}, abs=500)
    assert {(row.day, row.day_views) for row in heavy_hitters} == {
        (date(2024, 1, 1), 10**6)
    }


def test_post_views_are_exact_at_low_cardinality(spark, awkward_dir):
    actual = estimates.approx_top_posts(spark, awkward_dir)
    assert_matches_sql(actual, estimates_sql.EXACT_POST_VIEWS, awkward_dir)
