"""Small test cases with hand-computed expected results, independent of the jobs' reference SQL."""

import math
from datetime import date
from hashlib import md5
from statistics import linear_regression, mean, variance

import numpy as np
import pytest

from tallywick.operators.experiments import compute_min_detectable_lifts
from tests.builders import activity, at, make_event, make_df, make_message, write_tables
from tests.checking import JOBS, assert_rows_equal

DAY = date(2024, 1, 29)
EXPERIMENT = (1, "test", date(2024, 1, 15), date(2024, 1, 21), 2, 1, "salt")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, feed=(), messages=(), **options):
        tables = dict(
            feed_actions=feed, message_actions=messages, experiments=[EXPERIMENT]
        )
        return JOBS[name](spark, write_tables(tmp_path / "in", **tables), **options)

    return run_job


def compute_t_statistic(test, control):
    standard_error = math.sqrt(
        variance(test) / len(test) + variance(control) / len(control)
    )
    return (mean(test) - mean(control)) / standard_error


def users(group, *counts, first_id=None, **fields):
    """Build feed rows for one user per (likes, views) pair."""
    user_counts = enumerate(counts, 100 * group if first_id is None else first_id)
    return [
        row
        for user_id, pair in user_counts
        for row in activity(user_id, group, *pair, **fields)
    ]


def make_daily_views(time, *daily_views, last_day=30, **fields):
    """Build the given number of views at ``time`` on consecutive days ending on ``last_day``."""
    day_counts = enumerate(daily_views, last_day + 1 - len(daily_views))
    return [
        make_event(f"2024-01-{day:02} {time}", **fields)
        for day, n in day_counts
        for _ in range(n)
    ]


def test_cube_counts_distinct_users_in_each_subtotal(run):
    feed = [
        make_event(os="All"),
        make_event(os=None, action="like"),
        make_event(user_id=None, os="unknown"),
    ]
    cube_df = run("feed_kpi_cube", feed)
    assert cube_df.count() == 4 * 1 + 4 * 2
    expected = [
        (DAY, "total", "All", "All", "All", 1, 2, 1, 0.5),
        (DAY, "os+country", "All", "All", "Aland", 1, 1, 0, 0.0),
        (DAY, "os+country", "unknown", "All", "Aland", 1, 1, 1, 1.0),
    ]
    assert_rows_equal(cube_df.filter("split_by IN ('total', 'os+country')"), expected)


def test_rolling_active_users_respects_window_boundaries(run):
    active_days = [("01", 1), ("07", 2), ("08", 2), ("28", 2), ("29", 2)]
    feed = [make_event(f"2024-01-{day}", user_id) for day, user_id in active_days]
    rolling_df = run(
        "rolling_active_users", feed, [make_message("2024-01-08", 3, receiver_id=4)]
    )
    actual_df = rolling_df.selectExpr(
        "service", "day(day)", "users_1d", "users_7d", "users_28d"
    )
    expected = {
        "feed": [
            (1, 1, 1, 1),
            (7, 1, 2, 2),
            (8, 1, 1, 2),
            (28, 1, 1, 2),
            (29, 1, 1, 1),
        ],
        "messenger": [
            (1, 0, 0, 0),
            (7, 0, 0, 0),
            (8, 1, 1, 1),
            (28, 0, 0, 1),
            (29, 0, 0, 1),
        ],
        "app": [(1, 1, 1, 1), (7, 1, 2, 2), (8, 2, 2, 3), (28, 1, 1, 3), (29, 1, 1, 2)],
    }
    assert_rows_equal(
        actual_df,
        [(service, *row) for service, rows in expected.items() for row in rows],
    )


def test_ranks_posts_within_each_country(run):
    feed = [
        make_event(post_id=9),
        make_event(post_id=9),
        make_event(post_id=4),
        make_event(user_id=None, post_id=4),
    ]
    feed += [
        make_event(post_id=5),
        make_event(post_id=5, country=None),
        make_event(post_id=9, action="like"),
    ]
    feed += [make_event(post_id=6, country=None, action="like")]
    expected = [
        ("Aland", 1, 4, 2, 0, 1),
        ("Aland", 2, 9, 2, 1, 1),
        ("unknown", 1, 5, 1, 0, 1),
    ]
    assert_rows_equal(
        run("top_posts_by_day_and_country", feed, size=2).drop("day"), expected
    )


def test_retention_groups_by_service_and_earliest_source(run):
    feed = [make_event("2024-01-02", source=None), make_event("2024-01-04", source="b")]
    feed += [
        make_event("2024-01-04", source="a"),
        make_event("2024-01-02", 2, source="a"),
    ]
    cohorts_df = run(
        "retention_cohorts",
        feed,
        [make_message("2024-01-01"), make_message("2024-01-01", 3)],
    )
    columns = (
        "service",
        "source",
        "day(cohort_day)",
        "days_since",
        "cohort_size",
        "retention",
    )
    expected = [
        *(
            ("feed", "a", 2, days_since, 2, retention)
            for days_since, retention in ((0, 1.0), (2, 0.5))
        ),
        *(("messenger", source, 1, 0, 1, 1.0) for source in ("a", "unknown")),
        *(("app", "a", 1, days_since, 1, 1.0) for days_since in (0, 1, 3)),
        ("app", "a", 2, 0, 1, 1.0),
        ("app", "unknown", 1, 0, 1, 1.0),
    ]
    assert_rows_equal(cohorts_df.selectExpr(*columns), expected)


def test_segment_alerts_use_per_segment_baseline(run):
    feed = make_daily_views("12:00", 1, 1, 1, 5, os="a") + make_daily_views(
        "12:14", 2, 4, 0, os=None
    )
    scored_df = run("segment_alerts", feed).filter(
        "variable = 'os' AND metric = 'n_views'"
    )
    expected = [
        ("a", 5, 4, 2.0, 2.0, "surge"),
        ("unknown", None, 2, 3.0, math.sqrt(2), "ok"),
    ]
    assert_rows_equal(scored_df.drop("variable", "metric"), expected)


def test_outage_is_excluded_from_its_baseline(run):
    baseline_views = [5] * 9 + [7] * 9 + [6]
    feed = [
        row
        for time, last_day_views in (("10:00", 0), ("11:00", 4), ("12:00", 5))
        for row in make_daily_views(time, *baseline_views, last_day_views, last_day=20)
    ]
    alerts_df = (
        run("outage_alerts", feed)
        .filter("metric = 'n_views' AND day(slot) = 20")
        .drop("metric")
    )
    empty_slot = at("2024-01-20 10:00")
    low_slot = at("2024-01-20 11:00")
    assert_rows_equal(
        alerts_df, [(empty_slot, 0, 6.0, 1.0, True), (low_slot, 4, 6.0, 1.0, False)]
    )


def test_threshold_sweep_counts_values_strictly_outside_each_band(run):
    # The last three values have z-scores of 0.71, exactly 1 and -0.78.
    sweep_df = run(
        "alert_threshold_sweep",
        make_daily_views("12:00", 1, 2, 3, 1),
        sigma_tenths=[7, 8, 10],
    )
    expected = [(7, 3, 2, 1, 1.0), (8, 3, 1, 0, 1 / 3), (10, 3, 0, 0, 0.0)]
    assert_rows_equal(sweep_df.filter("metric = 'n_views'").drop("metric"), expected)


def test_slot_without_alert_ends_incident(run):
    views_by_slot = {"12:00": 4, "12:15": 7, "12:30": 1, "12:45": 4}
    feed = [
        row
        for time, views in views_by_slot.items()
        for row in make_daily_views(time, 1, 1, views)
    ]
    expected = [
        (
            "n_views",
            "surge",
            at("2024-01-30 12:00"),
            at("2024-01-30 12:30"),
            2,
            11 / 5 - 1,
        ),
        (
            "n_views",
            "surge",
            at("2024-01-30 12:45"),
            at("2024-01-30 13:00"),
            1,
            4 / 2 - 1,
        ),
    ]
    assert_rows_equal(run("alert_incidents", feed), expected)


def test_slot_history_write_is_idempotent(run, tmp_path):
    for _ in range(2):
        history_df = run(
            "slot_metric_history",
            [make_event(), make_event()],
            out_dir=str(tmp_path / "out"),
        )
    assert_rows_equal(
        history_df.drop("slot"), [("n_users", 1), ("n_views", 2), ("n_likes", 0)]
    )


def test_daily_trend_uses_cumulative_control_ctr(run):
    feed = (
        users(1, (1, 4), (3, 4))
        + users(2, (2, 2), (3, 2))
        + users(1, (0, 8), ts="2024-01-21")
    )
    trend_df = run("experiment_daily_trend", feed).selectExpr(
        "day(day)", "n_test", "ctr_control", "t"
    )
    initial_t = compute_t_statistic([1, 2], [-1, 1])
    final_t = compute_t_statistic([1.5, 2.5], [-2, 2])
    interim_rows = [(day, 2, 0.5, initial_t) for day in range(16, 21)]
    assert_rows_equal(
        trend_df, [(15, 0, None, None), *interim_rows, (21, 2, 0.25, final_t)]
    )


def test_cuped_adjustment_removes_variance_explained_by_pre_period(run):
    feed = users(1, (1, 10), (4, 10)) + users(2, (3, 10), (7, 10), (5, 10))
    for first_id in 100, 200:
        feed += users(None, (1, 10), (3, 10), first_id=first_id, ts="2024-01-10")
    theta = linear_regression([0.1, 0.3, 0.1, 0.3], [0.1, 0.4, 0.3, 0.7]).slope
    shift = theta * 0.1
    adjusted_t = compute_t_statistic(
        [0.3 + shift, 0.7 - shift, 0.5], [0.1 + shift, 0.4 - shift]
    )
    expected = [
        ("raw", 0.0, compute_t_statistic([0.3, 0.7, 0.5], [0.1, 0.4])),
        ("adjusted", 1.75, adjusted_t),
    ]
    assert_rows_equal(
        run("pre_period_adjusted_test", feed).select("variant", "theta", "t"), expected
    )


def test_split_audit_excludes_users_in_both_groups(run):
    feed = users(2, *[(0, 1)] * 5) + users(1, (1, 0), first_id=200)
    assert_rows_equal(
        run("experiment_split_audit", feed),
        [(1, 5, 1, 1, 2.0, math.erfc(math.sqrt(2)))],
    )


def test_bimodal_shift_produces_cdf_gaps_in_both_directions(run, spark, tmp_path):
    feed = users(2, (0, 2), (2, 2)) + users(1, (1, 2), (2, 4), (1, 0))
    shift_df = run("experiment_distribution_shift", feed, out_dir=str(tmp_path / "out"))
    assert_rows_equal(shift_df, [(1, 2, 2, 0.5, 0.5, 0.5, 0.963945)], tolerance=1e-6)
    histogram_df = spark.read.parquet(str(tmp_path / "out" / "histograms.parquet"))
    expected = [(0, 1, 0), (1, 0, 0), (2, 0, 2), (3, 1, 0)]
    assert_rows_equal(histogram_df.select("bin", "n_test", "n_control"), expected)


def test_computes_ctr_per_user_and_segment(run):
    feed = users(2, (1, 2), (1, 4), os="a") + users(1, (0, 2), (1, 10), os="a")
    ttest_df = run("welch_ttest_by_segment", feed + users(2, (3, 3), os=None))
    overall_t = compute_t_statistic([0.8, 0.25], [0.0, 0.1])
    expected = [
        ("a", 2, 2, 0.375, compute_t_statistic([0.5, 0.25], [0.0, 0.1])),
        ("unknown", 1, 0, 1.0, None),
        *((segment, 2, 2, 0.525, overall_t) for segment in ("ads", "Aland")),
    ]
    assert_rows_equal(
        ttest_df.select("segment", "n_test", "n_control", "mean_test", "t"), expected
    )


def test_guardrail_counts_users_without_messages_as_zero(run):
    feed = users(2, (0, 1), (0, 1), (1, 0)) + users(1, (0, 1), (0, 1))
    sender_receiver_pairs = [(200, 100), (200, 100), (200, None), (100, 999)]
    messages = [make_message("2024-01-16", *pair) for pair in sender_receiver_pairs] + [
        make_message("2024-01-22", 201)
    ]
    expected = [
        ("messages_sent", 3, 2, 1.0, 0.5, compute_t_statistic([3, 0, 0], [1, 0])),
        ("messages_received", 3, 2, 0.0, 1.0, -1.0),
    ]
    assert_rows_equal(
        run("messenger_guardrail_test", feed, messages).drop("df", "p_value"), expected
    )


def test_salted_split_assigns_users_by_last_hash_bit(run):
    feed = users(
        None, *((user_id % 7, 10) for user_id in range(40)), first_id=0, ts="2024-01-10"
    )
    expected = []
    for salt in "aa_1", "aa_2", "aa_3":
        group_ctrs = [], []
        for user_id in range(40):
            group_ctrs[md5(f"{user_id}-{salt}".encode()).digest()[-1] % 2].append(
                user_id % 7 / 10
            )
        expected.append(
            (
                salt,
                len(group_ctrs[1]),
                compute_t_statistic(group_ctrs[1], group_ctrs[0]),
            )
        )
    splits_df = run("salted_split_aa_check", feed, salts=3)
    assert_rows_equal(splits_df.select("salt", "n_test", "t"), expected)


def test_min_detectable_lift_achieves_80_percent_power(spark):
    rng = np.random.default_rng(0)
    group_size = 4000
    n_trials = 600
    views = rng.integers(5, 100, (2, n_trials, group_size))
    rates = rng.beta(20, 80, views.shape)

    def simulate_metrics(lift):
        likes = rng.binomial(views, rates * np.array([1, 1 + lift])[:, None, None])
        control_ctr = likes[0].sum(axis=1, keepdims=True) / views[0].sum(
            axis=1, keepdims=True
        )
        return {
            "likes": likes,
            "raw": likes / views,
            "linearized": likes - control_ctr * views,
        }

    first_trial = [
        values[:, 0].ravel().tolist() for values in simulate_metrics(0).values()
    ]
    rows = list(zip([False] * group_size + [True] * group_size, *first_trial))
    units_df = make_df(
        spark, "is_test boolean, likes bigint, raw double, linearized double", rows
    )
    samples_df = units_df.unpivot("is_test", ["raw", "linearized"], "variant", "value")
    lifts = (
        compute_min_detectable_lifts(units_df, samples_df, alpha=0.05, power=0.8)
        .dropna()
        .collect()
    )
    assert len(lifts) == 2
    for row in lifts:
        control, test = simulate_metrics(row.detectable_lift)[row.variant]
        t = (test.mean(1) - control.mean(1)) / np.sqrt(
            (test.var(1) + control.var(1)) / group_size
        )
        assert (t > 1.96).mean() == pytest.approx(0.8, abs=0.06)


def test_delivery_audit_distinguishes_duplicate_late_and_early_rows(run):
    arrival_times = ["10:00", "10:15", "10:15:00.9", "09:59"]
    feed = [
        make_event(os=None, loaded_at=f"2024-01-29 {time}") for time in arrival_times
    ] + [make_event(os="")]
    expected = [("feed", DAY, 5, 3, 1, 1, 900), ("messenger", None, 2, 1, 0, 0, None)]
    assert_rows_equal(
        run("log_delivery_audit", feed, [make_message(None)] * 2), expected
    )


def test_all_users_slices_include_single_service_users(run):
    slices_df = run(
        "dimension_slices_all_users",
        [make_event(), make_event(user_id=5, age=24)],
        [make_message()],
    )
    expected = [("25-35", 1, 0, 1, 0), ("25-", 1, 0, 0, 0), ("unknown", 0, 0, 0, 1)]
    assert_rows_equal(
        slices_df.filter("variable = 'age'").drop("date", "variable"), expected
    )
