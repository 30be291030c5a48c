"""Test alert rule edge cases and the outputs of an alert run."""

from datetime import timedelta
from fractions import Fraction
from itertools import product
from statistics import mean, variance

import pytest

from tallywick.functions.bands import Bands
from tallywick.operators.alerts import compute_clipped_baselines, score_slot
from tallywick.plans import alerts, alerts_sql
from tests.builders import at, make_event, make_df, write_tables
from tests.checking import assert_matches_sql, assert_rows_equal

NOON = at("2024-01-30 12:00")


def make_history_df(spark, series):
    """Build a daily history with one metric per series, where the last value is today's."""
    rows = [
        (NOON - timedelta(days=days_ago), name, value)
        for name, values in series.items()
        for days_ago, value in enumerate(reversed(values))
    ]
    return make_df(spark, "slot timestamp_ntz, metric string, value bigint", rows)


def reference_alert_level(values):
    values = list(map(Fraction, values))
    deviation = values[-1] - mean(values)
    if deviation**2 > variance(values):
        return "surge" if deviation > 0 else "drop"
    return "minor" if deviation**2 > variance(values) / 25 else "ok"


def test_assigns_each_alert_level(spark):
    current_values = {"surge": 130, "drop": 70, "minor": 105, "ok": 100}
    history = make_history_df(
        spark,
        {level: [90, 100, 110, 100, value] for level, value in current_values.items()},
    )
    expected = [
        ("surge", "surge", 106.0, 15.165751, 0.2264151, True, True),
        ("drop", "drop", 94.0, 15.165751, -0.2553191, True, True),
        ("minor", "minor", 101.0, 7.416198, 0.03960396, True, False),
        ("ok", "ok", 100.0, 7.071068, 0.0, False, False),
    ]
    columns = "metric", "level", "mean", "std", "diff", "is_alarm", "is_chart"
    assert_rows_equal(
        score_slot(history, NOON, Bands()).select(*columns), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("offset", [0, 10**13])
def test_levels_are_exact_at_band_boundaries(spark, offset):
    series = [values for size in (3, 4, 5) for values in product(range(5), repeat=size)]
    history = make_history_df(
        spark, {str(values): [offset + v for v in values] for values in series}
    )
    expected = [(str(values), reference_alert_level(values)) for values in series]
    assert_rows_equal(
        score_slot(history, NOON, Bands()).select("metric", "level"), expected
    )


def test_no_alert_without_value_or_variance(spark):
    history = make_history_df(
        spark, {"silent": [5, 9, None], "new": [5], "zeros": [0, 0]}
    )
    expected = [("silent", None, "ok"), ("new", 0.0, "ok"), ("zeros", None, "ok")]
    assert_rows_equal(
        score_slot(history, NOON, Bands()).select("metric", "diff", "level"), expected
    )


def test_scored_value_can_be_excluded_from_baseline(spark):
    history = make_history_df(spark, {"views": [9, 10, 11, 14]})
    bands = Bands(0, 3)
    assert score_slot(history, NOON, bands).first().level == "minor"
    assert (
        score_slot(history, NOON, bands, include_scored=False).first().level == "surge"
    )


def test_rejects_minor_band_above_major():
    with pytest.raises(ValueError, match="minor <= major"):
        Bands(minor=2, major=1)


def test_sigma_clipping_removes_masked_outlier_in_second_pass(spark):
    history = make_history_df(spark, {"views": [9, 11] * 9 + [60, 10_000]})
    (row,) = compute_clipped_baselines(history, sigmas=3).collect()
    assert (row.n_days, row.n_kept, row.rounds, row.mean) == (20, 18, 2, 10.0)


def test_alert_run_writes_messages_and_chart_series(spark, sample_dir, tmp_path):
    alerts.anomaly_alert_run(spark, sample_dir, out_dir=str(tmp_path))
    outputs = {
        "messages": alerts_sql.ALERT_MESSAGES,
        "charts": alerts_sql.ALERT_CHART_SERIES,
    }
    for name, sql in outputs.items():
        output_df = spark.read.parquet(str(tmp_path / f"alert_{name}.parquet"))
        assert output_df.count() > 0
        assert_matches_sql(output_df, sql, sample_dir)


def test_scores_last_slot_of_previous_day_just_after_midnight(spark, tmp_path):
    feed = [make_event(f"2024-01-{day:02} 23:50") for day in range(1, 31)]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    metrics_df = alerts.same_slot_metrics(spark, data_dir, now=at("2024-01-30 00:05"))
    expected = [("23:45", days_ago, days_ago) for days_ago in range(1, 20)]
    assert_rows_equal(metrics_df.select("hm", "days_ago", "position"), expected)


@pytest.mark.parametrize(
    ("fill_missing", "verdict"), [(False, (None, "ok")), (True, (0, "drop"))]
)
def test_missing_slot_alerts_only_when_zero_filled(
    spark, tmp_path, fill_missing, verdict
):
    feed = [make_event(f"2024-01-{day} 12:00") for day in range(11, 30)]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    scored_df = alerts.anomaly_alert_run(spark, data_dir, fill_missing=fill_missing)
    assert_rows_equal(
        scored_df.filter("metric = 'n_views'").select("value", "level"), [verdict]
    )


def test_audit_detects_false_drop_caused_by_late_data(spark, tmp_path):
    feed = [make_event(f"2024-01-{day} 12:00") for day in (28, 28, 29, 29, 30)]
    feed.append(make_event("2024-01-30 12:00", loaded_at="2024-01-30 12:20:00.000001"))
    audit_df = alerts.late_data_alert_audit(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    assert_rows_equal(audit_df, [(NOON, "n_views", 1, 2, "drop", "ok")])
