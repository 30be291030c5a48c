"""Tests that evaluate model predictions on held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywick.operators.models import evaluate_uplift, predict_cohort, predict_uplift
from tallywick.plans import alerts_sql, metrics, models
from tests.builders import activity, make_event, make_df, write_tables
from tests.checking import assert_rows_equal, assert_scalable, run_sql

PROFILES_SCHEMA = (
    "user_id bigint, country string, os string, source string, age int, gender int"
)
HISTORIES_SCHEMA = (
    f"{PROFILES_SCHEMA}, likes bigint, views bigint, is_test boolean, ctr double"
)


def test_cohort_model_is_no_worse_than_age_band_baseline(spark, large_sample_dir):
    scored = models.high_ctr_cohort_model(spark, large_sample_dir).toPandas()
    age_band = pd.cut(scored.age.fillna(99), [-np.inf, 24, 34, np.inf], labels=False)
    by_band = scored.label.groupby(age_band)
    by_band_fold = scored.label.groupby([age_band, scored.fold])
    n_positive, n_train = (
        by_band.transform(agg) - by_band_fold.transform(agg) for agg in ("sum", "count")
    )
    brier_score = ((scored.probability - scored.label) ** 2).mean()
    assert len(scored) >= 1000
    assert brier_score <= ((n_positive / n_train - scored.label) ** 2).mean() + 0.002
    assert brier_score < scored.label.var()


def test_cohort_model_learns_predictive_feature(spark):
    rows = [
        (user_id, "Aland", f"os{user_id % 2}", None, 30, 0, user_id % 2)
        for user_id in range(-2000, 2000)
    ]
    scored = predict_cohort(
        make_df(spark, f"{PROFILES_SCHEMA}, ctr double", rows), 0.2, folds=3
    )
    assert (
        scored.agg(F.max(F.abs(F.col("probability") - F.col("label")))).first()[0]
        < 0.35
    )
    assert_rows_equal(scored.select("fold").distinct(), [(0,), (1,), (2,)])


def test_cohort_model_does_not_leak_held_out_labels(spark, awkward_dir):
    profiles = metrics.user_ctr_profile(spark, awkward_dir)
    perturbed = profiles.withColumn("ctr", F.expr("if(user_id % 2 = 0, 1 - ctr, ctr)"))
    original_scores, perturbed_scores = (
        predict_cohort(df, 0.2, 2).drop("label") for df in (profiles, perturbed)
    )
    assert (
        original_scores.where("probability BETWEEN 0 AND 1").count() == profiles.count()
    )
    assert_rows_equal(
        original_scores.where("fold = 0"), perturbed_scores.where("fold = 0").collect()
    )


@pytest.mark.parametrize(
    ("rates", "expected"),
    [({}, []), ({0: 0.9, 2: None}, [0.5, 0.5]), ({0: 0.9, 1: None}, [0.0, 1.0])],
)
def test_cohort_model_handles_minimal_training_data(spark, rates, expected):
    rows = [(user_id, *[None] * 5, ctr) for user_id, ctr in rates.items()]
    scored = predict_cohort(
        make_df(spark, f"{PROFILES_SCHEMA}, ctr double", rows), 0.2, folds=2
    )
    assert [row.probability for row in scored.orderBy("user_id").collect()] == expected


def test_uplift_model_recovers_simulated_effect(spark):
    rng, n_users = np.random.default_rng(1), 12_000
    age = rng.integers(16, 60, n_users)
    is_north_os = rng.random(n_users) < 0.5
    baseline_ctr = rng.uniform(0.15, 0.3, n_users)
    is_test = rng.random(n_users) < 0.3
    effect = np.where(age < 25, 0.08, -0.04) + np.where(is_north_os, 0.02, -0.02)
    columns = [
        range(n_users),
        ["Aland"] * n_users,
        np.where(is_north_os, "north", "south").tolist(),
        [None] * n_users,
        age.tolist(),
        [0] * n_users,
        rng.binomial(100, baseline_ctr).tolist(),
        [100] * n_users,
        is_test.tolist(),
        (rng.binomial(100, baseline_ctr + is_test * effect) / 100).tolist(),
    ]
    scored = predict_uplift(
        make_df(spark, HISTORIES_SCHEMA, list(zip(*columns))), strength=5, folds=3
    )

    assert (
        np.abs(scored.toPandas().sort_values("user_id").uplift - effect).mean() < 0.006
    )
    not_recommended, recommended = sorted(evaluate_uplift(scored).collect())
    assert recommended.observed_uplift == pytest.approx(0.08, abs=0.01)
    assert not_recommended.observed_uplift == pytest.approx(-0.04, abs=0.01)


def test_uplift_model_attributes_no_effect_to_unrelated_features(spark):
    levels = ["Veldoria", "Aland"], ["ads", "organic"], [0, 1], [10, 30], [True, False]
    rows = []
    for user_id, (country, source, gender, likes, is_test) in enumerate(
        [*product(*levels)] * 300
    ):
        ctr = likes / 100 + is_test * (0.1 * (gender == 0) + 0.05 * (source == "ads"))
        rows.append(
            (user_id, country, "north", source, 30, gender, likes, 100, is_test, ctr)
        )
    scored = predict_uplift(
        make_df(spark, HISTORIES_SCHEMA, rows), strength=0, folds=3
    ).toPandas()
    features = "gender", "source", "country", "earlier_ctr"
    contrasts = [np.ptp(scored.groupby(feature).uplift.mean()) for feature in features]
    assert contrasts[:2] == pytest.approx([0.1, 0.05], rel=0.25)
    assert contrasts[2:] == pytest.approx([0, 0], abs=1e-5)


def test_uplift_model_does_not_leak_held_out_outcomes(spark):
    rows = [
        (
            user_id,
            "Aland",
            f"os{user_id % 3}",
            None,
            30,
            0,
            2,
            10,
            user_id % 5 < 2,
            user_id % 7 / 10,
        )
        for user_id in range(200)
    ]
    histories = make_df(spark, HISTORIES_SCHEMA, rows)
    perturbed = histories.withColumn("ctr", F.expr("if(user_id % 2 = 0, ctr + 5, ctr)"))
    original_scores, perturbed_scores = (
        predict_uplift(df, 5, 2).drop("ctr") for df in (histories, perturbed)
    )
    assert_rows_equal(
        original_scores.where("fold = 0"), perturbed_scores.where("fold = 0").collect()
    )


def test_uplift_recommendations_pass_holdout_check(spark, large_sample_dir):
    not_recommended, recommended = sorted(
        models.uplift_holdout_check(spark, large_sample_dir).collect()
    )
    assert not_recommended.observed_uplift < 0 < recommended.observed_uplift


def test_uplift_model_scores_all_users_from_pre_period_features(spark, tmp_path):
    feed = [
        *activity(1, 2, 1, 3, ts="2024-01-10", os="old"),
        *activity(1, 2, 5, 10, os="new"),
        *activity(2, 1, 0, 4, os=None),
        *activity(3, 1, 1, 1),
        *activity(3, 2, 1, 1),
        *activity(4, None, 0, 2, ts="2024-01-10"),
        *activity(None, 2, 1, 1),
    ]
    scored = models.treatment_uplift_model(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    # Holding out user 1 or 2 leaves only one arm in the training data, so the predicted uplift is zero.
    assert_rows_equal(scored.where("uplift = 0").select("user_id"), [(1,), (2,)])
    expected = [
        (1, "old", 3, True, 0.5, False),
        (2, None, 0, False, 0.0, False),
        (3, "north", 0, None, None, True),
        (4, "north", 2, None, None, True),
    ]
    output_cols = "user_id", "os", "earlier_views", "is_test", "ctr", "recommended"
    assert_rows_equal(scored.select(*output_cols), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_is_no_worse_than_time_of_day_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast = models.slot_metric_forecast(spark, data_dir)
    assert_scalable(forecast)
    forecast_pdf = forecast.toPandas()
    assert len(forecast_pdf) == 7 * 96 * 6
    assert (forecast_pdf.predicted >= 0).all()

    history = (
        run_sql(alerts_sql.SLOT_METRIC_HISTORY, data_dir)
        .df()
        .query("slot < '2024-01-24'")
    )
    for metric, rows in forecast_pdf.dropna().groupby("metric"):
        metric_history = history[history.metric == metric]
        baseline = rows.slot.dt.time.map(
            metric_history.value.groupby(metric_history.slot.dt.time).mean()
        ).fillna(0)
        mae = (rows.predicted - rows.value).abs().mean()
        assert mae <= 1.02 * (baseline - rows.value).abs().mean()


def test_forecast_learns_weekly_seasonality_without_lookahead(spark, tmp_path):
    def run_forecast(dir_name, last_day):
        daily_views = {
            day: 30 if day % 7 == 6 else 10 for day in range(1, last_day + 1)
        }
        feed = [
            make_event(f"2024-01-{day:02} 12:00")
            for day, count in daily_views.items()
            for _ in range(count)
        ]
        data_dir = write_tables(tmp_path / dir_name, feed_actions=feed)
        forecast = models.slot_metric_forecast(spark, data_dir)
        return {
            (str(row.slot), row.metric): row.predicted for row in forecast.collect()
        }

    predictions = run_forecast("blind", 23)
    assert run_forecast("informed", 30) == pytest.approx(predictions)
    assert (
        predictions["2024-01-27 12:00:00", "n_views"]
        > 2 * predictions["2024-01-26 12:00:00", "n_views"]
    )
    assert predictions["2024-01-27 12:00:00", "n_messages"] == 0
