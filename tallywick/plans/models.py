"""Model fitting and prediction jobs built on the experiment and alert metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.functions.times import timestamp_ntz_literal
from tallywick.operators import fitting, forecasting, models, slots
from tallywick.periods import Period
from tallywick.plans.defaults import (
    COHORT_THRESHOLD,
    CONTROL_GROUP,
    EXPERIMENT_WEEK,
    FOLDS,
    SMOOTHING_STRENGTH,
    TEST_GROUP,
    UNTREATED_WEEK,
)
from tallywick.plans.metrics import user_ctr, user_ctr_profile
from tallywick.sources.inputs import FEED, read_logs

FORECAST_WEEK = Period(date(2024, 1, 24), date(2024, 1, 30))


def ctr_mixture_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    group: int = TEST_GROUP,
) -> DataFrame:
    """Fit a two-component mixture to a bimodal group; return each component's weight and CTR."""
    return fitting.fit_mixture(user_ctr(spark, data_dir, period=period, groups=[group]))


def cohort_threshold_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    start: float = COHORT_THRESHOLD,
) -> DataFrame:
    """Fit each group's low/high CTR threshold with k-means (k=2), initialized at ``start``."""
    return fitting.fit_threshold(user_ctr(spark, data_dir, period=period), start)


def smoothing_strength_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    lowest: float = 0.1,
    highest: float = 10_000.0,
) -> DataFrame:
    """Estimate each group's CTR smoothing strength by maximum likelihood."""
    return fitting.fit_smoothing_strength(
        user_ctr(spark, data_dir, period=period), lowest, highest
    )


def high_ctr_cohort_model(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    group: int = TEST_GROUP,
    threshold: float = COHORT_THRESHOLD,
    folds: int = FOLDS,
) -> DataFrame:
    """Predict from a profile's attributes whether its CTR exceeds the threshold."""
    profiles = user_ctr_profile(spark, data_dir, period=period, group=group)
    return models.predict_cohort(profiles, threshold, folds)


def treatment_uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pre_period: Period = UNTREATED_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    folds: int = FOLDS,
) -> DataFrame:
    """Predict each user's CTR uplift from the treatment, and recommend which users to treat.

    The model is trained on the test and control groups. Every user active in either period is
    scored, regardless of group.
    """
    feed = FEED.read(spark, data_dir)
    features = models.build_experiment_features(
        feed, period, pre_period, test_group, control_group
    )
    return models.predict_uplift(features, SMOOTHING_STRENGTH, folds)


def uplift_holdout_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pre_period: Period = UNTREATED_WEEK,
    test_group: int = TEST_GROUP,
    control_group: int = CONTROL_GROUP,
    folds: int = FOLDS,
) -> DataFrame:
    """Evaluate the observed treatment effect on the holdout users that the uplift model selects."""
    scored = treatment_uplift_model(
        spark,
        data_dir,
        period=period,
        pre_period=pre_period,
        test_group=test_group,
        control_group=control_group,
        folds=folds,
    )
    return models.evaluate_uplift(scored)


def slot_metric_forecast(
    spark: SparkSession, data_dir: str, *, period: Period = FORECAST_WEEK
) -> DataFrame:
    """Forecast the alert metrics for each 15-minute slot in ``period``, training on earlier days.

    ``value`` holds the actual value for slots covered by the logs.
    """
    wide_df = materialize(slots.slot_metrics(*read_logs(spark, data_dir)))
    train_df = slots.unpivot_metrics(
        wide_df.filter(F.col("slot") < timestamp_ntz_literal(period.first))
    )
    return forecasting.forecast(
        train_df, slots.unpivot_metrics(slots.reindex_slots(wide_df, period))
    )
