"""Cohort classification and uplift models, trained with Spark ML.

Users are assigned to folds by id and scored out of fold, so the predictions can be validated
against the observed outcomes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary, run_concurrently, materialize
from tallywick.functions.actions import pooled_ctr, smoothed_ctr
from tallywick.functions.labels import age_band, ctr_cohort
from tallywick.operators.significance import (
    MEAN_COLUMNS,
    SAMPLE_SIZE_COLUMNS,
    WELCH_RESULT_COLUMNS,
    welch_test,
)
from tallywick.operators.units import PROFILE_COLUMNS, user_rates
from tallywick.periods import Period, filter_experiment_periods

# Each category present in at least this share of rows gets its own coefficient. This bounds the
# model size regardless of cardinality, and two categories never share a coefficient.
MIN_CATEGORY_SHARE = 0.001

# Ridge penalties. Both shrink the effect of a category with about 400 users by half.
_LOGISTIC_PENALTY = 100.0
_LINEAR_PENALTY = 400.0

# Age bands are few and well populated, so scale them up to leave them almost unregularized.
_AGE_SCALE_FACTOR = 10.0

# Round scores so that floating-point summation order does not affect the results.
_ROUNDING_DIGITS = 6

Scorer = Callable[[DataFrame], DataFrame]


def predict_cohort(profiles_df: DataFrame, threshold: float, folds: int) -> DataFrame:
    """Predict from profile attributes whether each user's CTR is above ``threshold``.

    Adds the observed ``label`` (1 if above the threshold) and the predicted ``probability``.
    """
    label = (
        (ctr_cohort(F.col("ctr"), threshold) == "high_ctr").cast("int").alias("label")
    )
    labelled_df = materialize(
        profiles_df.select("user_id", *PROFILE_COLUMNS, _fold(folds), label)
    )
    # Merge identical examples into weighted rows so iteration cost does not grow with user count.
    examples_df = materialize(
        labelled_df.groupBy(*PROFILE_COLUMNS, "fold", "label").count()
    )
    with_features = _fit_feature_encoder(labelled_df)

    def fit(train_df: DataFrame) -> Scorer:
        n_samples = train_df.agg(F.sum("count")).first()[0]
        if not n_samples:
            return _constant_scorer(0.5)
        model = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=_LOGISTIC_PENALTY / n_samples,
            standardization=False,
        ).fit(with_features(train_df))
        return lambda holdout_df: model.transform(with_features(holdout_df)).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )

    return _cross_fit(labelled_df, examples_df, fit, folds, "probability")


def build_experiment_features(
    feed_df: DataFrame,
    period: Period,
    pre_period: Period,
    test_group: int,
    control_group: int,
) -> DataFrame:
    """Return one row per user in either period, with pre-period features and the outcome.

    The profile, ``likes`` and ``views`` come from ``pre_period``. New users get the profile with
    the most views in ``period``. ``is_test`` and ``ctr`` are null unless the user was in exactly
    one of the two groups during ``period``.
    """
    events_df = filter_experiment_periods(feed_df, pre_period, period)
    is_pre_period = F.col("earlier")
    group = F.col("exp_group")
    pre_period_expr = (F.col("day") < period.first).alias("earlier")
    in_experiment = ~is_pre_period & group.isin(test_group, control_group)
    is_test = F.when(in_experiment, group == test_group)
    in_single_group = F.min(is_test) == F.max(is_test)
    return (
        user_rates(events_df, [pre_period_expr, "exp_group", *PROFILE_COLUMNS])
        .groupBy("user_id")
        .agg(
            F.max(F.struct(is_pre_period, "views", *PROFILE_COLUMNS)).alias("main"),
            F.sum(F.when(is_pre_period, F.col("likes")).otherwise(0)).alias("likes"),
            F.sum(F.when(is_pre_period, F.col("views")).otherwise(0)).alias("views"),
            F.when(in_single_group, F.max(is_test)).alias("is_test"),
            F.when(in_single_group, pooled_ctr(in_experiment)).alias("ctr"),
        )
        .select(
            "user_id",
            *(f"main.{name}" for name in PROFILE_COLUMNS),
            "likes",
            "views",
            "is_test",
            "ctr",
        )
    )


def predict_uplift(features_df: DataFrame, strength: float, folds: int) -> DataFrame:
    """Predict each user's ``uplift``, the expected change in CTR under the test treatment.

    No user is observed in both groups, so this uses the transformed outcome method (Athey and
    Imbens 2015). Under random assignment, the outcome signed by group and divided by that group's
    share has the uplift as its expectation, so ridge regression can estimate it. The pre-period
    CTR is first subtracted from the outcome to reduce variance.
    """
    inputs_df = materialize(_model_inputs(materialize(features_df), strength, folds))
    # Scale both features to a spread of about 1 so that they can share one penalty.
    numeric_features = {
        "rate": 10 * F.col("earlier_ctr"),
        "activity": F.log1p("earlier_views"),
    }
    with_features = _fit_feature_encoder(inputs_df, numeric_features)
    ctr_change = F.col("ctr") - F.col("earlier_ctr")

    def fit(train_df: DataFrame) -> Scorer:
        agg_exprs = F.count("*"), F.count_if("is_test"), F.avg(ctr_change)
        n_samples, n_test, mean_change = train_df.agg(*agg_exprs).first()
        if n_test in (0, n_samples):
            return _constant_scorer(0.0)
        signed_propensity = F.when(F.col("is_test"), n_test / n_samples).otherwise(
            n_test / n_samples - 1
        )
        train_df = train_df.withColumn(
            "label", (ctr_change - mean_change) / signed_propensity
        )
        label_mean, label_stddev = train_df.agg(
            F.avg("label"), F.stddev_pop("label")
        ).first()
        if not label_stddev:
            return _constant_scorer(label_mean)
        # Spark divides the loss by the row count, and the penalty by the label's standard deviation.
        model = LinearRegression(
            solver="normal",
            regParam=_LINEAR_PENALTY * label_stddev / n_samples,
            standardization=False,
            predictionCol="score",
        ).fit(with_features(train_df))
        return lambda holdout_df: model.transform(with_features(holdout_df))

    scored_df = _cross_fit(
        inputs_df, inputs_df.filter(F.isnotnull("ctr")), fit, folds, "uplift"
    )
    return scored_df.withColumn("recommended", F.col("uplift") > 0)


def evaluate_uplift(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed uplift for recommended and non-recommended users."""
    samples_df = scored_df.filter(F.isnotnull("ctr")).withColumnRenamed("ctr", "value")
    results_df = welch_test(
        samples_df, ["recommended"], F.avg("uplift").alias("predicted_uplift")
    )
    observed_uplift = (F.col("mean_test") - F.col("mean_control")).alias(
        "observed_uplift"
    )
    return results_df.select(
        "recommended",
        *SAMPLE_SIZE_COLUMNS,
        *MEAN_COLUMNS,
        "predicted_uplift",
        observed_uplift,
        *WELCH_RESULT_COLUMNS,
    )


def _constant_scorer(score: float) -> Scorer:
    return lambda df: df.withColumn("score", F.lit(score))


def _fold(folds: int) -> Column:
    return F.pmod("user_id", F.lit(folds)).cast("int").alias("fold")


def _model_inputs(features_df: DataFrame, strength: float, folds: int) -> DataFrame:
    overall_ctr_df = features_df.agg(F.zeroifnull(pooled_ctr()).alias("overall_ctr"))
    return join_group_summary(features_df, overall_ctr_df).select(
        "user_id",
        *PROFILE_COLUMNS,
        F.col("views").alias("earlier_views"),
        smoothed_ctr(F.col("overall_ctr"), strength).alias("earlier_ctr"),
        "is_test",
        "ctr",
        _fold(folds),
    )


def _fit_feature_encoder(
    df: DataFrame, numeric_features: Mapping[str, Column] | None = None
) -> Scorer:
    """Return a transform that adds the ``features`` vector.

    The vector holds the age band, ``numeric_features`` and one-hot encodings of the categories
    that are frequent in ``df``.
    """
    band = age_band(F.col("age"))
    derived_cols = {
        "below_25": (band == "25-").cast("int") * _AGE_SCALE_FACTOR,
        "below_35": (band == "25-35").cast("int") * _AGE_SCALE_FACTOR,
        **(numeric_features or {}),
    }
    categorical_cols = [name for name in PROFILE_COLUMNS if name != "age"]
    tokens = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in categorical_cols)
    )
    counts_df = df.select(F.explode(tokens).alias("value")).groupBy("value").count()
    frequent_rows = counts_df.filter(
        F.col("count") >= MIN_CATEGORY_SHARE * df.count()
    ).collect()
    vocabulary = sorted(row.value for row in frequent_rows) or categorical_cols
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "values", "indicators"
    )
    assembler = VectorAssembler(
        inputCols=["indicators", *derived_cols], outputCol="features"
    )
    input_cols = {"values": tokens, **derived_cols}
    return lambda input_df: assembler.transform(
        vectorizer.transform(input_df.withColumns(input_cols))
    )


def _cross_fit(
    df: DataFrame,
    examples_df: DataFrame,
    fit: Callable[[DataFrame], Scorer],
    folds: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to ``df``, holding the ``score`` of a model fitted on the other folds."""

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        scored_df = fit(examples_df.filter(~in_fold))(df.filter(in_fold))
        return scored_df.select(
            *df.columns, F.round("score", _ROUNDING_DIGITS).alias(output_col)
        )

    fold_tasks = [partial(score_fold, fold) for fold in range(folds)]
    return reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, fold_tasks))
