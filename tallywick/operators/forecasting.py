"""Forecast per-slot metrics from daily and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.times import minute_of_day
from tallywick.operators.shaping import cross_join_values
from tallywick.periods import SLOT_MINUTES, SLOTS_PER_DAY

_NUM_NEIGHBOURS = 2

# Round predictions so that floating-point summation order does not affect the results.
_ROUNDING_DIGITS = 6


def forecast(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``predicted`` for each slot and metric in ``target_df``, fitting only on ``train_df``.

    The prediction is the metric's time-of-day baseline multiplied by a weekday factor. A metric
    with no observations near that time of day is predicted as 0.
    """
    observed_df = _with_seasonality_keys(train_df.filter(F.isnotnull("value")))
    baseline_df = _daily_profile(observed_df)
    predicted = F.round(
        F.zeroifnull("usual") * F.coalesce("factor", F.lit(1.0)), _ROUNDING_DIGITS
    )
    return (
        _with_seasonality_keys(target_df)
        .join(baseline_df, ["metric", "minute"], "left")
        .join(_weekday_factors(observed_df, baseline_df), ["metric", "weekday"], "left")
        .select(*target_df.columns, predicted.alias("predicted"))
    )


def _with_seasonality_keys(df: DataFrame) -> DataFrame:
    slot = F.col("slot")
    return df.withColumns({"minute": minute_of_day(slot), "weekday": F.weekday(slot)})


def _daily_profile(observed_df: DataFrame) -> DataFrame:
    """Compute the mean at each time of day, shrunk towards the mean of the neighbouring slots.

    The shrinkage weight is the fraction of the squared differences between the two that sampling
    variance explains. It is high for low traffic and approaches 0 when the differences are real.
    """
    means_df = observed_df.groupBy("metric", "minute").agg(
        F.avg("value").alias("mean"),
        (F.var_samp("value") / F.count("*")).alias("noise"),
    )
    is_center = F.col("offset") == 0
    shifted_minute = F.col("minute") + F.col("offset") * SLOT_MINUTES
    neighbour_stats_df = (
        cross_join_values(means_df, offset=range(-_NUM_NEIGHBOURS, _NUM_NEIGHBOURS + 1))
        .groupBy(
            "metric",
            F.pmod(shifted_minute, F.lit(SLOTS_PER_DAY * SLOT_MINUTES)).alias("minute"),
        )
        .agg(
            F.max(F.when(is_center, F.col("mean"))).alias("own"),
            F.max(F.when(is_center, F.col("noise"))).alias("noise"),
            F.avg(F.when(~is_center, F.col("mean"))).alias("nearby"),
        )
    )
    metric_window = Window.partitionBy("metric")
    diff = F.col("nearby") - F.col("own")
    shrinkage = F.try_divide(
        F.avg("noise").over(metric_window), F.avg(diff**2).over(metric_window)
    )
    baseline = F.coalesce(
        F.col("own") + F.least(shrinkage, F.lit(1.0)) * diff, "own", "nearby"
    )
    return neighbour_stats_df.select("metric", "minute", baseline.alias("usual"))


def _weekday_factors(observed_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute each weekday's mean ratio of observed traffic to the baseline.

    The mean includes one pseudo-observation with a ratio of 1 to dampen the effect of incidents.
    """
    return (
        observed_df.join(baseline_df, ["metric", "minute"])
        .groupBy("metric", "weekday", F.to_date("slot"))
        .agg(F.try_divide(F.sum("value"), F.sum("usual")).alias("ratio"))
        .groupBy("metric", "weekday")
        .agg(((F.sum("ratio") + 1) / (F.count("ratio") + 1)).alias("factor"))
    )
