"""Anomaly detection on slot metrics, comparing each value with the same time of day on recent days.

A slot history has a few hundred rows per day regardless of log size, and every window here
contains at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.functions.bands import (
    Bands,
    alert_level,
    baseline_mean,
    baseline_std,
    baseline_aggregates,
    is_outlier,
    scaled_deviation,
)
from tallywick.functions.text import fill_template, format_percent
from tallywick.functions.times import (
    timestamp_ntz_literal,
    format_hour_minute,
    minute_of_day,
)
from tallywick.operators.shaping import pad_with_null_rows
from tallywick.operators.slots import METRICS
from tallywick.periods import SLOT_MINUTES

# On-call message templates by alert level. Placeholders refer to column names.
ALERT_TEMPLATES = {
    "surge": "<b>Alert:</b> {metric} surged by {deviation} against recent days. Look now: {link}",
    "drop": "<b>Alert:</b> {metric} dropped by {deviation} against recent days. Look now: {link}",
    "minor": "Minor deviation: {metric} is {deviation} off its mean for this time of day. {link}",
}


def compute_baselines(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    is_scored: Column,
    include_scored: bool = True,
) -> DataFrame:
    """Return each group's baseline aggregates and the ``value`` of its single scored row."""
    value = F.col("value")
    baseline_value = value if include_scored else F.when(~is_scored, value)
    scored_value = F.max(F.when(is_scored, value)).alias("value")
    return df.groupBy(*group_cols).agg(
        scored_value, *_alias_columns(baseline_aggregates(baseline_value))
    )


def score_slot(
    history: DataFrame,
    slot: datetime,
    bands: Bands,
    group_cols: Sequence[str] = (),
    include_scored: bool = True,
) -> DataFrame:
    """Assign an alert level to each metric at ``slot``.

    ``history`` must contain only that time of day. The scored value is included in its own
    baseline unless ``include_scored`` is false.
    """
    is_scored = F.col("slot") == timestamp_ntz_literal(slot)
    return assign_alert_levels(
        compute_baselines(history, [*group_cols, "metric"], is_scored, include_scored),
        bands,
    )


def with_trailing_baseline(
    history: DataFrame, days: int, include_scored: bool = True
) -> DataFrame:
    """Add baseline aggregates per metric and time of day over a trailing ``days``-day window."""
    trailing_window = (
        Window.partitionBy("metric", minute_of_day(F.col("slot")))
        .orderBy(F.unix_date(F.to_date("slot")))
        .rangeBetween(1 - days, 0 if include_scored else -1)
    )
    return _with_baseline(history, trailing_window)


def assign_alert_levels(baselines: DataFrame, bands: Bands) -> DataFrame:
    """Add the baseline mean and standard deviation, relative difference, alert level and flags."""
    scores = baselines.withColumns(
        {
            "mean": baseline_mean(),
            "std": baseline_std(),
            "diff": F.try_divide("value", baseline_mean()) - 1,
            "level": alert_level(bands),
        }
    )
    level = F.col("level")
    return scores.withColumns(
        {"is_alarm": level != "ok", "is_chart": level.isin("surge", "drop")}
    )


def build_alert_messages(scores: DataFrame, dashboard_url: str) -> DataFrame:
    """Build a message linking to ``dashboard_url`` for each row that triggers an alert."""
    level_messages = [
        F.when(
            F.col("level") == level, fill_template(template, link=F.lit(dashboard_url))
        )
        for level, template in ALERT_TEMPLATES.items()
    ]
    return (
        scores.filter("is_alarm")
        .withColumn("deviation", format_percent(scaled_deviation(), F.col("total"), 2))
        .select(
            "metric", "level", "deviation", F.coalesce(*level_messages).alias("text")
        )
    )


def build_chart_series(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the daily time series of each metric that surged or dropped."""
    chart_history = history.join(
        scores.filter("is_chart").select("metric"), "metric", "left_semi"
    )
    slot = F.col("slot")
    return chart_history.select(
        "metric",
        format_hour_minute(slot).alias("hm"),
        F.to_date(slot).alias("day"),
        "value",
    )


def find_incidents(scores: DataFrame) -> DataFrame:
    """Sessionize consecutive surge or drop slots into incidents, per metric and level.

    ``diff`` is ``sum(value) / sum(mean) - 1`` over the incident's slots.
    """
    incident_window = F.session_window("slot", f"{SLOT_MINUTES} minutes").alias("run")
    return (
        scores.filter("is_chart")
        .groupBy("metric", "level", incident_window)
        .agg(
            F.count("*").alias("n_slots"),
            (F.sum("value") / F.sum("mean") - 1).alias("diff"),
        )
        .select(
            "metric",
            "level",
            F.col("run.start").alias("started_at"),
            F.col("run.end").alias("ended_at"),
            "n_slots",
            "diff",
        )
    )


def detect_outages(history: DataFrame, days: int, sigmas: float) -> DataFrame:
    """Return rows more than ``sigmas`` standard deviations below the preceding days' baseline.

    ``history`` must have no missing slots; null values are treated as zero. The standard alert
    rule can miss outages because it cannot score an empty slot, and because a dip widens the band
    it is compared with.
    """
    zero_filled = history.withColumns(
        {"silent": F.isnull("value"), "value": F.zeroifnull("value")}
    )
    baseline_stats = baseline_mean().alias("mean"), baseline_std().alias("std")
    return (
        with_trailing_baseline(zero_filled, days, include_scored=False)
        .filter(is_outlier(sigmas) & (scaled_deviation() < 0))
        .select("slot", "metric", "value", *baseline_stats, "silent")
    )


def compute_alert_rates(
    history: DataFrame, days: int, sigma_tenths: Sequence[int]
) -> DataFrame:
    """Compute each metric's alert rate per band width, given in tenths of a standard deviation."""
    band_checks = [
        F.struct(
            F.lit(tenths).alias("sigma_tenths"),
            is_outlier(tenths / 10).alias("outside"),
        )
        for tenths in sigma_tenths
    ]
    is_outside = F.col("outside")
    deviation = scaled_deviation()
    return (
        pad_with_null_rows(with_trailing_baseline(history, days), metric=METRICS)
        .select("*", F.inline(F.array(*band_checks)))
        .groupBy("metric", "sigma_tenths")
        .agg(
            F.count_if(F.isnotnull("value") & (F.col("n") >= 2)).alias("n_scored"),
            F.count_if(is_outside & (deviation > 0)).alias("n_above"),
            F.count_if(is_outside & (deviation < 0)).alias("n_below"),
        )
        .withColumn(
            "alarm_share", F.try_divide(F.col("n_above") + F.col("n_below"), "n_scored")
        )
    )


def compute_clipped_baselines(history: DataFrame, sigmas: float) -> DataFrame:
    """Compute the baseline per metric and time of day using iterative sigma clipping.

    Each iteration removes values more than ``sigmas`` standard deviations from the mean of the
    remaining values. This narrows the band and may expose more outliers, so clipping repeats
    until an iteration removes nothing.
    """
    series_keys = ["metric", "hm"]
    values_df = history.filter(F.isnotnull("value")).select(
        "metric",
        format_hour_minute(F.col("slot")).alias("hm"),
        "value",
        F.lit(0).alias("removed_in"),
    )
    iteration = 0
    while True:
        iteration += 1
        values_df = materialize(
            _clip_outliers(
                values_df, Window.partitionBy(*series_keys), sigmas, iteration
            )
        )
        if values_df.filter(F.col("removed_in") == iteration).count() == 0:
            break
    baselines = values_df.groupBy(*series_keys).agg(
        F.count("*").cast("int").alias("n_days"),
        F.max("removed_in").alias("rounds"),
        *_alias_columns(baseline_aggregates(F.col("value"))),
    )
    baseline_stats = baseline_mean().alias("mean"), baseline_std().alias("std")
    return baselines.select(
        *series_keys,
        "n_days",
        F.col("n").cast("int").alias("n_kept"),
        "rounds",
        *baseline_stats,
    )


def _clip_outliers(
    df: DataFrame, window: WindowSpec, sigmas: float, iteration: int
) -> DataFrame:
    """Set each series' outliers to null and record ``iteration`` in their ``removed_in`` column."""
    outlier = is_outlier(sigmas)
    clipped_cols = {
        "value": F.when(~outlier, F.col("value")),
        "removed_in": F.when(outlier, iteration).otherwise(F.col("removed_in")),
    }
    return _with_baseline(df, window).withColumns(clipped_cols).select(*df.columns)


def _with_baseline(df: DataFrame, window: WindowSpec) -> DataFrame:
    agg_exprs = baseline_aggregates(F.col("value"))
    return df.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
