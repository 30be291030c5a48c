"""Measure the effect of late-arriving data on past alert checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import repartition_across_cores
from tallywick.functions.bands import Bands, alert_level
from tallywick.functions.times import minute_of_day, interval_to_seconds
from tallywick.operators.alerts import compute_baselines
from tallywick.operators.shaping import cross_join_values, unpivot_columns
from tallywick.operators.tallies import (
    feed_metric_entries,
    compute_metric_increments,
    message_metric_entries,
)
from tallywick.periods import DAY, SLOT, with_slot


def find_regraded_slots(
    feed_df: DataFrame,
    messages_df: DataFrame,
    check_delay: timedelta,
    days: int,
    bands: Bands,
) -> DataFrame:
    """Return the slots and metrics whose alert level at check time differs from the current one.

    A slot is checked ``check_delay`` after it ends, then re-read as history at the same time on
    each following day. Each log is scanned once, tagging every row with the first of these reads
    to include it. All past checks are then reconstructed from the small set of per-stage sums.
    """
    entries_df = feed_metric_entries(
        _with_arrival_stage(feed_df, check_delay, days), ["slot"]
    ).unionByName(
        message_metric_entries(
            _with_arrival_stage(messages_df, check_delay, days), ["slot"]
        )
    )
    increments_df = (
        compute_metric_increments(entries_df, ["slot"])
        .groupBy("slot", "metric", "stage")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("minute", minute_of_day(F.col("slot")))
    )

    # All later steps are keyed by metric and time of day, so they share one shuffle.
    partition_cols = ["metric", "minute"]
    increment_as_of_check = F.when(F.col("stage") <= F.col("days_later"), F.col("gain"))
    snapshots_df = (
        cross_join_values(
            repartition_across_cores(increments_df, *partition_cols),
            days_later=range(days),
        )
        .groupBy(*partition_cols, "slot", "days_later")
        .agg(F.sum(increment_as_of_check).alias("then"), F.sum("gain").alias("now"))
        .withColumn("slot", F.col("slot") + F.lit(DAY) * F.col("days_later"))
    )
    unpivoted_df = unpivot_columns(
        snapshots_df,
        [*partition_cols, "slot", "days_later"],
        "view",
        then="then",
        now="now",
    )
    scored_df = compute_baselines(
        unpivoted_df, [*partition_cols, "slot", "view"], F.col("days_later") == 0
    )

    pivot_exprs = [
        F.max(F.when(F.col("view") == view, F.col(col_name))).alias(
            f"{col_name}_{view}"
        )
        for col_name in ("value", "level")
        for view in ("then", "now")
    ]
    return (
        scored_df.withColumn("level", alert_level(bands))
        .groupBy("slot", *partition_cols)
        .agg(*pivot_exprs)
        .filter(F.col("level_then") != F.col("level_now"))
        .drop("minute")
    )


def _with_arrival_stage(
    log_df: DataFrame, check_delay: timedelta, days: int
) -> DataFrame:
    """Add ``stage``, the number of its slot's daily reads that a row missed, capped at ``days``."""
    lateness = F.col("loaded_at") - F.col("slot") - (SLOT + check_delay)
    days_late = F.least(
        F.ceil(interval_to_seconds(lateness) / int(DAY.total_seconds())), F.lit(days)
    )
    stage = F.when(lateness > timedelta(0), days_late.cast("int")).otherwise(0)
    return with_slot(log_df).withColumn("stage", stage)
